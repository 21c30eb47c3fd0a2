"""Active account estimates for any date range, from two HyperLogLog sketches per day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    sequence,
    when,
    xxhash64,
)

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.values import total
from tallyhouse.sources import datasets
from tallyhouse.storage.warehouse import Warehouse

SKETCH_TABLE = "daily_account_sketches"

# 2^14 registers: about 8 kB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DAYS_PER_WEEK = 7


def build_daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Return each day's exact row count and mergeable sender and recipient sketches."""

    def build_sketch(col_name: str) -> Column:
        # HLL sketches ignore empty strings, which count as account names here, so hash them first.
        return hll_sketch_agg(
            when(isnotnull(col_name), xxhash64(col_name)), _HLL_LG_CONFIG_K
        )

    return (
        raw_df.filter(col("timestamp").isNotNull())
        .groupBy(day_of("timestamp").alias("p_day"))
        .agg(
            count("*").alias("n_rows"),
            build_sketch("nameOrig").alias("senders"),
            build_sketch("nameDest").alias("recipients"),
        )
    )


def estimate_activity_between(
    sketches_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return one row with a date range's row count and estimated distinct senders and recipients."""
    return sketches_df.filter(col("p_day").between(first_day, last_day)).agg(
        total("n_rows").alias("n_rows"),
        _estimate_distinct_count(col("senders")).alias("senders"),
        _estimate_distinct_count(col("recipients")).alias("recipients"),
    )


def estimate_daily_and_weekly_activity(sketches_df: DataFrame) -> DataFrame:
    """Estimate daily distinct senders and recipients, plus rolling 7-day distinct senders."""
    is_current_day = col("age") == 0
    return (
        sketches_df.withColumn(
            "age", explode(sequence(lit(0), lit(_DAYS_PER_WEEK - 1)))
        )
        .groupBy(date_add("p_day", "age").alias("p_day"))
        .agg(
            F.max(when(is_current_day, col("n_rows"))).alias("n_rows"),
            _estimate_distinct_count(when(is_current_day, col("senders"))).alias(
                "senders"
            ),
            _estimate_distinct_count(when(is_current_day, col("recipients"))).alias(
                "recipients"
            ),
            _estimate_distinct_count(col("senders")).alias("senders_7d"),
        )
        .filter(col("n_rows").isNotNull())
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the daily sketches and estimate daily and trailing weekly active accounts from them."""
    sketches_df = build_daily_sketches(datasets.raw_transactions(spark, data_dir))
    return estimate_daily_and_weekly_activity(
        Warehouse.temporary(spark).store(SKETCH_TABLE, sketches_df)
    )


def _estimate_distinct_count(sketch_col: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col, allowDifferentLgConfigK=True))
