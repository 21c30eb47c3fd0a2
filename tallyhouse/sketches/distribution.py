"""Transaction distributions: approximate amount quantiles and heavy-hitter recipients."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    pmod,
    xxhash64,
)

from tallyhouse.functions.values import is_finite
from tallyhouse.plans.staging import to_staging
from tallyhouse.sources import datasets

_PERCENTS = [25, 50, 90, 99]
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 4000
_NUM_COUNTERS = 1 << 14


def amount_quantiles(staging_df: DataFrame) -> DataFrame:
    """Estimate four quantiles of finite amounts per payment type and label, without sorting."""
    probabilities = [percent / 100 for percent in _PERCENTS]
    quantiles_df = (
        staging_df.filter(is_finite("amount"))
        .groupBy("payment_type", "is_fraud")
        .agg(
            F.count("*").alias("n_rows"),
            percentile_approx("amount", probabilities, _QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    percentile_map = map_from_arrays(lit(_PERCENTS).cast("array<bigint>"), "amounts")
    return quantiles_df.select(
        "*", explode(percentile_map).alias("pct", "amount")
    ).select("payment_type", "is_fraud", "pct", "n_rows", "amount")


def find_heavy_hitter_recipients(
    raw_df: DataFrame, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Return recipients that account for at least ``min_share`` of rows with a non-null recipient.

    The first pass counts rows in a fixed number of hash buckets. A heavy hitter's bucket must also
    meet the threshold, so the second pass only counts recipients in the few buckets that do.
    """
    recipients_df = raw_df.select(col("nameDest").alias("name_recipient")).dropna()
    bucket = pmod(xxhash64("name_recipient"), lit(_NUM_COUNTERS))
    bucket_counts_df = (
        recipients_df.select(bucket.alias("counter")).groupBy("counter").count()
    )
    rollup_df = bucket_counts_df.rollup("counter").agg(F.sum("count").alias("count"))
    top_buckets = dict(
        rollup_df.orderBy(desc("count"), "counter").take(int(1 / min_share) + 1)
    )
    n_total = top_buckets.pop(None, 0)
    min_count = math.ceil(n_total * min_share)
    return (
        recipients_df.filter(
            bucket.isin(
                [key for key, count in top_buckets.items() if count >= min_count]
            )
        )
        .groupBy("name_recipient")
        .agg(
            F.count("*").alias("n_estimate"), lit(n_total).cast("long").alias("n_total")
        )
        .filter(col("n_estimate") >= min_count)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate amount quantiles by payment type and fraud label."""
    return amount_quantiles(to_staging(datasets.raw_transactions(spark, data_dir)))


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recipients that receive at least 0.5% of all transactions."""
    return find_heavy_hitter_recipients(datasets.raw_transactions(spark, data_dir))
