"""Metrics for the fraud dashboard."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    grouping_id,
    lit,
    try_divide,
    when,
)

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.values import finite_total, fraud_count
from tallyhouse.operators.numbering import top_n_per_group
from tallyhouse.schema import LAST_STEP, PAYMENT_TYPES, STEPS_PER_DAY
from tallyhouse.sources import datasets

# The grains of the cube, indexed by Spark's grouping ID over (day, type).
_GRAINS = ["day_type", "day", "type", "all"]


def volume_cube(raw_df: DataFrame) -> DataFrame:
    """Build a day-by-type cube of volume, fraud and exact distinct senders over the fact rows.

    Rows are pre-aggregated by day, type and sender before the cube expands them into four
    grouping sets.
    """
    measures = {
        "n_rows": count("*"),
        "n_fraud": fraud_count(),
        "n_flagged": count_if(col("isFlaggedFraud") == 1),
        "total_amount": finite_total("amount"),
        "fraud_amount": finite_total(when(col("isFraud") == 1, col("amount"))),
    }
    per_sender_df = (
        raw_df.dropna(subset=["type", "nameOrig", "nameDest"])
        .withColumns({"p_day": day_of("timestamp"), "payment_type": col("type")})
        .groupBy("p_day", "payment_type", "nameOrig")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    cube_df = per_sender_df.cube("p_day", "payment_type").agg(
        get(lit(_GRAINS), grouping_id().cast("int")).alias("grain"),
        count_distinct("nameOrig").alias("n_senders"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cube_df.select(
        "grain",
        "p_day",
        "payment_type",
        "n_rows",
        "n_fraud",
        "n_flagged",
        "n_senders",
        "total_amount",
        "fraud_amount",
        (col("n_fraud") / col("n_rows")).alias("fraud_rate"),
    )


def hourly_counts(raw_df: DataFrame, last_step: int = LAST_STEP) -> DataFrame:
    """Return ``n_rows`` and ``n_fraud`` per step and accepted payment type, zero-filling gaps."""
    observed_df = raw_df.filter(
        col("step").between(1, last_step) & col("type").isin(*PAYMENT_TYPES)
    )
    spine_df = raw_df.sparkSession.range(1, last_step + 1, numPartitions=1).select(
        col("id").alias("step"), explode(lit(list(PAYMENT_TYPES))).alias("type")
    )
    return (
        observed_df.select("step", "type", "isFraud", lit(True).alias("observed"))
        .unionByName(spine_df, allowMissingColumns=True)
        .groupBy("step", col("type").alias("payment_type"))
        .agg(count("observed").alias("n_rows"), fraud_count().alias("n_fraud"))
    )


def fraud_trend(raw_df: DataFrame) -> DataFrame:
    """Return hourly counts with a rolling 24-step fraud rate per payment type."""
    window_24h = (
        Window.partitionBy("payment_type")
        .orderBy("step")
        .rowsBetween(1 - STEPS_PER_DAY, 0)
    )
    fraud_rate = try_divide(
        F.sum("n_fraud").over(window_24h), F.sum("n_rows").over(window_24h)
    )
    return hourly_counts(raw_df).withColumn("fraud_rate_24h", fraud_rate)


def daily_top_recipients(raw_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top recipients by fraud count, breaking ties by most senders, then name."""
    per_recipient_df = (
        raw_df.filter(col("isFraud") == 1)
        .dropna(subset=["nameDest", "timestamp"])
        .groupBy(
            day_of("timestamp").alias("p_day"), col("nameDest").alias("name_recipient")
        )
        .agg(
            count("*").alias("n_fraud"),
            count_distinct("nameOrig").alias("n_senders"),
            finite_total("amount").alias("fraud_amount"),
        )
    )
    order_cols = [desc("n_fraud"), desc("n_senders"), "name_recipient"]
    ranked_df = top_n_per_group(per_recipient_df, ["p_day"], order_cols, top_n)
    return ranked_df.select("p_day", "place", *per_recipient_df.columns[1:])


def fraud_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, fraud and distinct senders by day and payment type, with all subtotals."""
    return volume_cube(datasets.raw_transactions(spark, data_dir))


def hourly_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume and fraud for every hour of the month, with a rolling 24-hour fraud rate."""
    return fraud_trend(datasets.raw_transactions(spark, data_dir))


def top_fraud_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each day's top ten recipients by number of fraudulent transactions."""
    return daily_top_recipients(datasets.raw_transactions(spark, data_dir))
