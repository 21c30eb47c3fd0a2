"""Outlier detection for transaction amounts using exact percentiles."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from tallyhouse.functions.values import is_finite
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize


def amounts_above_p99(raw_df: DataFrame) -> DataFrame:
    """Return rows above their payment type's 99th percentile, with its ``p50`` and ``p99``.

    Percentiles use the nearest-rank method: the smallest amount with at least the given percentage
    of rows at or below it.
    """
    # Wrap the type in a struct to make the join key null-safe.
    valid_df = raw_df.filter(is_finite("amount")).withColumn("group", struct("type"))
    counts_df = materialize(valid_df.groupBy("group", "amount").count())
    group_sizes_df = materialize(
        counts_df.groupBy("group").agg(F.sum("count").alias("size"))
    )
    ranked_df = with_running_aggregates(
        counts_df, ["group"], ["amount"], sums={"n_below": "count"}
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (col("n_below") + col("count")) * 100 >= col("size") * percent
        return F.min(when(reaches_rank, col("amount"))).alias(f"p{percent}")

    percentiles_df = materialize(
        balanced_join(ranked_df, group_sizes_df, ["group"], keys_like=counts_df)
        .groupBy("group")
        .agg(percentile(50), percentile(99))
    )
    return (
        balanced_join(valid_df, percentiles_df, ["group"])
        .filter(col("amount") > col("p99"))
        .select("transactionID", "type", "amount", "isFraud", "p50", "p99")
    )


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transactions above the exact 99th percentile amount for their payment type."""
    return amounts_above_p99(datasets.raw_transactions(spark, data_dir))
