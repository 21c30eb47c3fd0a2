"""Detection of drained accounts and of transfers structured to stay below the flagging limit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.clock import DAY, MICROSECOND
from tallyhouse.functions.values import (
    fraud_count,
    is_cash_out,
    is_positive,
    is_transfer,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.running import with_rolling_sums
from tallyhouse.schema import HALF_CENT, TRANSFER_LIMIT
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize


def is_drain() -> Column:
    """Return a predicate for raw transfers and cash-outs that reduce a positive balance to zero."""
    zeroes_balance = is_positive("oldbalanceOrg") & (col("newbalanceOrig") == 0)
    return (is_transfer() | is_cash_out()) & zeroes_balance


def find_drained_accounts(transactions: DataFrame) -> DataFrame:
    """Return each drained account with its drain totals and payment count since the last drain."""
    outgoing = transactions.dropna(subset=["nameOrig", "timestamp"]).withColumnRenamed(
        "nameOrig", "name_sender"
    )
    drained = materialize(
        outgoing.filter(is_drain())
        .groupBy("name_sender")
        .agg(
            count("*").alias("n_drains"),
            fraud_count().alias("n_fraud"),
            F.sum("oldbalanceOrg").alias("drained_amount"),
            F.max("timestamp").alias("last_drain"),
        )
    )
    return (
        balanced_join(outgoing, drained, ["name_sender"])
        .groupBy(*drained.columns)
        .agg(count_if(col("timestamp") > col("last_drain")).alias("n_sent_after"))
    )


def find_structuring_windows(
    transactions: DataFrame, limit: float = TRANSFER_LIMIT
) -> DataFrame:
    """Return 24-hour windows in which transfers of at most ``limit`` add up to more than it.

    Windows are computed per sender and recipient. Each ends at a transfer and includes it. Exact
    duplicate rows are counted once.
    """
    pair_keys = ["nameOrig", "nameDest"]
    totals_by_time = (
        transactions.filter(
            is_transfer() & (col("amount") > 0) & (col("amount") <= limit)
        )
        .dropna(subset=[*pair_keys, "timestamp"])
        .distinct()
        .groupBy(*pair_keys, "timestamp")
        .agg(count("*").alias("n_now"), F.sum("amount").alias("amount_now"))
    )
    measures = {"n_before": "n_now", "amount_before": "amount_now"}
    windows = with_rolling_sums(
        totals_by_time, pair_keys, "timestamp", DAY - MICROSECOND, measures
    ).select(
        col("nameOrig").alias("name_sender"),
        col("nameDest").alias("name_recipient"),
        col("timestamp").alias("window_end"),
        (col("n_before") + col("n_now")).alias("n_transfers"),
        (col("amount_before") + col("amount_now")).alias("total_amount"),
    )
    return windows.filter(col("total_amount") > limit + HALF_CENT)


def drained_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drained accounts and the number of payments they sent afterwards."""
    return find_drained_accounts(datasets.raw_transactions(spark, data_dir))


def split_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders who evade flagging by splitting an amount across transfers within 24 hours."""
    return find_structuring_windows(datasets.raw_transactions(spark, data_dir))
