"""Pass-through detection: incoming transfers soon followed by an outflow of the same amount."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    date_add,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tallyhouse.functions.clock import DAY, day_of, interval_literal
from tallyhouse.functions.values import is_cash_out, is_positive, is_transfer
from tallyhouse.operators.components import find_roots
from tallyhouse.operators.joins import balanced_join, skew_join_distinct
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize

# The day is part of the join key, so a high-volume account's transfer is only compared with
# cash-outs of the same amount on the same day and the next.
LEG_JOIN_KEYS = ["mule", "amount", "cashout_day"]


def transfer_legs(transactions: DataFrame, id_column: str) -> DataFrame:
    """Return the transfers into each candidate ``mule``, with one row per possible cash-out day."""
    transfers = transactions.filter(is_transfer() & is_positive("amount"))
    day = day_of("timestamp")
    return transfers.dropna(subset=["nameDest", "timestamp"]).select(
        col(id_column).alias("transfer_id"),
        col("nameOrig").alias("payer"),
        col("nameDest").alias("mule"),
        "amount",
        col("timestamp").alias("transfer_time"),
        explode(array(day, date_add(day, 1))).alias("cashout_day"),
    )


def cash_out_legs(transactions: DataFrame, id_column: str) -> DataFrame:
    """Return the cash-outs of each candidate ``mule``."""
    cash_outs = transactions.filter(is_cash_out() & is_positive("amount"))
    return cash_outs.dropna(subset=["nameOrig", "timestamp"]).select(
        col(id_column).alias("cashout_id"),
        col("nameOrig").alias("mule"),
        "amount",
        col("timestamp").alias("cashout_time"),
        day_of("timestamp").alias("cashout_day"),
    )


def filter_pairs_within_window(joined_legs: DataFrame) -> DataFrame:
    """Filter legs joined on ``LEG_JOIN_KEYS`` to those whose cash-out follows within 24 hours."""
    start = col("transfer_time")
    return joined_legs.filter(
        col("cashout_time").between(start, start + interval_literal(DAY))
    ).select(
        "transfer_id",
        "cashout_id",
        "payer",
        "mule",
        "amount",
        "transfer_time",
        "cashout_time",
    )


def find_cash_out_pairs(transactions: DataFrame) -> DataFrame:
    """Return distinct pairs of a transfer and its recipient's equal cash-out within 24 hours."""
    transfers = transfer_legs(transactions, "transactionID")
    cash_outs = cash_out_legs(transactions, "transactionID")
    return filter_pairs_within_window(
        skew_join_distinct(cash_outs, transfers, LEG_JOIN_KEYS)
    )


def trace_origins(transactions: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Return each transfer-funded cash-out with the origin and hop count of its funding chain.

    A payment's funding transfer is the latest strictly earlier transfer of the same amount into
    the paying account, at most ``lookback`` before it. Ties are broken by the minimum payer.
    """
    payments = transactions.filter(
        (is_transfer() | is_cash_out()) & is_positive("amount")
    ).dropna(subset=["nameOrig", "timestamp"])

    def build_payment_key(account_col: str, time_col: str) -> Column:
        return struct(
            col(account_col).alias("account"), "amount", col(time_col).alias("time")
        )

    def build_account_event(account: Column, payer: Column) -> Column:
        return struct(account.alias("account"), payer.cast("string").alias("payer"))

    outgoing = build_account_event(col("nameOrig"), lit(None))
    incoming = build_account_event(
        when(is_transfer(), col("nameDest")), col("nameOrig")
    )
    account_events = (
        payments.select(inline(array(outgoing, incoming)), "amount", "timestamp")
        .filter(col("account").isNotNull())
        .groupBy("account", "amount", "timestamp")
        .agg(F.min("payer").alias("payer"), bool_or(isnull("payer")).alias("pays"))
    )
    with_last_transfer = with_running_aggregates(
        account_events,
        ["account", "amount"],
        ["timestamp"],
        maxima={"feeder": when(isnotnull("payer"), struct("timestamp", "payer"))},
        slices=day_of("timestamp"),
    )
    is_in_window = col("timestamp") - col("feeder.timestamp") <= interval_literal(
        lookback
    )
    funding_edges = with_last_transfer.filter(col("pays") & is_in_window).select(
        build_payment_key("account", "timestamp").alias("node"),
        build_payment_key("feeder.payer", "feeder.timestamp").alias("parent"),
    )
    cash_outs = payments.filter(is_cash_out()).withColumn(
        "node", build_payment_key("nameOrig", "timestamp")
    )
    return balanced_join(
        cash_outs, find_roots(materialize(funding_edges)), ["node"]
    ).select(
        "transactionID",
        "nameOrig",
        "amount",
        "timestamp",
        col("root.account").alias("origin_account"),
        col("root.time").alias("origin_time"),
        col("depth").alias("n_hops"),
    )


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transfers whose recipient cashes out the same amount within 24 hours."""
    return find_cash_out_pairs(datasets.raw_transactions(spark, data_dir))


def cashout_origin_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each cash-out back through transfers of the same amount to its origin account."""
    return trace_origins(datasets.raw_transactions(spark, data_dir))
