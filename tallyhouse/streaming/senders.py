"""Per-sender streaming state: sessions, latest balance and running totals."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.clock import floor_time, interval_literal
from tallyhouse.functions.values import indicator
from tallyhouse.sources import datasets
from tallyhouse.sources.topics import Topic
from tallyhouse.storage.layouts import fitted_hash
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.consumer import read_transaction_stream
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace
from tallyhouse.streaming.sinks import MergedTable
from tallyhouse.streaming.windows import message_totals

SESSION_GAP = timedelta(minutes=30)


def join_sessions(spells: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each sender's activity intervals that overlap or are at most ``gap`` apart.

    Intervals starting in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated. The window function then sees at most one row per bucket, even for hot keys.
    """
    session_aggs = [
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *[
            F.sum(name).alias(name)
            for name in ("n_messages", "n_fraud", "total_amount")
        ],
    ]
    sender_window = Window.partitionBy("name_sender").orderBy("period")
    previous_end = F.max("last_time").over(
        sender_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.groupBy("name_sender", floor_time("first_time", gap).alias("period"))
        .agg(*session_aggs)
        .withColumn(
            "after_gap", col("first_time") > previous_end + interval_literal(gap)
        )
        .withColumn("session", count_if("after_gap").over(sender_window))
        .groupBy("name_sender", "session")
        .agg(*session_aggs)
        .drop("session")
    )


_BY_SENDER = partial(fitted_hash, key="name_sender")
SESSIONS = MergedTable(
    "stream_sender_sessions", _BY_SENDER, ["name_sender"], join_sessions
)
SENDER_STATE = MergedTable("stream_sender_state", _BY_SENDER, ["name_sender"])


def keep_sessions(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of sessions per sender.

    Spark's ``session_window`` emits a session only after the watermark closes it. This table also
    includes open sessions, and an arbitrarily late message can still merge two sessions.
    """
    transactions = read_transaction_stream(topic, pace).dropna(
        subset=["nameOrig", "timestamp"]
    )
    intervals = transactions.select(
        col("nameOrig").alias("name_sender"),
        col("timestamp").alias("first_time"),
        col("timestamp").alias("last_time"),
        lit(1).cast("long").alias("n_messages"),
        indicator(col("isFraud") == 1).alias("n_fraud"),
        zeroifnull("amount").alias("total_amount"),
    )
    return SESSIONS.keep(intervals, warehouse, pace, join_sessions)


def keep_sender_state(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of each sender's totals and latest balance by event time."""
    has_balance = isnotnull("timestamp") & isnotnull("newbalanceOrig")
    latest = F.max(
        when(has_balance, struct("timestamp", "message_id", "newbalanceOrig"))
    )
    sender_states = (
        read_transaction_stream(topic, pace)
        .filter(isnotnull("nameOrig"))
        .groupBy(col("nameOrig").alias("name_sender"))
        .agg(
            *message_totals(),
            latest["newbalanceOrig"].alias("balance"),
            latest["timestamp"].alias("balance_time"),
        )
    )
    return SENDER_STATE.keep(sender_states, warehouse, pace)


def stream_sender_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each sender's streamed transactions, splitting on gaps of over 30 minutes."""
    return keep_sessions(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def stream_sender_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's latest balance and running totals from the stream."""
    return keep_sender_state(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )
