"""Streaming aggregations over event-time windows.

A late message updates the window it belongs to. No watermark is used, because the messages it
dropped would depend on micro-batch boundaries.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when, zeroifnull

from tallyhouse.functions.clock import HOUR, floor_time, interval_literal
from tallyhouse.functions.values import fraud_count, indicator, total
from tallyhouse.sources import datasets
from tallyhouse.sources.topics import Topic
from tallyhouse.storage.layouts import by_day
from tallyhouse.storage.scratch import cached
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.consumer import read_transaction_stream
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run
from tallyhouse.streaming.sinks import MergedTable, append_batch, empty_batch


def _sum_by_window(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in rows.columns if name != "window_start"]
    return rows.groupBy("window_start").agg(*sums)


HOURLY_TOTALS = MergedTable(
    "stream_hourly_totals", by_day("hour_start"), ["hour_start", "payment_type"]
)
BURSTS = MergedTable(
    "stream_recipient_bursts",
    by_day("window_start"),
    ["name_recipient", "window_start"],
)
CLOSED_WINDOWS = MergedTable(
    "stream_closed_windows", by_day("window_start"), combine=_sum_by_window
)
LATE_TABLE = "stream_late_messages"


def message_totals() -> list[Column]:
    """Return the aggregate expressions ``n_messages``, ``n_fraud`` and ``total_amount``."""
    return [
        count("*").alias("n_messages"),
        fraud_count().alias("n_fraud"),
        total("amount").alias("total_amount"),
    ]


def keep_hourly_totals(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of totals per hour and payment type."""
    hour_start = floor_time("timestamp", HOUR).alias("hour_start")
    n_messages, n_fraud, total_amount = message_totals()
    n_flagged = count_if(col("isFlaggedFraud") == 1).alias("n_flagged")
    totals = (
        read_transaction_stream(topic, pace)
        .filter(isnotnull("timestamp"))
        .groupBy(hour_start, col("type").alias("payment_type"))
        .agg(n_messages, n_fraud, n_flagged, total_amount)
    )
    return HOURLY_TOTALS.keep(totals, warehouse, pace)


def keep_closed_windows(
    topic: Topic,
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    length: timedelta = timedelta(minutes=10),
    grace: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Maintain and return tumbling-window totals with an allowed lateness of ``grace``.

    Messages published more than ``grace`` after their window ends count only towards ``n_late``
    and are written to a separate late-messages table.
    """
    window_start = floor_time("timestamp", length)
    is_late = col("publish_time") > window_start + interval_literal(length + grace)
    window_columns = [
        window_start.alias("window_start"),
        indicator(~is_late).alias("n_on_time"),
        indicator(is_late).alias("n_late"),
        indicator(~is_late & (col("isFraud") == 1)).alias("n_fraud"),
        zeroifnull(when(~is_late, col("amount"))).alias("total_amount"),
    ]
    transactions = read_transaction_stream(topic, pace).filter(isnotnull("timestamp"))
    late_table = warehouse.append_table(LATE_TABLE, transactions.schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(late_table, batch_df.filter(is_late), batch_id)
            totals = _sum_by_window(batch_df.select(window_columns))
            CLOSED_WINDOWS.write(warehouse, totals, batch_id)

    run(transactions, process_batch, warehouse, CLOSED_WINDOWS.name, pace)
    if CLOSED_WINDOWS.exists(warehouse):
        return CLOSED_WINDOWS.read(warehouse)
    return empty_batch(transactions).select(window_columns)


def keep_recipient_bursts(
    topic: Topic,
    warehouse: Warehouse,
    pace: Pace = AVAILABLE_NOW,
    least_messages: int = 3,
) -> DataFrame:
    """Maintain and return recipient burst alerts over one-hour windows sliding every 15 minutes.

    Windows below ``least_messages`` stay in state, as late messages can bring them up to it.
    """
    window = F.window("timestamp", "1 hour", "15 minutes")
    bursts = (
        read_transaction_stream(topic, pace)
        .filter(isnotnull("nameDest"))
        .withColumns(
            {"name_recipient": col("nameDest"), "window_start": window["start"]}
        )
        .groupBy("name_recipient", "window_start")
        .agg(*message_totals())
        .filter(col("n_messages") >= least_messages)
    )
    return BURSTS.keep(bursts, warehouse, pace)


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's totals per hour and payment type, including late messages."""
    return keep_hourly_totals(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals for 10-minute tumbling windows with 30 minutes of allowed lateness."""
    return keep_closed_windows(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def stream_recipient_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recipients that receive three or more payments within a one-hour sliding window."""
    topic = datasets.topic_messages(spark, data_dir)
    return keep_recipient_bursts(topic, Warehouse.temporary(spark))
