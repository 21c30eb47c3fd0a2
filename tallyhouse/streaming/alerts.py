"""Streaming fraud alerts: per-message rules and detection of transfers followed by a cash-out."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, lit, unix_date, when
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.values import is_over_limit
from tallyhouse.operators.joins import balanced_join, skew_join_distinct
from tallyhouse.patterns.cash_outs import (
    LEG_JOIN_KEYS,
    cash_out_legs,
    filter_pairs_within_window,
    transfer_legs,
)
from tallyhouse.sketches.watchlist import build_watchlist
from tallyhouse.sources import datasets
from tallyhouse.sources.topics import Topic
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.consumer import read_transaction_stream
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run
from tallyhouse.streaming.sinks import batch_label, stream_to_append_table

ALERTS_TABLE = "stream_fraud_alerts"
PAIRS_TABLE = "stream_transfer_cashout"
LEGS_TABLE = "stream_cashout_legs"

_LEG_FIELDS = ("message_id", "type", "amount", "nameOrig", "nameDest", "timestamp")
_PAIRS_SCHEMA = (
    "transfer_message bigint, cashout_message bigint, payer string, mule string, amount double, "
    "transfer_time timestamp_ntz, cashout_time timestamp_ntz"
)


def build_alerts(transactions: DataFrame, listed: DataFrame) -> DataFrame:
    """Return a row per message and alert: ``over_limit``, ``listed_sender`` or ``listed_recipient``."""
    account_cols = {"listed_sender": "nameOrig", "listed_recipient": "nameDest"}
    flagged = transactions.withColumn("over_limit", when(is_over_limit(), "over_limit"))
    for alert, join_key in account_cols.items():
        watchlist = listed.select(
            col("account").alias(join_key), lit(alert).alias(alert)
        )
        flagged = balanced_join(
            flagged, watchlist, [join_key], "left", keys_like=transactions
        )
    return flagged.select(
        "message_id",
        explode(array("over_limit", *account_cols)).alias("alert"),
        "transactionID",
        "nameOrig",
        "nameDest",
        "amount",
        col("timestamp").alias("event_time"),
    ).filter(col("alert").isNotNull())


def keep_alerts(
    topic: Topic, warehouse: Warehouse, listed: DataFrame, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Stream alerts to a table and return it. ``listed`` is a watchlist of distinct accounts."""

    def build_batch_alerts(batch_df: DataFrame) -> DataFrame:
        return build_alerts(batch_df, listed)

    return stream_to_append_table(
        read_transaction_stream(topic, pace),
        warehouse,
        ALERTS_TABLE,
        pace,
        build_batch_alerts,
    )


def keep_cash_out_pairs(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update and return the table of transfers whose amount is cashed out within a day.

    Transfers and cash-outs are partitioned by day, and each micro-batch is joined with the same and
    adjacent days. A pair is appended by the batch that contains its second leg, regardless of
    arrival order or delay, so the join needs no streaming state.
    """
    legs = read_transaction_stream(topic, pace, "TRANSFER", "CASH_OUT").filter(
        isnotnull("timestamp")
    )
    legs = legs.select(*_LEG_FIELDS, lit(0).cast("long").alias("batch_id"))
    legs_table = warehouse.append_table(LEGS_TABLE, legs.schema)
    pairs_table = warehouse.append_table(PAIRS_TABLE, StructType.fromDDL(_PAIRS_SCHEMA))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_legs = materialize(
            batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        )
        epoch_day = unix_date(day_of("timestamp"))
        legs_table.append(new_legs, batch_label(batch_id), folder_by=epoch_day)
        days = [day for (day,) in new_legs.select(epoch_day).distinct().collect()]
        candidates = legs_table.read_subfolders(
            {str(day + offset) for day in days for offset in (-1, 0, 1)}
        )
        previous_legs = candidates.filter(col("batch_id") < batch_id)
        pairs_table.append(_new_pairs(new_legs, previous_legs), batch_label(batch_id))

    run(legs, process_batch, warehouse, PAIRS_TABLE, pace)
    return pairs_table.read()


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for over-limit transfers and transactions involving known fraud recipients."""
    watchlist = materialize(build_watchlist(datasets.raw_transactions(spark, data_dir)))
    return keep_alerts(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark), watchlist
    )


def stream_transfer_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed transfers whose recipient cashes out the same amount within 24 hours."""
    return keep_cash_out_pairs(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def _new_pairs(new_legs: DataFrame, previous_legs: DataFrame) -> DataFrame:
    """Return the pairs with at least one new leg. Hot keys on either side are salted."""
    select_transfers, select_cash_outs = (
        partial(leg_fn, id_column="message_id")
        for leg_fn in (transfer_legs, cash_out_legs)
    )
    joined = skew_join_distinct(
        select_transfers(previous_legs.union(new_legs)),
        select_cash_outs(new_legs),
        LEG_JOIN_KEYS,
    ).unionByName(
        skew_join_distinct(
            select_cash_outs(previous_legs), select_transfers(new_legs), LEG_JOIN_KEYS
        )
    )
    return filter_pairs_within_window(joined).withColumnsRenamed(
        {"transfer_id": "transfer_message", "cashout_id": "cashout_message"}
    )
