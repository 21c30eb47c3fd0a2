"""Compaction of the stream table's small files into daily partitions for efficient reads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from tallyhouse.functions.values import total
from tallyhouse.schema import MESSAGE_SCHEMA
from tallyhouse.sources.messages import event_time
from tallyhouse.storage.layouts import by_day
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.ingest import STREAM_TABLE
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace
from tallyhouse.streaming.sinks import MergedTable, unchanged

COMPACTED = MergedTable(
    "stream_transactions_by_day",
    by_day("event_time", "transactionID"),
    combine=unchanged,
)


def compact(warehouse: Warehouse, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
    """Compact the appends since the last run into the day-partitioned table and return it.

    Adds the ``event_time`` and ``p_day`` columns. Partitions with new rows are rewritten into a few
    large files; the others are untouched. The stream table is read as a streaming source, so the
    checkpoint tracks which appends have been processed.
    """
    appends = warehouse.append_table(STREAM_TABLE, MESSAGE_SCHEMA).stream(
        trigger.batch_size
    )
    compacted = COMPACTED.keep(
        appends.withColumn("event_time", event_time()), warehouse, trigger
    )
    if COMPACTED.exists(warehouse):
        return warehouse.read(COMPACTED.name)
    return COMPACTED.layout.arrange(compacted)


def daily_totals(compacted: DataFrame) -> DataFrame:
    """Return the row count, distinct ID count and total amount for each daily partition."""
    return compacted.groupBy("p_day").agg(
        count("*").alias("n_rows"),
        count_distinct("transactionID").alias("n_ids"),
        total("amount").alias("total_amount"),
    )
