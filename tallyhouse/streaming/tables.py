"""Streaming transaction tables: deduplicated messages, latest versions and facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, least, lit

from tallyhouse.operators.numbering import greatest_per_group
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import (
    DimensionFrames,
    build_dimensions,
    filter_joinable,
    with_dimension_keys,
)
from tallyhouse.schema import STAGING_COLUMNS
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import decode_payloads, message_transactions
from tallyhouse.sources.topics import Topic
from tallyhouse.storage.layouts import by_id_range
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.consumer import read_message_stream, read_transaction_stream
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace
from tallyhouse.streaming.sinks import MergedTable, stream_to_append_table

MESSAGES_TABLE = "stream_messages"
FACT_TABLE = "stream_fact"


def published_versions(deliveries: DataFrame) -> DataFrame:
    """Convert deliveries with a transaction id to staging rows with message id and publish time."""
    transactions = message_transactions(decode_payloads(deliveries))
    return to_staging(
        transactions.filter(isnotnull("transactionID")), "message_id", "publish_time"
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each transaction's latest version by publish time, regardless of arrival order."""
    return greatest_per_group(
        versions, ["id_transaction"], ["publish_time", "message_id"]
    )


LATEST = MergedTable(
    "stream_latest",
    by_id_range("id_transaction", ids_per_run=5_000_000, partitions=1 << 16),
    ["id_transaction"],
    latest_versions,
)


def keep_messages(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Maintain and return a table of valid, deduplicated messages."""
    return stream_to_append_table(
        read_message_stream(topic, pace), warehouse, MESSAGES_TABLE, pace
    )


def keep_latest(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Upsert the latest version of each transaction and return the table.

    Redeliveries cannot change which version is the latest, so the query is stateless.
    """
    versions = published_versions(topic.subscribe(pace.batch_size))
    return LATEST.keep(versions, warehouse, pace, latest_versions)


def keep_facts(
    topic: Topic,
    warehouse: Warehouse,
    dimensions: DimensionFrames,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return a streaming fact table with foreign keys to ``dimensions``.

    A failed dimension lookup yields a null key and sets ``resolved`` to false.
    """
    keys = [dimension.key for dimension in dimensions]
    is_resolved = least(lit(True), *[isnotnull(key) for key in keys]).alias("resolved")

    def build_facts(batch_df: DataFrame) -> DataFrame:
        enriched = with_dimension_keys(batch_df, dimensions)
        return enriched.select("message_id", *STAGING_COLUMNS, *keys, is_resolved)

    staged = filter_joinable(
        to_staging(read_transaction_stream(topic, pace), "message_id")
    )
    return stream_to_append_table(staged, warehouse, FACT_TABLE, pace, build_facts)


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream into a table with one row per message."""
    return keep_messages(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published version of each transaction on the topic."""
    return keep_latest(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's messages as fact rows, using dimensions built from the batch table."""
    dimensions = build_dimensions(
        to_staging(datasets.raw_transactions(spark, data_dir))
    )
    topic = datasets.topic_messages(spark, data_dir)
    return keep_facts(topic, Warehouse.temporary(spark), dimensions)
