"""Topic health metrics, aggregated by publish hour."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, greatest, lit

from tallyhouse.functions.clock import HOUR, floor_time, interval_literal
from tallyhouse.functions.values import evaluate_once
from tallyhouse.plans.staging import to_staging
from tallyhouse.quality.column_tests import STAGING_TESTS
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import decode_payloads, event_time
from tallyhouse.sources.topics import Topic
from tallyhouse.storage.layouts import by_day
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace
from tallyhouse.streaming.sinks import MergedTable

HEALTH = MergedTable("stream_health", by_day("publish_hour"), ["publish_hour"])
TOLERATED_DELAY = timedelta(seconds=60)


def keep_health(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Update and return hourly counts of deliveries, distinct messages and data quality issues."""
    deliveries = topic.subscribe(pace.batch_size)
    flags = deliveries.select(
        "publish_time", lit(True).alias("n_deliveries")
    ).unionByName(
        _message_health_flags(topic.without_redeliveries(deliveries)),
        allowMissingColumns=True,
    )
    hourly_counts = flags.groupBy(
        floor_time("publish_time", HOUR).alias("publish_hour")
    ).agg(
        *[
            count_if(name).alias(name)
            for name in flags.columns
            if name != "publish_time"
        ]
    )
    return HEALTH.keep(hourly_counts, warehouse, pace)


def stream_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly metrics on redeliveries, invalid messages, column test failures and delays."""
    return keep_health(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )


def _message_health_flags(messages: DataFrame) -> DataFrame:
    """Return one row per message with a boolean flag for each health metric."""

    def fails_any_test(kind: str) -> Column:
        return greatest(*[test.fails() for test in STAGING_TESTS if test.kind == kind])

    is_valid = col("reason").isNull()
    is_delayed = col("publish_time") > col("date_transaction") + interval_literal(
        TOLERATED_DELAY
    )
    decoded = decode_payloads(messages).withColumn(
        "timestamp", evaluate_once(event_time())
    )
    return to_staging(decoded, "publish_time", "reason").select(
        "publish_time",
        lit(True).alias("n_messages"),
        (~is_valid).alias("n_invalid"),
        (is_valid & fails_any_test("not_null")).alias("n_with_nulls"),
        (is_valid & fails_any_test("accepted_values")).alias("n_bad_type"),
        (is_valid & is_delayed).alias("n_delayed"),
    )
