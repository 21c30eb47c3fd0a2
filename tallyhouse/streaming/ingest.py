"""A consumer that ingests every delivery, and a relay that runs it alongside the producer."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import StructType

from tallyhouse.schema import MESSAGE_SCHEMA
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import VALIDATION_FIELDS, decode_payloads
from tallyhouse.sources.topics import DELIVERY_SCHEMA, Topic
from tallyhouse.storage.scratch import cached
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming import producer
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run, running
from tallyhouse.streaming.sinks import batch_label

JOB = "ingest"
STREAM_TABLE = "stream_transactions"
DEAD_LETTER_TABLE = "dead_letters"
DEAD_LETTER_SCHEMA = StructType([*DELIVERY_SCHEMA, *VALIDATION_FIELDS])

_RELAY_POLL_SECONDS = 0.2


class Ingest:
    """Appends each valid delivery to the stream table, including redeliveries.

    Invalid deliveries go to the dead-letter table with their rejection reason and raw payload.
    """

    def __init__(self, topic: Topic, warehouse: Warehouse):
        self._topic, self._warehouse = topic, warehouse
        self.table = warehouse.append_table(STREAM_TABLE, MESSAGE_SCHEMA)
        self.dead_letters = warehouse.append_table(
            DEAD_LETTER_TABLE, DEAD_LETTER_SCHEMA
        )

    def run(self, trigger: Pace = AVAILABLE_NOW) -> None:
        """Consume new deliveries, resuming from the last checkpoint."""
        run(
            self._topic.subscribe(trigger.batch_size),
            self.handle,
            self._warehouse,
            JOB,
            trigger,
        )

    def handle(self, deliveries: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch once and append its valid and invalid rows to their tables."""
        is_valid = col("reason").isNull()
        invalid_payload = when(~is_valid, col("payload"))
        with cached(
            decode_payloads(deliveries).withColumn("payload", invalid_payload)
        ) as decoded:
            self.table.append(decoded.filter(is_valid), batch_label(batch_id))
            self.dead_letters.append(decoded.filter(~is_valid), batch_label(batch_id))


def relay(source: producer.Producer, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
    """Run the producer and the consumer concurrently and return the stream table.

    Both stop when all exports are processed or the time limit is reached. Each has its own
    checkpoint, so a later run resumes them independently.
    """
    warehouse = source.warehouse
    consumer = Ingest(source.topic, source.warehouse)
    lines = source.exports.stream(trigger.batch_size)
    deliveries = source.topic.subscribe(None)
    consumer_trigger = replace(
        trigger, poll_seconds=trigger.poll_seconds or _RELAY_POLL_SECONDS
    )
    with (
        running(
            deliveries, consumer.handle, warehouse, JOB, consumer_trigger
        ) as consumer_query,
        running(
            lines, source.handle, warehouse, producer.JOB, trigger
        ) as producer_query,
    ):
        while consumer_query.isActive and not producer_query.awaitTermination(1):
            pass
        consumer_query.processAllAvailable()
    return consumer.table.read()


def stream_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: publish CSV rows as JSON and ingest them into the stream table."""
    warehouse = Warehouse.temporary(spark)
    exports = datasets.csv_lines(spark, data_dir)
    topic = producer.warehouse_topic(warehouse)
    return relay(producer.Producer(exports, topic, warehouse))


def stream_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the stream table: one typed row per valid delivery."""
    return _run_ingest(spark, data_dir).table.read()


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the invalid deliveries with their rejection reasons."""
    dead_letters = _run_ingest(spark, data_dir).dead_letters.read()
    return dead_letters.withColumn("n_bytes", length("payload").cast("long")).drop(
        "payload"
    )


def _run_ingest(spark: SparkSession, data_dir: str) -> Ingest:
    consumer = Ingest(
        datasets.topic_messages(spark, data_dir), Warehouse.temporary(spark)
    )
    consumer.run()
    return consumer
