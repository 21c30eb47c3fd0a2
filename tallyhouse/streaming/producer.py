"""A producer that publishes each row of the CSV exports to a topic as a JSON message."""

import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, isnotnull, when

from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.schema import MESSAGE_SCHEMA
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import Exports, data_lines
from tallyhouse.sources.lines import (
    REJECT_SCHEMA,
    fail_on_rejects,
    valid_lines,
    parse_lines,
    rejected_lines,
)
from tallyhouse.sources.messages import encode_payload
from tallyhouse.sources.topics import FolderTopic, Topic
from tallyhouse.storage.scratch import cached, materialize, scratch_scope
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run
from tallyhouse.streaming.sinks import batch_label

JOB = "publish"
UNPUBLISHABLE_TABLE = "unpublishable_lines"
TRIAL_ROWS = 35

_LINE_KEYS = ["file_name", "line_no"]


@dataclass(frozen=True)
class Producer:
    """Publishes the lines of ``.csv`` files that have 13 fields and nine parseable numbers.

    Invalid lines are recorded in ``unpublishable_lines``; if ``strict``, they also fail the run
    before any message in their micro-batch is sent. ``rows_per_second`` limits the publish rate.
    """

    exports: Exports
    topic: Topic
    warehouse: Warehouse
    rows_per_second: int | None = None
    strict: bool = False

    def run(self, trigger: Pace = AVAILABLE_NOW) -> None:
        """Publish new files, resuming from the last checkpoint."""
        run(
            self.exports.stream(trigger.batch_size),
            self.handle,
            self.warehouse,
            JOB,
            trigger,
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch of the export stream."""
        self._publish(
            data_lines(self.exports.numbered(batch_df)), batch_label(batch_id)
        )

    def trial(self, rows_per_file: int = TRIAL_ROWS) -> None:
        """Publish the first data lines of each file once. Invalid lines count toward the limit."""
        with scratch_scope():
            self._publish(
                materialize(self.exports.first_data_lines(rows_per_file)), "first-rows"
            )

    @cached_property
    def _unpublishable(self) -> AppendTable:
        return self.warehouse.append_table(UNPUBLISHABLE_TABLE, REJECT_SCHEMA)

    def _publish(self, lines: DataFrame, label: str) -> None:
        encoded = (
            parse_lines(lines, MESSAGE_SCHEMA, allow_empty=False)
            .withColumn("line_text", when(isnotnull("reason"), col("line_text")))
            .select(*REJECT_SCHEMA.names, encode_payload().alias("payload"))
        )
        with cached(encoded):
            self._unpublishable.append(rejected_lines(encoded), label)
            if self.strict:
                fail_on_rejects(self._unpublishable.read([label]))
            self._send(valid_lines(encoded).select(*_LINE_KEYS, "payload"), label)

    def _send(self, messages: DataFrame, label: str) -> None:
        """Send all messages at once or, if throttled or resuming, in order at one chunk per second."""
        n_sent = self.topic.n_published(label)
        if not n_sent and not self.rows_per_second:
            self.topic.publish(messages, label, 0)
            return
        numbered = materialize(
            add_row_numbers(messages, _LINE_KEYS, "position", first=0)
        )
        n_messages = numbered.count()
        chunk_size = self.rows_per_second or n_messages
        next_send_time = time.monotonic()
        for offset in range(n_sent, n_messages, chunk_size):
            time.sleep(max(next_send_time - time.monotonic(), 0))
            next_send_time = time.monotonic() + 1
            in_chunk = col("position").between(offset, offset + chunk_size - 1)
            self.topic.publish(numbered.filter(in_chunk), label, offset)


def warehouse_topic(warehouse: Warehouse) -> FolderTopic:
    """Create a file-backed topic inside the warehouse, for running without a broker."""
    return FolderTopic.create(warehouse.spark, f"{warehouse.root.path}/topic")


def stream_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the exports and return each payload with its file, line number and selected fields."""
    warehouse = Warehouse.temporary(spark)
    topic = warehouse_topic(warehouse)
    Producer(datasets.csv_lines(spark, data_dir), topic, warehouse).run()
    fields = ("transactionID", "amount", "nameDest", "timestamp")
    return _read_published_messages(topic).select(
        *_LINE_KEYS, *[f"message.{name}" for name in fields], "payload"
    )


def stream_first_rows(
    spark: SparkSession,
    data_dir: str,
    rows_per_file: int = TRIAL_ROWS,
    rows_per_second: int | None = 10_000,
) -> DataFrame:
    """Publish each file's first rows as a throttled trial run and return the parsed messages."""
    warehouse = Warehouse.temporary(spark)
    topic = warehouse_topic(warehouse)
    producer = Producer(
        datasets.csv_lines(spark, data_dir), topic, warehouse, rows_per_second
    )
    producer.trial(rows_per_file)
    return _read_published_messages(topic).select(*_LINE_KEYS, "message.*")


def _read_published_messages(topic: FolderTopic) -> DataFrame:
    payload_json = col("payload").cast("string")
    message = from_json(payload_json, MESSAGE_SCHEMA, {"mode": "FAILFAST"})
    return topic.read().select(
        *_LINE_KEYS, payload_json.alias("payload"), message.alias("message")
    )
