"""Message topics. Every implementation exposes deliveries to consumers with ``DELIVERY_SCHEMA``."""

from datetime import timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    localtimestamp,
    monotonically_increasing_id,
    shiftleft,
    unix_micros,
)
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.clock import (
    EPOCH,
    MICROSECOND,
    interval_literal,
    time_literal,
)
from tallyhouse.storage.files import Location
from tallyhouse.storage.tables import AppendTable

# A redelivered message has the same values in all three columns.
DELIVERY_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampNTZType()),
        StructField("payload", BinaryType()),
    ]
)
_STORED_SCHEMA = StructType(
    [
        *DELIVERY_SCHEMA,
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
    ]
)
_KAFKA_BATCH_SIZE = 500_000_000
_KAFKA_OFFSET_BITS = 48


class Topic(Protocol):
    """Topic interface for producers and consumers."""

    def subscribe(self, batch_size: int | None) -> DataFrame:
        """Stream deliveries, at most ``batch_size`` topic-specific units per micro-batch."""

    def without_redeliveries(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate redelivered messages in the subscribed stream."""

    def n_published(self, batch_label: str) -> int:
        """Return how many messages in a producer batch are known to be published already."""

    def publish(self, messages: DataFrame, batch_label: str, start_offset: int) -> None:
        """Publish a batch's messages (``payload``, file and line) from ``start_offset``."""


class FolderTopic:
    """A Parquet-backed topic, written by a single producer or a broker's subscription export.

    A resumed producer writes no duplicates, but a broker may redeliver a message at any time. If
    ``redelivers_within`` bounds that delay, consumers evict older message ids from their state.
    """

    def __init__(
        self, spark: SparkSession, path: str, redelivers_within: timedelta | None = None
    ):
        self._table = AppendTable(Location(spark, path), _STORED_SCHEMA)
        self._id_markers = self._table.location / "_ids"
        self._redelivers_within = redelivers_within

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> "FolderTopic":
        """Return the topic at ``path``, creating the directory if needed."""
        Location(spark, path).make_folder()
        return cls(spark, path)

    def read(self) -> DataFrame:
        """Read all deliveries so far, with their source file and line number where known."""
        return self._table.read()

    def subscribe(self, batch_size: int | None) -> DataFrame:
        """Stream deliveries, at most ``batch_size`` files per micro-batch."""
        return self._table.stream(batch_size).select(*DELIVERY_SCHEMA.names)

    def without_redeliveries(self, deliveries: DataFrame) -> DataFrame:
        """Deduplicate the subscribed stream by message id without dropping late messages."""
        if self._redelivers_within is None:
            return deliveries.dropDuplicates(["message_id"])
        # The watermark uses processing time, so it expires ids but never drops a message as late.
        return (
            deliveries.withColumn("arrival", current_timestamp())
            .withWatermark(
                "arrival", f"{self._redelivers_within.total_seconds()} seconds"
            )
            .dropDuplicatesWithinWatermark(["message_id"])
            .drop("arrival")
        )

    def n_published(self, batch_label: str) -> int:
        """Count the committed messages in a producer batch."""
        labels = self._table.labels(f"{batch_label}-from-*")
        return self._committed(labels).count() if labels else 0

    def publish(self, messages: DataFrame, batch_label: str, start_offset: int) -> None:
        """Append the messages with a publish time and ids greater than all existing ones.

        A marker file first records the current maximum id and the append that continues from it.
        """
        label = f"{batch_label}-from-{start_offset:015d}"
        last_id = self._last_id()
        if not (marker := self._id_markers / f"{last_id:019d}" / label).exists():
            marker.touch()
        metadata_cols = {
            "message_id": monotonically_increasing_id() + last_id + 1,
            "publish_time": localtimestamp(),
        }
        self._table.append(messages.withColumns(metadata_cols), label)

    def _last_id(self) -> int:
        marker_id = self._id_markers.last_name("[0-9]*")
        if marker_id is None:
            return (
                _max_message_id(self.read())
                if self._table.location.names("[!_]*")
                else 0
            )
        labels = (self._id_markers / marker_id).names("*")
        return max(int(marker_id), _max_message_id(self._committed(labels)))

    def _committed(self, labels: list[str]) -> DataFrame:
        """Read the committed appends among ``labels``, completing any that were interrupted."""
        committed_labels = [label for label in labels if self._table.holds(label)]
        for label in committed_labels:
            self._table.bring_into_view(label)
        return self._table.read(committed_labels)


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package.

    Kafka cannot report what an interrupted producer already sent, so a resumed producer
    republishes its last micro-batch with new message ids.
    """

    def __init__(self, spark: SparkSession, servers: str, name: str):
        self._spark, self._name = spark, name
        self._connection = {"kafka.bootstrap.servers": servers}

    def subscribe(self, batch_size: int | None) -> DataFrame:
        """Stream deliveries from the earliest offset, at most ``batch_size`` per micro-batch."""
        records = self._spark.readStream.format("kafka").load(
            subscribe=self._name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=batch_size or _KAFKA_BATCH_SIZE,
            **self._connection,
        )
        return kafka_deliveries(records)

    def without_redeliveries(self, deliveries: DataFrame) -> DataFrame:
        """Return the stream unchanged, since Spark's checkpointing delivers each offset once."""
        return deliveries

    def n_published(self, batch_label: str) -> int:
        """Always return 0."""
        return 0

    def publish(self, messages: DataFrame, batch_label: str, start_offset: int) -> None:
        """Write the payloads to the Kafka topic."""
        records = messages.select(col("payload").alias("value"))
        records.write.save(format="kafka", topic=self._name, **self._connection)


def kafka_deliveries(records: DataFrame) -> DataFrame:
    """Convert Kafka records to deliveries with UTC timestamps and ids from partition and offset."""
    partition_bits = shiftleft(col("partition").cast("long"), _KAFKA_OFFSET_BITS)
    return records.select(
        (partition_bits + col("offset")).alias("message_id"),
        (
            time_literal(EPOCH)
            + interval_literal(MICROSECOND) * unix_micros("timestamp")
        ).alias("publish_time"),
        coalesce("value", lit(b"")).alias("payload"),
    )


def _max_message_id(deliveries: DataFrame) -> int:
    return deliveries.agg(F.max("message_id")).first()[0] or 0
