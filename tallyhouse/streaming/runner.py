"""Utilities for starting and stopping checkpointed streaming queries."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, count, filterfalse
from threading import Event, Lock, Timer

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from tallyhouse.storage.files import Location
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, int], None]

# Without a watermark, state is long-lived, so store it in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_TIMEOUT_MESSAGE = (
    "the micro-batch was cut off at the time limit; the next run takes it up again"
)
_start_lock = Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger settings for a streaming query. By default, process all available data and stop.

    ``batch_size`` caps the files or Kafka messages per micro-batch. ``poll_seconds`` enables a
    processing-time trigger. After ``time_limit`` seconds the query stops, allowing an in-flight
    micro-batch up to ``grace_seconds`` to finish; the next run resumes from the checkpoint.
    """

    batch_size: int | None = None
    poll_seconds: float | None = None
    time_limit: float | None = None
    grace_seconds: float = 30


AVAILABLE_NOW = Pace()


@contextmanager
def running(
    stream: DataFrame,
    handle: BatchHandler,
    warehouse: Warehouse,
    job: str,
    pace: Pace,
    mode: str = "append",
) -> Iterator[StreamingQuery]:
    """Run ``handle`` on each micro-batch until the context exits or the time limit is reached.

    A micro-batch is committed only after ``handle`` returns. On restart, an uncommitted batch is
    replayed with the same id and rows, so ``handle`` must be idempotent.
    """
    stop_requested = Event()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            with scratch_scope():
                handle(batch_df, batch_id)
        except Exception:
            if stop_requested.is_set():
                # An interrupted call's long traceback would overflow the stack of Spark's thread.
                raise InterruptedError(_TIMEOUT_MESSAGE) from None
            raise

    def stop_gracefully() -> None:
        _await_batch_end(query, pace.grace_seconds)
        stop_requested.set()
        query.stop()

    writer = stream.writeStream.outputMode(mode).foreachBatch(process_batch)
    if pace.poll_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(pace.poll_seconds * 1000)} milliseconds"
        )
    with _state_settings(stream.sparkSession):
        query = writer.start(
            checkpointLocation=_prepare_checkpoint(warehouse, job).path
        )
    stop_timer = Timer(pace.time_limit or 0, stop_gracefully)
    if pace.time_limit is not None:
        stop_timer.start()
    try:
        yield query
    except StreamingQueryException as error:
        if _TIMEOUT_MESSAGE not in str(error):
            raise
    finally:
        stop_timer.cancel()
        stop_gracefully()


def run(
    stream: DataFrame,
    handle: BatchHandler,
    warehouse: Warehouse,
    job: str,
    pace: Pace,
    mode: str = "append",
) -> None:
    """Run ``handle`` on each micro-batch, blocking until the query finishes or times out."""
    with running(stream, handle, warehouse, job, pace, mode) as query:
        query.awaitTermination()


def _prepare_checkpoint(warehouse: Warehouse, job: str) -> Location:
    """Return the first usable checkpoint directory for the job.

    A query interrupted during its first offset write leaves a temporary file, and Spark then
    rejects the directory permanently. No data has been consumed yet, so it is safe to skip it.
    """

    def is_partially_initialized(directory: Location) -> bool:
        has_progress = directory.last_name("{offsets,commits,state}/[!.]*") is not None
        return not has_progress and directory.last_name("offsets/*") is not None

    names = chain([job], (f"{job}.{attempt}" for attempt in count(1)))
    return next(
        filterfalse(
            is_partially_initialized,
            (warehouse.root / "checkpoints" / n for n in names),
        )
    )


def _await_batch_end(query: StreamingQuery, timeout_seconds: float) -> None:
    def get_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return None if progress is None else progress.timestamp

    deadline = time.monotonic() + timeout_seconds
    initial_timestamp = get_progress_timestamp()
    while (
        time.monotonic() < deadline
        and query.isActive
        and query.status["isTriggerActive"]
    ):
        if get_progress_timestamp() != initial_timestamp:
            return
        time.sleep(0.01)


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily set any missing state store configs, so a query can copy them at startup."""
    with _start_lock:
        settings = {
            **_STATE_SETTINGS,
            SHUFFLE_PARTITIONS: get_shuffle_partitions(spark),
        }
        missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
