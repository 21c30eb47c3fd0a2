"""Materialization of intermediate results in the cluster's shared checkpoint directory.

Materializing a result protects it from executor loss, truncates the lineage of iterative jobs, and
gives the optimizer accurate size statistics.
"""

import atexit
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.files import Location

_scope: ContextVar[ExitStack | None] = ContextVar("scratch scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="tallyhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    context.setCheckpointDir(temp_dir.name)
    return context.getCheckpointDir()


class ScratchFolder(Location):
    """A uniquely named folder under the shared checkpoint directory."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{get_checkpoint_dir(spark)}/tallyhouse-{uuid.uuid4().hex}"
        )
        register_cleanup(self.discard)

    def hold(self, frame: DataFrame) -> DataFrame:
        """Write the DataFrame to this folder as Parquet and read it back."""
        frame.write.parquet(self.path)
        return self.spark.read.schema(frame.schema).parquet(self.path)

    def hold_bucketed(self, frame: DataFrame, key: str) -> DataFrame:
        """Like ``hold``, but bucket by ``key`` so that later joins on it avoid a shuffle.

        Input that is already partitioned by the key produces one file per bucket.
        """
        table_name = f"scratch_{uuid.uuid4().hex}"
        writer = frame.write.bucketBy(get_shuffle_partitions(self.spark), key)
        writer.saveAsTable(table_name, "parquet", path=self.path)
        bucketed_df = self.spark.table(table_name)
        # Bucketing requires a catalog table. The DataFrame's bucket spec and files survive the drop.
        self.spark.sql(f"DROP TABLE {table_name}")
        return bucketed_df

    def discard(self) -> None:
        """Delete the folder, invalidating any DataFrames read from it."""
        self._system.delete(self._path, True)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run when the innermost ``scratch_scope``, if any, exits."""
    if scope := _scope.get():
        scope.callback(callback)


def materialize(frame: DataFrame) -> DataFrame:
    """Write the DataFrame to durable storage so later steps can reuse it without recomputation."""
    return ScratchFolder(frame.sparkSession).hold(frame)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch on the executors for multiple writes. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class LoopState:
    """The materialized state of an iterative job. Only the latest version is retained."""

    def __init__(self, bucket_key: str | None = None) -> None:
        self._bucket_key = bucket_key
        self._folder: ScratchFolder | None = None

    def advance(self, frame: DataFrame) -> DataFrame:
        """Materialize the next version and delete the previous one."""
        previous_folder, self._folder = self._folder, ScratchFolder(frame.sparkSession)
        if self._bucket_key:
            materialized_df = self._folder.hold_bucketed(frame, self._bucket_key)
        else:
            materialized_df = self._folder.hold(frame)
        if previous_folder:
            previous_folder.discard()
        return materialized_df
