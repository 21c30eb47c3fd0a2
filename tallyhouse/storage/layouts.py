"""Table layouts: how rows are partitioned into directories and sorted within files."""

from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from itertools import pairwise
from statistics import median_low

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    least,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from tallyhouse.session import get_shuffle_partitions, create_small_dataframe
from tallyhouse.sizes import estimate_input_bytes, estimate_shuffle_partitions

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_TABLE_TASKS = 32
# The id span can grow by this factor before two id ranges share a partition.
_GROWTH_FACTOR = 4
_QUANTILES = 20
_MAX_ID_RANGE_SIZE = 1 << 62
_ROWS_PER_HASH_PARTITION = 100_000
_FEWEST_HASH_PARTITIONS = 16
_MOST_HASH_PARTITIONS = 1 << 16
# A run of rows gets its own file if it reaches this row count or this fraction of its partition.
_ROWS_WORTH_A_FILE = 100_000
_SHARE_WORTH_A_FILE = 1 / 16
# Existing files use a size threshold instead. This value is Spark's default file open cost.
_MIN_FILE_BYTES = 4 << 20
_ROWS_PER_TASK = 500_000
_CONTIGUOUS_CHUNK_SIZE = 1 << 17
_FILE = "_origin_file"
_SPLIT = "_origin_split"
_SETTLED = "_is_settled"


@dataclass(frozen=True)
class Layout:
    """A partition column, the SQL expression that computes it, and the sort order per partition.

    Set ``come_grouped`` if rows arrive in long single-partition runs, to write without a shuffle.
    Otherwise, such runs are detected from row counts for rows tagged by ``with_source_file``.
    ``packed`` enables compact file encoding. Use it only for wide rows: Spark estimates table size
    from file sizes and would broadcast far too many narrow rows.
    """

    column: str
    expression: str
    cluster_by: Sequence[str] = ()
    come_grouped: bool = False
    packed: bool = False

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Add the partition column, then distribute and sort the rows for writing.

        Rebalancing gives a small partition one file and splits a large one across tasks. It would
        leave one task to open every file of a small table, so those are repartitioned instead.
        """
        keyed_df = rows.withColumn(self.column, F.expr(self.expression))
        has_source_file = _FILE in rows.columns
        if self.come_grouped and not has_source_file:
            grouped_df = keyed_df
        elif estimate_shuffle_partitions(rows) <= 1:
            n_tasks = min(get_shuffle_partitions(rows.sparkSession), _SMALL_TABLE_TASKS)
            grouped_df = keyed_df.drop(_FILE, _SPLIT, _SETTLED).repartition(
                n_tasks, self.column
            )
        elif has_source_file:
            grouped_df = self._gather_strays(_with_default_markers(keyed_df))
        else:
            grouped_df = keyed_df.hint("rebalance", self.column)
        return grouped_df.sortWithinPartitions(self.column, *self.cluster_by)

    def partition_name(self) -> Column:
        """Return an expression for each row's partition name."""
        return coalesce(F.expr(self.expression).cast("string"), lit(_NULL_PARTITION))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Collect the distinct partition names of the rows."""
        return {
            name for (name,) in rows.select(self.partition_name()).distinct().collect()
        }

    def joining(
        self, rows: DataFrame, existing_partitions: Collection[str]
    ) -> DataFrame:
        """Clear the source file of rows added to existing partitions, so that they share a file."""
        if self.come_grouped or _FILE not in rows.columns:
            return rows
        return rows.withColumn(
            _FILE, when(~self.partition_name().isin(*existing_partitions), col(_FILE))
        )

    def deal(self, rows: DataFrame, task_col: str) -> tuple[DataFrame, int]:
        """Return the rows with a write task id in ``task_col``, and the number of tasks.

        Small partitions share a task and large ones are salted across several. The salt derives
        from a row's position in its file, or else from its values, so it is stable across reads.
        """
        spark = rows.sparkSession
        partition_name = self.partition_name()
        row_counts = sorted(rows.groupBy(partition_name).count().collect())
        rows_per_core = (
            sum(n_rows for _, n_rows in row_counts)
            // spark.sparkContext.defaultParallelism
            + 1
        )
        rows_per_task = min(rows_per_core, _ROWS_PER_TASK)
        row_offset = 0
        task_ranges = []
        for partition, n_rows in row_counts:
            task_ranges.append(
                (partition, row_offset // rows_per_task, n_rows // _ROWS_PER_TASK + 1)
            )
            row_offset += n_rows
        chunk_expr = f"hash(_metadata.file_path) + _metadata.row_index div {_CONTIGUOUS_CHUNK_SIZE}"
        salted_df = _with_file_metadata(
            rows, {"_draw": chunk_expr}, otherwise=F.hash(*rows.columns)
        )
        tasks_df = create_small_dataframe(
            spark, task_ranges, "_partition string, _first int, _n_tasks int"
        )
        task_id = (
            (col("_first") + pmod("_draw", "_n_tasks")).cast("int").alias(task_col)
        )
        assigned_df = salted_df.join(
            broadcast(tasks_df), partition_name == col("_partition")
        )
        return (
            assigned_df.select(*rows.columns, task_id),
            row_offset // rows_per_task + 1,
        )

    def _gather_strays(self, df: DataFrame) -> DataFrame:
        """Shuffle only the rows whose source file has too few rows of the same partition."""
        long_runs, short_runs = self._split_runs(df.filter(isnotnull(_FILE)))
        grouped_df = df.filter(_SETTLED).unionByName(long_runs)
        ungrouped_df = df.filter(~col(_SETTLED) & isnull(_FILE)).unionByName(short_runs)
        columns = df.drop(_FILE, _SPLIT, _SETTLED).columns
        return grouped_df.select(columns).union(
            ungrouped_df.select(columns).hint("rebalance", self.column)
        )

    def _split_runs(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those already grouped by their source files and those needing a shuffle.

        Splitting requires a second full scan, so it is done only when the short runs would more
        than double the number of output files.
        """
        if self.come_grouped or not df.inputFiles():
            return df, df.limit(0)
        rows = df.withColumn("_run", xxhash64(_FILE, self.column))
        counts_df = rows.groupBy(self.column, "_run", _SPLIT).count()
        # Ordering by run lets both windows share one sort.
        ordered_window = Window.partitionBy(self.column).orderBy("_run")
        partition_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        relative_threshold = F.sum("count").over(partition_window) * _SHARE_WORTH_A_FILE
        avg_run_length = avg("count").over(Window.partitionBy(self.column, "_run"))
        is_long = avg_run_length >= least(relative_threshold, lit(_ROWS_WORTH_A_FILE))
        classified_df = counts_df.select(when(is_long, col("_run")).alias("long_run"))
        long_run_counts = dict(classified_df.groupBy("long_run").count().collect())
        n_short_runs = long_run_counts.pop(None, 0)
        if n_short_runs <= sum(long_run_counts.values()):
            return df, df.limit(0)
        if not long_run_counts:
            return df.limit(0), df
        long_run_ids = broadcast(
            create_small_dataframe(rows.sparkSession, zip(long_run_counts), "_run long")
        )
        grouped_df, ungrouped_df = (
            rows.join(long_run_ids, "_run", how).drop("_run")
            for how in ("semi", "anti")
        )
        return grouped_df, ungrouped_df


def with_source_file(rows: DataFrame) -> DataFrame:
    """Tag rows with their source file and split. Use for rows that reach a table unshuffled.

    A layout skips the shuffle for rows that their source files already group by partition.
    """
    source_exprs = {
        _FILE: "xxhash64(_metadata.file_path)",
        _SPLIT: "_metadata.file_block_start",
    }
    return _with_file_metadata(rows, source_exprs, otherwise=lit(None).cast("long"))


def mark_already_partitioned(existing_df: DataFrame, n_partitions: int) -> DataFrame:
    """Mark rows that will be written back to the partitions they were read from.

    These rows are already grouped by file, so they are neither counted nor shuffled. Small files
    stay unmarked so that they get compacted and do not accumulate. Spark prunes files by size
    without opening them, so each is read once.
    """
    size_threshold = int(
        estimate_input_bytes(existing_df) / max(n_partitions, 1) * _SHARE_WORTH_A_FILE
    )
    is_large = f"_metadata.file_size >= {min(size_threshold, _MIN_FILE_BYTES)}"
    return _with_file_metadata(existing_df, {_SETTLED: is_large}, otherwise=lit(False))


def combine(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union two DataFrames, filling in missing marker columns.

    A layout shuffles rows that have no source file and are not marked as already partitioned.
    """
    return _with_default_markers(left_df).unionByName(_with_default_markers(right_df))


def by_day(time_col: str, *cluster_by: str) -> Layout:
    """Partition by calendar date, in ``p_day``."""
    return Layout("p_day", f"CAST(`{time_col}` AS DATE)", cluster_by)


def by_hour(time_col: str, *cluster_by: str) -> Layout:
    """Partition by wall-clock hour, in ``p_hour``, regardless of the session time zone."""
    midnight = f"CAST(CAST(`{time_col}` AS DATE) AS TIMESTAMP_NTZ)"
    return Layout(
        "p_hour", f"{midnight} + make_dt_interval(0, hour(`{time_col}`))", cluster_by
    )


def by_hash(key: str, partitions: int) -> Layout:
    """Hash keys evenly into a fixed number of partitions."""
    return Layout("p_hash", f"pmod(xxhash64(`{key}`), {partitions})", (key,))


def fitted_hash(rows: DataFrame, key: str) -> Layout:
    """Return a ``by_hash`` layout sized so that updating a few keys rewrites few rows."""
    target_partitions = max(
        rows.count() // _ROWS_PER_HASH_PARTITION,
        get_shuffle_partitions(rows.sparkSession),
    )
    return by_hash(
        key, min(max(target_partitions, _FEWEST_HASH_PARTITIONS), _MOST_HASH_PARTITIONS)
    )


def by_id_range(key: str, ids_per_run: int, partitions: int) -> Layout:
    """Partition by ranges of consecutive ids, so updates to recent ids touch few partitions.

    Ranges wrap around, which bounds the number of partitions regardless of the id values.
    """
    return Layout("p_range", f"pmod(`{key}` div {ids_per_run}, {partitions})", (key,))


def fit_id_range_layout(rows: DataFrame, key: str, partitions: int) -> Layout:
    """Return a ``by_id_range`` layout sized so that the rows fill about ``partitions`` partitions.

    The range size is based on the median id density, so it is robust to outliers and gaps.
    """
    probabilities = [n / _QUANTILES for n in range(_QUANTILES + 1)]
    quantiles = rows.agg(percentile_approx(key, probabilities, 1000)).first()[0] or []
    spans = [high - low for low, high in pairwise(quantiles) if high > low]
    range_size = min(
        median_low(spans or [0]) * _QUANTILES // partitions + 1, _MAX_ID_RANGE_SIZE
    )
    return by_id_range(key, range_size, partitions * _GROWTH_FACTOR)


def _with_default_markers(rows: DataFrame) -> DataFrame:
    """Add missing marker columns, defaulting to no source file and not already partitioned."""
    defaults = dict.fromkeys((_FILE, _SPLIT), lit(None).cast("long")) | {
        _SETTLED: lit(False)
    }
    return rows.withColumns(
        {name: defaults[name] for name in defaults if name not in rows.columns}
    )


def _with_file_metadata(
    rows: DataFrame, exprs: Mapping[str, str], otherwise: Column
) -> DataFrame:
    """Add columns derived from ``_metadata``, or ``otherwise`` if not read directly from files."""
    if rows.inputFiles():
        with suppress(AnalysisException):
            return rows.withColumns(
                {name: F.expr(expr) for name, expr in exprs.items()}
            )
    return rows.withColumns(dict.fromkeys(exprs, otherwise))
