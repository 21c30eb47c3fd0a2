"""Read CSV export files as lines with their file names and line numbers."""

from collections.abc import Collection, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.numbering import top_n_per_group
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.lines import is_fast_path_line, parse_lines
from tallyhouse.storage.files import Location, stream_options
from tallyhouse.storage.scratch import materialize

SUFFIX = ".csv"
LINE_SCHEMA = "file_name string, line_no bigint, line_text string"

# Spark reads the blocks of a large file in parallel, preserving line order within each block.
_BLOCK_KEYS = ["file_name", "block_start"]


class Exports:
    """Reader for a directory of export files, a single file, or an archive of their lines.

    File names are paths relative to the directory. An archive is a Parquet table with
    ``LINE_SCHEMA`` whose path ends in ``.parquet``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._archived = self.location.path.endswith(".parquet")
        self._chosen = lit(True)
        if not self.location.exists():
            raise FileNotFoundError(f"no exports at {path}")
        if self.location.is_file() and not self.location.path.endswith(
            (SUFFIX, ".parquet")
        ):
            raise ValueError(f"only {SUFFIX} files are accepted, not {path}")

    def file_names(self) -> DataFrame:
        """List the ``file_name`` of every export file without opening any of them."""
        if self._archived:
            return self._read().select("file_name").distinct()
        paths = create_small_dataframe(
            self.spark, zip(self._read().inputFiles()), "path string"
        )
        return paths.select(self._relative_name("path").alias("file_name")).filter(
            self._chosen
        )

    def only(self, file_names: Collection[str]) -> "Exports":
        """Return a copy restricted to the given files. Other files are not opened."""
        subset = copy(self)
        subset._chosen = col("file_name").isin(list(file_names))
        return subset

    def parsed(self) -> tuple[DataFrame, DataFrame]:
        """Parse the data lines into valid transactions and rejected lines with line numbers.

        Files are scanned once, and the parsed lines are materialized with their scan order.
        That order is used to identify headers and to number the few rejected lines.
        """
        is_valid = col("reason").isNull()
        if self._archived:
            lines = data_lines(self._read())
            slow_path_df = lines.filter(~is_fast_path_line())
            return parse_lines(lines).filter(is_valid), parse_lines(
                slow_path_df
            ).filter(~is_valid)
        scanned_df = self._read().filter(in_accepted_file())
        lines = parse_lines(
            scanned_df.withColumn("serial", monotonically_increasing_id())
        )
        lines = materialize(
            lines.withColumn("line_text", when(~is_valid, col("line_text")))
        )
        blocks = _block_offsets(
            lines, F.min(when(is_valid, col("serial"))).alias("serial")
        )
        # A header appears among the valid lines only if it parses as a transaction.
        headers = materialize(blocks.filter(_line_no() == 1).select("serial"))
        rejected_df = lines.filter(~is_valid).join(blocks.drop("serial"), _BLOCK_KEYS)
        return (
            balanced_join(lines.filter(is_valid), headers, ["serial"], "anti"),
            rejected_df.withColumn("line_no", _line_no()).filter(is_data_line()),
        )

    def refused_files(self) -> DataFrame:
        """Return ``n_lines`` per file with an unsupported suffix. Accepted files are not opened."""
        rejected_df = self._read().filter(~in_accepted_file())
        return rejected_df.groupBy("file_name").agg(count("*").alias("n_lines"))

    def lines(self, predicate: Column | None = None) -> DataFrame:
        """Return lines with ``LINE_SCHEMA``, optionally filtered on file name and text."""
        return self.numbered(self._read(), predicate)

    def first_data_lines(self, per_file: int) -> DataFrame:
        """Return the first ``per_file`` data lines of each accepted file, with ``LINE_SCHEMA``."""
        is_candidate = (
            _row_number_in_run(*_BLOCK_KEYS, col("line_text") == "") <= per_file + 1
        )
        candidates = data_lines(self.lines(None if self._archived else is_candidate))
        return top_n_per_group(candidates, ["file_name"], ["line_no"], per_file).drop(
            "place"
        )

    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Stream lines from files as they arrive. Pass each micro-batch through ``numbered``."""
        reader = self.spark.readStream.options(**stream_options(files_per_batch))
        return self._scan(reader, self.location.as_stream_source())

    def numbered(
        self, scanned_df: DataFrame, predicate: Column | None = None
    ) -> DataFrame:
        """Return the scanned lines that match ``predicate``, with their per-file line numbers.

        Lines are counted per block, and only those counts are summed per file. Filtered-out lines
        are still counted, but their text is not materialized and they are excluded from the join.
        """
        predicate = lit(True) if predicate is None else predicate
        if self._archived:
            return scanned_df.filter(predicate)
        text = when(predicate, col("line_text"))
        row_id = monotonically_increasing_id()
        lines = materialize(
            scanned_df.withColumns({"line_text": text, "serial": row_id})
        )
        joined_df = lines.filter(isnotnull("line_text")).join(
            _block_offsets(lines), _BLOCK_KEYS
        )
        return joined_df.select("file_name", _line_no().alias("line_no"), "line_text")

    def _read(self) -> DataFrame:
        return self._scan(self.spark.read, self.location.path).filter(self._chosen)

    def _scan(self, reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
        if self._archived:
            return reader.schema(LINE_SCHEMA).parquet(path)
        return reader.text(path, recursiveFileLookup=True).select(
            self._relative_name("_metadata.file_path").alias("file_name"),
            col("_metadata.file_block_start").alias("block_start"),
            col("value").alias("line_text"),
        )

    def _relative_name(self, path: str) -> Column:
        depth = self.location.depth() - self.location.is_file()
        prefix_pattern = rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth}}}/"
        encoded_name = regexp_replace(path, prefix_pattern, "")
        return url_decode(replace(encoded_name, lit("+"), lit("%2B")))


def in_accepted_file() -> Column:
    """Return true for lines whose file name ends with the exact CSV suffix."""
    return col("file_name").endswith(SUFFIX)


def is_data_line() -> Column:
    """Return true for non-empty lines other than the header."""
    return (col("line_no") != 1) & (col("line_text") != "")


def data_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty, non-header lines of accepted files."""
    return lines.filter(in_accepted_file() & is_data_line())


def _block_offsets(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute the per-block offset, ``shift``, that converts a ``serial`` to a line number."""
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    return materialize(
        lines.groupBy(*_BLOCK_KEYS)
        .agg(
            count("*").alias("n_lines"),
            F.max("serial").alias("last_serial"),
            *aggregates,
        )
        .withColumn("shift", cumulative_lines - col("last_serial"))
        .drop("n_lines", "last_serial")
    )


def _line_no() -> Column:
    return col("serial") + col("shift")


def _row_number_in_run(*keys: Column | str) -> Column:
    """Number each run of equal keys from 1 in scan order, avoiding a window function's shuffle."""

    @arrow_udf("long")
    def number_rows(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_hash, last_row_number = None, 0
        for batch in batches:
            hashes = batch.to_numpy()
            indices = np.arange(len(batch))
            first_run_start = -last_row_number if hashes[0] == last_hash else 0
            run_starts = np.where(
                np.diff(hashes, prepend=hashes[0]) != 0, indices, first_run_start
            )
            row_numbers = indices - np.maximum.accumulate(run_starts) + 1
            last_hash = hashes[-1]
            last_row_number = row_numbers[-1]
            yield pa.array(row_numbers)

    return number_rows.asNondeterministic()(xxhash64(*keys))
