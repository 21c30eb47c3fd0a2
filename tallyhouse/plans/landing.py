"""Landing: load CSV exports into the typed Parquet table that feeds all batch models."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import RAW_FIELDS
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import SUFFIX, Exports, data_lines, in_accepted_file
from tallyhouse.sources.lines import (
    fail_on_rejects,
    is_fast_path_line,
    parse_lines,
    rejected_lines,
)
from tallyhouse.storage.warehouse import Warehouse

RAW_TABLE = "raw"
REJECTS_TABLE = "raw_rejects"
REFUSED_FILES_TABLE = "raw_refused_files"

log = logging.getLogger(__name__)


def find_rejects(exports: Exports) -> DataFrame:
    """Return invalid data lines. Only lines that miss the fast path are numbered and parsed."""
    slow_path_lines = exports.lines(in_accepted_file() & ~is_fast_path_line())
    return rejected_lines(parse_lines(data_lines(slow_path_lines)))


def read_exports(exports: Exports) -> tuple[DataFrame, DataFrame]:
    """Return the valid transactions, each with its ``file_name``, and the rejected lines."""
    valid, invalid = exports.parsed()
    return valid.select("file_name", *RAW_FIELDS), rejected_lines(invalid)


def land_exports(
    exports: Exports, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Overwrite the raw table with the valid lines of the ``.csv`` files and return it.

    Invalid lines go to ``raw_rejects`` and files with another suffix are listed in
    ``raw_refused_files``. If ``strict``, an invalid line fails the run and leaves the raw table
    unchanged. Values are only cast here; data quality checks are left to the staging tests.
    """
    transactions, rejects = read_exports(exports)
    outputs = {
        RAW_TABLE: transactions.drop("file_name"),
        REJECTS_TABLE: rejects,
        REFUSED_FILES_TABLE: exports.refused_files(),
    }
    if strict:
        fail_on_rejects(warehouse.store(REJECTS_TABLE, outputs.pop(REJECTS_TABLE)))
    stored = warehouse.store_all(outputs)
    if n_refused := stored[REFUSED_FILES_TABLE].count():
        table_name = warehouse.qualified(REFUSED_FILES_TABLE)
        log.warning(
            "refused %d file(s) not ending in %s; see %s", n_refused, SUFFIX, table_name
        )
    return stored[RAW_TABLE]


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files and return the raw table, with one row per valid line."""
    return land_exports(datasets.csv_lines(spark, data_dir), Warehouse.temporary(spark))


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines with their location and rejection reason for the data provider."""
    rejects = find_rejects(datasets.csv_lines(spark, data_dir))
    return Warehouse.temporary(spark).store(REJECTS_TABLE, rejects)
