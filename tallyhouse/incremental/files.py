"""Exactly-once ingestion of new export files, with a ledger of per-file statistics.

Rows, rejects and ledger entries are written to new folders and committed by a single marker file.
No folder is moved after it is written, so this is safe on an object store.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when, zeroifnull

from tallyhouse.plans.landing import read_exports
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import Exports, in_accepted_file
from tallyhouse.storage.layouts import Layout
from tallyhouse.storage.scratch import scratch_scope
from tallyhouse.storage.warehouse import Warehouse

ROWS_TABLE = "ingested_transactions"
REJECTS_TABLE = "ingested_rejects"
LEDGER_TABLE = "ingested_files"

_APPEND_LAYOUT = Layout("p_append", "p_append", come_grouped=True)


def ingest_files(
    exports: Exports, warehouse: Warehouse, files_per_append: int = 10_000
) -> DataFrame:
    """Ingest files not yet in the ledger, ``files_per_append`` at a time, and return the ledger."""
    ledger = warehouse.table(LEDGER_TABLE)
    while True:
        pending_df = exports.file_names()
        if ledger.exists():
            pending_df = pending_df.join(ledger.read(), "file_name", "anti")
        file_names = [
            name for (name,) in pending_df.orderBy("file_name").take(files_per_append)
        ]
        if file_names or not ledger.exists():
            with scratch_scope(), warehouse.release() as staged_warehouse:
                _append_files(exports, file_names, staged_warehouse)
        if len(file_names) < files_per_append:
            break
    for name in (ROWS_TABLE, REJECTS_TABLE, LEDGER_TABLE):
        warehouse.register(name)
    return ledger.read().drop(_APPEND_LAYOUT.column)


def object_store_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export file exactly once and return the ledger of per-file statistics."""
    return ingest_files(datasets.csv_lines(spark, data_dir), Warehouse.temporary(spark))


def _append_files(
    exports: Exports, file_names: list[str], staged_warehouse: Warehouse
) -> None:
    valid_df, rejects_df = read_exports(exports.only(file_names))
    file_stats_df = (
        _append_partition(staged_warehouse, ROWS_TABLE, valid_df)
        .groupBy("file_name")
        .agg(
            count("*").alias("n_rows"),
            F.sum("amount").alias("total_amount"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    stored_rejects_df = _append_partition(staged_warehouse, REJECTS_TABLE, rejects_df)
    reject_counts_df = stored_rejects_df.groupBy("file_name").agg(
        count("*").alias("n_rejected")
    )
    files_df = create_small_dataframe(
        staged_warehouse.spark, [(name,) for name in file_names], "file_name string"
    )
    metric_cols = ("n_rows", "n_rejected", "total_amount")
    entries_df = (
        files_df.join(file_stats_df, "file_name", "left")
        .join(reject_counts_df, "file_name", "left")
        .select(
            "file_name",
            when(in_accepted_file(), "landed").otherwise("refused").alias("status"),
            *[
                when(in_accepted_file(), zeroifnull(name)).alias(name)
                for name in metric_cols
            ],
            "first_time",
            "last_time",
        )
    )
    _append_partition(staged_warehouse, LEDGER_TABLE, entries_df)


def _append_partition(
    staged_warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    """Append the rows as a new partition and read that partition back."""
    table = staged_warehouse.table(table_name)
    append_id = table.current().progress + 1 if table.exists() else 1
    partition_df = df.withColumn(_APPEND_LAYOUT.column, lit(append_id))
    if append_id == 1:
        table.replace(partition_df, _APPEND_LAYOUT, progress=append_id)
    else:
        table.replace_partitions(partition_df, [str(append_id)], progress=append_id)
    return table.read([str(append_id)])
