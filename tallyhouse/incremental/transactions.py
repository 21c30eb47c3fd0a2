"""Deduplication, upserts and backfills for the raw transactions table."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.values import finite_total
from tallyhouse.incremental.loads import (
    Load,
    IncrementalTable,
    build_id_range_layout,
    replay_loads,
    split_loads,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.numbering import greatest_per_group
from tallyhouse.sources import datasets
from tallyhouse.storage.layouts import by_day, with_source_file
from tallyhouse.storage.warehouse import Warehouse

DEDUPED_TABLE = "transactions_deduped"
MISSING_ID_TABLE = "transactions_without_id"
CURRENT_TABLE = "transactions_current"
MISSING_ID_CHANGES_TABLE = "changes_without_id"
DAILY_TABLE = "transactions_by_day"

_ID_COLUMN = "transactionID"


def deduplicate(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Store each id's latest row and row count (``n_rows``), and quarantine rows without an id."""
    has_id = col(_ID_COLUMN).isNotNull()
    n_rows = count("*").alias("n_rows")
    latest = greatest_per_group(raw.filter(has_id), [_ID_COLUMN], ["timestamp"], n_rows)
    tables = {DEDUPED_TABLE: latest, MISSING_ID_TABLE: raw.filter(~has_id)}
    return warehouse.store_all(tables)[DEDUPED_TABLE]


class CurrentTransactions:
    """The raw table with upserts: an incoming transaction replaces all earlier rows with its id.

    ``load_date`` identifies the load that wrote a row, and is null for unchanged initial rows.
    """

    def __init__(self, warehouse: Warehouse):
        self._table = IncrementalTable(warehouse, CURRENT_TABLE)
        self._quarantine = warehouse.append_table(
            MISSING_ID_CHANGES_TABLE, datasets.LOAD_SCHEMA
        )

    def start(self, raw: DataFrame) -> None:
        """Initialise the table with the unmodified raw rows."""
        if not self._table.is_started():
            layout = replace(build_id_range_layout(raw, _ID_COLUMN), packed=True)
            self._table.start(with_source_file(_with_null_load_date(raw)), layout)

    def apply(self, load: Load) -> None:
        """Upsert the load's latest row for each id and quarantine rows without an id."""
        if self._table.lacks(load):
            self._quarantine.append(
                load.rows.filter(isnull(_ID_COLUMN)), f"load-{load.load_date}"
            )
            self._table.merge(load, load.winners.select(_ID_COLUMN), load.winners)

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read()


def backfill_days(
    raw: DataFrame, changes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge all pending loads into the day-partitioned table in one batch and return daily stats.

    The table is initialised from ``raw`` if it does not exist. A partition is ``rewritten`` if it
    held a replaced row or receives a new one; files in all other partitions are untouched.
    """
    table = IncrementalTable(warehouse, DAILY_TABLE)
    if not table.is_started():
        table.start(_with_null_load_date(raw), by_day("timestamp", _ID_COLUMN))
    before, affected_days = table.read(), set()
    if pending_dates := [
        load.load_date for load in split_loads(changes) if table.lacks(load)
    ]:
        load = Load.of(changes, *pending_dates)
        changed_ids = load.winners.select(_ID_COLUMN)
        stale_rows = balanced_join(before, changed_ids, [_ID_COLUMN], "semi")
        affected_days = table.layout.partitions_of(stale_rows.unionByName(load.winners))
        table.merge(load, changed_ids, load.winners, affected_days)
    snapshots = before.select("timestamp", lit(False).alias("after")).unionByName(
        table.read().select("timestamp", lit(True).alias("after"), "amount"),
        allowMissingColumns=True,
    )
    return snapshots.groupBy(day_of("timestamp").alias("p_day")).agg(
        count_if(~col("after")).alias("n_before"),
        count_if("after").alias("n_after"),
        finite_total("amount").alias("amount_after"),
        table.layout.partition_name().isin(sorted(affected_days)).alias("rewritten"),
    )


def transactions_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transactions by id, keeping the latest version of each."""
    return deduplicate(
        datasets.raw_transactions(spark, data_dir), Warehouse.temporary(spark)
    )


def transactions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after merging every nightly load into it, oldest first."""
    return replay_loads(spark, data_dir, CurrentTransactions)


def day_partition_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts before and after backfilling late and corrected transactions."""
    raw = datasets.raw_transactions(spark, data_dir)
    changes = datasets.transaction_loads(spark, data_dir)
    return backfill_days(raw, changes, Warehouse.temporary(spark))


def _with_null_load_date(raw: DataFrame) -> DataFrame:
    return raw.withColumn("load_date", lit(None).cast("date"))
