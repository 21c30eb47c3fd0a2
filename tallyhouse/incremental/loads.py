"""Nightly loads, and the logic for applying each one to a table exactly once."""

from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property
from threading import Lock
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, concat_ws, octet_length

from tallyhouse.functions.values import total
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.numbering import greatest_per_group
from tallyhouse.schema import RAW_FIELDS
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sizes import fits_broadcast
from tallyhouse.sources import datasets
from tallyhouse.storage.layouts import (
    Layout,
    combine,
    fit_id_range_layout,
    mark_already_partitioned,
)
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.warehouse import Warehouse

# Key-only DataFrames are worth broadcasting up to this size, to avoid shuffling whole partitions.
_MOST_BROADCAST_KEY_BYTES = 32 << 20
_KEY_OVERHEAD_BYTES = 8


@dataclass(frozen=True, eq=False)
class Load:
    """The changes for one or more load dates: transactions with ``change_id`` and ``load_date``."""

    dates: tuple[date, ...]
    rows: DataFrame
    _lock: Lock = field(default_factory=Lock, init=False, repr=False)

    @classmethod
    def of(cls, changes: DataFrame, *dates: date) -> "Load":
        """Create a single load from the changes for the given dates."""
        return cls(dates, changes.filter(col("load_date").isin(*dates)))

    @property
    def load_date(self) -> date:
        """The effective date of the changes."""
        return max(self.dates)

    @property
    def winners(self) -> DataFrame:
        """The latest version of each transaction id in the load, with its ``load_date``."""
        # Lock so that tables applying the load concurrently compute this only once.
        with self._lock:
            return self._winners

    @cached_property
    def _winners(self) -> DataFrame:
        keyed_df = self.rows.filter(col("transactionID").isNotNull())
        latest_df = greatest_per_group(
            keyed_df, ["transactionID"], ["load_date", "change_id"]
        )
        return materialize(latest_df.select(*RAW_FIELDS, "load_date"))


def split_loads(changes: DataFrame) -> list[Load]:
    """Split the changes into one load per date, oldest first."""
    dates = sorted(day for (day,) in changes.select("load_date").distinct().collect())
    return [Load.of(changes, day) for day in dates]


def build_id_range_layout(df: DataFrame, key: str) -> Layout:
    """Build a layout range-partitioned by transaction id, with about one partition per shuffle task.

    Loads mostly contain recent ids, so the partitions of older ids are neither read nor rewritten.
    """
    return fit_id_range_layout(df, key, get_shuffle_partitions(df.sparkSession))


class IncrementalTable:
    """A stored table that records its applied loads in the same commit as its rows."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._warehouse, self._name = warehouse, name
        self._table = warehouse.table(name)

    @cached_property
    def layout(self) -> Layout:
        """The partition layout that the table was initialized with."""
        return self._table.current().layout

    def is_started(self) -> bool:
        """Return whether the initial snapshot has been written."""
        return self._table.exists()

    def start(self, df: DataFrame, layout: Layout) -> None:
        """Write the initial snapshot, before any load is applied."""
        self._table.replace(df, layout, progress=[])
        self._warehouse.register(self._name)

    def load_dates(self) -> list[str]:
        """Return the dates of the applied loads."""
        return self._table.current().progress

    def n_loads(self) -> int:
        """Return the number of applied loads."""
        return len(self.load_dates())

    def lacks(self, load: Load) -> bool:
        """Return whether the load is still pending. Raise ``ValueError`` if it is out of order."""
        applied_dates = self._table.current().progress
        load_date = load.load_date.isoformat()
        if (
            load_date not in applied_dates
            and applied_dates
            and load_date < max(applied_dates)
        ):
            raise ValueError(
                f"the load of {load_date} comes after the newer load of {max(applied_dates)}"
            )
        return load_date not in applied_dates

    def partitions(self) -> set[str]:
        """Return the names of the non-empty partitions."""
        return set(self._table.current().folders)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Return the current rows, without the partition column."""
        return self._table.read(partitions).drop(self.layout.column)

    def replace(self, load: Load, df: DataFrame, partitions: Collection[str]) -> None:
        """Apply the load by overwriting ``partitions`` with ``df``."""
        progress = self._table.current().progress + [
            day.isoformat() for day in load.dates
        ]
        self._table.replace_partitions(df, partitions, progress)
        self._warehouse.register(self._name)

    def merge(
        self,
        load: Load,
        delete_keys_df: DataFrame,
        inserts_df: DataFrame,
        partitions: Collection[str] | None = None,
        keys_are_stored: bool = False,
    ) -> None:
        """Apply the load by deleting rows matching ``delete_keys_df`` and inserting ``inserts_df``.

        Only ``partitions`` are read and rewritten; omit it if the key determines the partition.
        Unchanged rows are copied without a shuffle unless the key set is too large to broadcast.
        Set ``keys_are_stored`` to skip the semi join that finds which keys exist in the table.
        """
        if partitions is None:
            partitions = self.layout.partitions_of(delete_keys_df)
        existing_partitions = sorted(self.partitions().intersection(partitions))
        retained_df = _exclude_keys(
            self.read(existing_partitions),
            delete_keys_df,
            len(existing_partitions),
            keys_are_stored,
        )
        self.replace(
            load,
            combine(self.layout.joining(inserts_df, existing_partitions), retained_df),
            partitions,
        )


class IncrementalModel(Protocol):
    """A model that is initialized from the raw table and updated with each load."""

    def start(self, raw: DataFrame) -> None:
        """Build the initial state if it does not exist yet."""

    def apply(self, load: Load) -> None:
        """Apply a load. Idempotent, so it is safe to rerun after an interruption or a success."""

    def read(self) -> DataFrame:
        """Return the current rows."""


def apply_pending_loads(
    follower: IncrementalModel, raw: DataFrame, changes: DataFrame
) -> DataFrame:
    """Initialize the model if needed, apply the loads oldest first, and return its rows."""
    with scratch_scope():
        follower.start(raw)
    for load in split_loads(changes):
        with scratch_scope():
            follower.apply(load)
    return follower.read()


def replay_loads(
    spark: SparkSession,
    data_dir: str,
    follower: Callable[[Warehouse], IncrementalModel],
) -> DataFrame:
    """Build a new incremental model from a data folder's raw table and apply all its loads."""
    raw = datasets.raw_transactions(spark, data_dir)
    changes = datasets.transaction_loads(spark, data_dir)
    return apply_pending_loads(follower(Warehouse.temporary(spark)), raw, changes)


def _exclude_keys(
    stored_df: DataFrame, keys_df: DataFrame, n_partitions: int, keys_are_stored: bool
) -> DataFrame:
    """Anti join stored rows against the keys, preserving partitioning if the keys are broadcast."""
    key_cols = keys_df.columns
    if not fits_broadcast(keys_df):
        if not keys_are_stored:
            # New keys delete nothing, and filtering them out only requires reading the key columns.
            keys_df = balanced_join(
                stored_df.select(*key_cols), keys_df, key_cols, "semi"
            )
        keys_df = materialize(keys_df.distinct())
    if not fits_broadcast(keys_df):
        key_bytes = octet_length(concat_ws("", *key_cols)) + _KEY_OVERHEAD_BYTES
        if keys_df.agg(total(key_bytes)).first()[0] > _MOST_BROADCAST_KEY_BYTES:
            return balanced_join(stored_df, keys_df, key_cols, "anti")
    return mark_already_partitioned(stored_df, n_partitions).join(
        broadcast(keys_df), key_cols, "anti"
    )
