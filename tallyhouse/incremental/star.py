"""Incremental updates to the star schema and marts, with stable surrogate keys."""

from collections.abc import Collection, Sequence
from dataclasses import replace
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallyhouse.incremental.loads import (
    Load,
    IncrementalTable,
    build_id_range_layout,
    replay_loads,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.plans.nested import BY_RECIPIENT, NestedMart, fraud_cases, nest_cases
from tallyhouse.plans.partitioned import PartitionedMart
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import (
    DIMENSIONS,
    SENDER,
    Dimension,
    DimensionFrames,
    build_dimension,
    build_fact,
)
from tallyhouse.session import run_concurrently
from tallyhouse.storage.layouts import by_day, fitted_hash, with_source_file
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

FACT_TABLE = "fact_current"

_ID, _TIME = "id_transaction", "date_transaction"


class IncrementalDimension:
    """An append-only dimension with sequential surrogate keys. Each load only adds a partition."""

    def __init__(self, warehouse: Warehouse, dimension: Dimension):
        self.dimension = dimension
        self._table = IncrementalTable(warehouse, f"{dimension.table}_current")

    def start(self, raw: DataFrame) -> None:
        """Assign surrogate keys to the raw table's values, leaving ``added_on`` null."""
        if not self._table.is_started():
            dimension_df = build_dimension(to_staging(raw), self.dimension)
            initial_rows = dimension_df.withColumn("added_on", lit(None).cast("date"))
            self._table.start(
                initial_rows, replace(by_day("added_on"), come_grouped=True)
            )

    def apply(self, load: Load) -> None:
        """Append new dimension values found in any of the load's rows."""
        if not self._table.lacks(load):
            return
        value_col = self.dimension.text
        existing = self.read()
        new_values = (
            to_staging(load.rows)
            .select(value_col)
            .distinct()
            .subtract(existing.select(value_col))
        )
        keyed_values = add_row_numbers(
            new_values, [value_col], self.dimension.key, first=self._highest_key() + 1
        )
        new_rows = keyed_values.withColumn("added_on", lit(load.load_date))
        self._table.replace(load, new_rows, [load.load_date.isoformat()])

    def read(self) -> DataFrame:
        """Return each value with its surrogate key and the date of the load that added it."""
        return self._table.read()

    def _highest_key(self) -> int:
        """Return the maximum key. Keys are consecutive, so the last load to add values has it."""
        if load_partitions := self._table.partitions().intersection(
            self._table.load_dates()
        ):
            return (
                self._table.read([max(load_partitions)])
                .agg(F.max(self.dimension.key))
                .first()[0]
            )
        return self.read().count()


class FactMart(Protocol):
    """A downstream mart that receives its rows from an ``CurrentFact``."""

    def is_started(self) -> bool:
        """Return whether the mart has been built."""

    def load_dates(self) -> list[str]:
        """Return the dates of the applied loads."""

    def lacks(self, load: Load) -> bool:
        """Return whether the load has yet to be applied."""

    def build(self, fact: DataFrame) -> None:
        """Build the mart from the initial fact rows, before any incremental load."""

    def follow(
        self, load: Load, new_rows: DataFrame, stale_rows: DataFrame | None
    ) -> None:
        """Merge a load's fact rows.

        ``stale_rows``, if known, holds the id and timestamp of the rows it replaces or deletes.
        """


class CurrentFact:
    """The fact table, where an incoming transaction replaces or deletes all rows with its id.

    Also updates the downstream ``marts``, so surrogate keys are looked up only once.
    """

    def __init__(self, warehouse: Warehouse, marts: Collection[FactMart] = ()):
        self._spark, self._marts = warehouse.spark, marts
        self._dimensions = _IncrementalDimensionGroup(warehouse, DIMENSIONS)
        self._table = IncrementalTable(warehouse, FACT_TABLE)

    def start(self, raw: DataFrame) -> None:
        """Build the dimensions and fact table from the raw table, then the downstream marts."""
        staging = to_staging(raw)
        if not self._table.is_started():
            layout = replace(
                build_id_range_layout(staging, _ID), come_grouped=True, packed=True
            )
            self._table.start(
                build_fact(staging, self._dimensions.start(raw), layout), layout
            )
        if pending_marts := [mart for mart in self._marts if not mart.is_started()]:
            if self._table.n_loads():
                initial_fact = materialize(
                    build_fact(staging, self._dimensions.start(raw))
                )
            else:
                initial_fact = self.read()
            run_concurrently(
                self._spark, lambda mart: mart.build(initial_fact), pending_marts
            )

    def apply(self, load: Load) -> None:
        """Apply a load, updating the dimensions first to preserve referential integrity."""
        pending_marts = [mart for mart in self._marts if mart.lacks(load)]
        if not (self._table.lacks(load) or pending_marts):
            return
        dimensions = self._dimensions.apply(load)
        changes = to_staging(load.winners)
        new_rows = materialize(build_fact(changes, dimensions, self._table.layout))
        partitions = self._table.layout.partitions_of(changes)
        stale_rows = _find_affected_fact_rows(
            changes, self._table.read(partitions), with_time=bool(pending_marts)
        )

        def update_mart(mart: FactMart) -> None:
            in_sync = mart.load_dates() == self._table.load_dates()
            mart.follow(load, new_rows, stale_rows if in_sync else None)

        # Commit the fact table last so a retry can still identify the marts' stale rows.
        run_concurrently(self._spark, update_mart, pending_marts)
        if self._table.lacks(load):
            stale_ids = stale_rows.select(_ID)
            self._table.merge(
                load,
                stale_ids,
                with_source_file(new_rows),
                partitions,
                keys_are_stored=True,
            )

    def read(self) -> DataFrame:
        """Return the current fact rows."""
        return self._table.read()


class CurrentNestedMart:
    """A nested mart that re-aggregates only the accounts affected by a load.

    Nested entries have no transaction id, so the underlying fraud cases are stored separately.
    """

    def __init__(self, warehouse: Warehouse, mart: NestedMart):
        self._mart, self._owner = mart, mart.owner.text
        self._dimensions = _IncrementalDimensionGroup(warehouse, mart.dimensions)
        self._cases = IncrementalTable(warehouse, f"{mart.table}_cases")
        self._table = IncrementalTable(warehouse, f"{mart.table}_current")

    def start(self, raw: DataFrame) -> None:
        """Build the mart from the raw table."""
        if not self.is_started():
            self.build(
                build_fact(fraud_cases(to_staging(raw)), self._dimensions.start(raw))
            )

    def apply(self, load: Load) -> None:
        """Apply a load without a fact table, looking up surrogate keys for fraud cases only."""
        if self.lacks(load):
            cases = fraud_cases(to_staging(load.winners))
            self.follow(load, build_fact(cases, self._dimensions.apply(load)), None)

    def is_started(self) -> bool:
        """Return whether the mart has been built."""
        return self._table.is_started()

    def load_dates(self) -> list[str]:
        """Return the dates of the applied loads."""
        return self._cases.load_dates()

    def lacks(self, load: Load) -> bool:
        """Return whether the load has yet to be applied."""
        return self._cases.lacks(load)

    def build(self, fact: DataFrame) -> None:
        """Build the mart from the initial fact rows, before any incremental load."""
        if not self._cases.is_started():
            cases = materialize(self._cases_among(fact))
            self._cases.start(cases, fitted_hash(cases, self._owner))
        if not self._table.is_started():
            self._table.start(
                nest_cases(self._cases.read(), self._mart), self._cases.layout
            )

    def follow(
        self, load: Load, new_rows: DataFrame, stale_rows: DataFrame | None
    ) -> None:
        """Upsert or delete the accounts whose fraud cases changed."""
        new_rows = materialize(self._cases_among(new_rows))
        changed_ids = (
            to_staging(load.winners) if stale_rows is None else stale_rows
        ).select(_ID)
        stale_rows = balanced_join(self._cases.read(), changed_ids, [_ID], "semi")
        affected_accounts = materialize(
            stale_rows.unionByName(new_rows).select(self._owner).distinct()
        )
        partitions = self._table.layout.partitions_of(affected_accounts)
        cases = new_rows.unionByName(
            balanced_join(self._cases.read(partitions), changed_ids, [_ID], "anti")
        )
        # Commit the cases table last so a retry can still identify accounts with removed cases.
        if self._table.lacks(load):
            affected_cases = balanced_join(
                cases, affected_accounts, [self._owner], "semi"
            )
            self._table.merge(
                load,
                affected_accounts,
                nest_cases(affected_cases, self._mart),
                partitions,
            )
        self._cases.replace(load, cases, partitions)

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._table.read()

    def _cases_among(self, fact: DataFrame) -> DataFrame:
        return fraud_cases(fact).select(_ID, self._owner, *self._mart.entry_columns)


class IncrementalPartitionedMart:
    """A time-partitioned mart that rewrites only the partitions affected by a load.

    Receives its rows from the ``CurrentFact`` it is passed to.
    """

    def __init__(self, warehouse: Warehouse, mart: PartitionedMart):
        self._layout = replace(mart.layout, packed=True)
        self._table = IncrementalTable(warehouse, f"{mart.table}_current")

    def is_started(self) -> bool:
        """Return whether the mart has been built."""
        return self._table.is_started()

    def load_dates(self) -> list[str]:
        """Return the dates of the applied loads."""
        return self._table.load_dates()

    def lacks(self, load: Load) -> bool:
        """Return whether the load has yet to be applied."""
        return self._table.lacks(load)

    def build(self, fact: DataFrame) -> None:
        """Build the mart from the stored initial fact rows, before any incremental load."""
        self._table.start(with_source_file(fact), self._layout)

    def follow(
        self, load: Load, new_rows: DataFrame, stale_rows: DataFrame | None
    ) -> None:
        """Replace the rows matching the load's ids, whichever partition they are in."""
        if stale_rows is None:
            stale_rows = _find_affected_fact_rows(to_staging(load.winners), self.read())
        partitions = self._layout.partitions_of(
            stale_rows.union(new_rows.select(*stale_rows.columns))
        )
        stale_ids = stale_rows.select(_ID)
        self._table.merge(
            load,
            stale_ids,
            with_source_file(new_rows),
            partitions,
            keys_are_stored=True,
        )

    def read(self) -> DataFrame:
        """Return the current mart."""
        return self._table.read()


def dim_sender_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sender dimension after appending the new senders from each load."""
    return replay_loads(
        spark, data_dir, partial(IncrementalDimension, dimension=SENDER)
    )


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after merging every nightly load, without rebuilding or rekeying."""
    return replay_loads(spark, data_dir, CurrentFact)


def nested_recipient_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nested recipient mart after the loads add, move and remove fraud cases."""
    return replay_loads(spark, data_dir, partial(CurrentNestedMart, mart=BY_RECIPIENT))


def _find_affected_fact_rows(
    changes: DataFrame, fact: DataFrame, with_time: bool = True
) -> DataFrame:
    """Return the id (and timestamp, for marts) of fact rows that the changes replace or delete."""
    existing = fact.select(_ID, _TIME) if with_time else fact.select(_ID)
    matched = balanced_join(existing, changes.select(_ID), [_ID], "semi")
    return materialize(matched.distinct())


class _IncrementalDimensionGroup:
    """A group of dimensions that are built and updated concurrently."""

    def __init__(self, warehouse: Warehouse, dimensions: Sequence[Dimension]):
        self._spark = warehouse.spark
        self._members = [
            IncrementalDimension(warehouse, dimension) for dimension in dimensions
        ]

    def start(self, raw: DataFrame) -> DimensionFrames:
        run_concurrently(self._spark, lambda member: member.start(raw), self._members)
        return self._read()

    def apply(self, load: Load) -> DimensionFrames:
        run_concurrently(self._spark, lambda member: member.apply(load), self._members)
        return self._read()

    def _read(self) -> DimensionFrames:
        return {member.dimension: member.read() for member in self._members}
