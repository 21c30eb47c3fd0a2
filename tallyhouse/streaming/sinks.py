"""Tables that take each micro-batch exactly once, by appending it or by merging it in."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.layouts import Layout
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.tables import AppendTable
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.runner import Pace, run

Transform = Callable[[DataFrame], DataFrame]


def unchanged(rows: DataFrame) -> DataFrame:
    """The transform that does nothing."""
    return rows


def empty_batch(stream: DataFrame) -> DataFrame:
    """A micro-batch of the stream without rows, from which a table can learn its columns."""
    return create_small_dataframe(stream.sparkSession, [], stream.schema)


def batch_label(batch_id: int) -> str:
    """The name of a micro-batch in an append-only table; names sort in the order of the batches."""
    return f"batch-{batch_id:010d}"


def append_batch(table: AppendTable, rows: DataFrame, batch_id: int) -> None:
    """Append a micro-batch's rows, unless they are there."""
    if table.holds(batch_label(batch_id)):
        # A stream commits its state only as a batch is read, so even a replay has to be read.
        rows.write.save(format="noop", mode="append")
    table.append(rows, batch_label(batch_id))


def stream_to_append_table(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    pace: Pace,
    enrich: Transform | None = None,
) -> DataFrame:
    """Append each micro-batch to the table of that name, and return the table.

    ``enrich`` joins a batch with other tables first. It gets the batch as stored rows, so it can go
    by the batch's true size and busiest keys, which a join inside the stream cannot.
    """
    table = warehouse.append_table(
        name, (enrich(empty_batch(stream)) if enrich else stream).schema
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(table, enrich(materialize(batch)) if enrich else batch, batch_id)

    run(stream, append, warehouse, name, pace)
    return table.read()


@dataclass(frozen=True)
class MergedTable:
    """A stored table that is current after every micro-batch.

    A batch rewrites only the partitions of its changes. There, ``combine`` gets the changes with
    the stored rows of the same ``keys``, or with all rows if no keys are named. It must give the
    same result when some of its input is its own earlier output. Without ``combine``, the changes
    replace those rows, as the updates of a streaming aggregation do.

    ``layout`` may be a function that fits one to the first batch.
    """

    name: str
    layout: Layout | Callable[[DataFrame], Layout]
    keys: Sequence[str] = ()
    combine: Transform | None = None

    def keep(
        self,
        stream: DataFrame,
        warehouse: Warehouse,
        pace: Pace,
        changes_of: Transform = unchanged,
    ) -> DataFrame:
        """Take in ``changes_of`` each micro-batch, which must be combined; return the table."""

        def merge(batch: DataFrame, batch_id: int) -> None:
            self.write(warehouse, changes_of(batch), batch_id)

        run(
            stream,
            merge,
            warehouse,
            self.name,
            pace,
            "append" if self.combine else "update",
        )
        return (
            self.read(warehouse)
            if self.exists(warehouse)
            else changes_of(empty_batch(stream))
        )

    def exists(self, warehouse: Warehouse) -> bool:
        """Whether any micro-batch has been taken in."""
        return warehouse.table(self.name).exists()

    def write(self, warehouse: Warehouse, changes: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch's combined changes, unless that has been done."""
        # A stream commits its state only as a batch is read, so even a replay has to be read.
        table = warehouse.table(self.name)
        changes = materialize(changes)
        if not table.exists():
            layout = self.layout(changes) if callable(self.layout) else self.layout
            table.replace(changes, layout, progress=batch_id)
        elif (commit := table.current()).progress < batch_id:
            touched = commit.layout.partitions_of(changes)
            stored = table.read(touched).select(*changes.columns)
            table.replace_partitions(
                self._merged(stored, changes), touched, progress=batch_id
            )
        warehouse.register(self.name)

    def read(self, warehouse: Warehouse) -> DataFrame:
        """The rows as of the last micro-batch, without the partition column."""
        table = warehouse.table(self.name)
        return table.read().drop(table.current().layout.column)

    def _merged(self, stored: DataFrame, changes: DataFrame) -> DataFrame:
        if not self.keys:
            return self.combine(stored.union(changes))
        changed = changes.select(struct(*self.keys).alias("changed_key"))
        same_key = struct(*self.keys) == col("changed_key")
        if self.combine:
            changes = self.combine(
                stored.join(changed, same_key, "semi").union(changes)
            )
        return stored.join(changed, same_key, "anti").unionByName(changes)
