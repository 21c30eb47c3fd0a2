"""Skew-aware joins for inputs that may be dominated by a few hot keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    first,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, FractionalType

from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sizes import fits_broadcast

_SAMPLE_FRACTION = 0.01
# Minimum number of sampled rows needed to estimate a key's frequency.
_MIN_SAMPLED_ROWS = 20
# Keys beyond this cap still join correctly, and adaptive query execution splits their partitions.
_MAX_SALTED_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed join keys. They affect load balancing only, never the join result."""

    keys: Sequence[str]
    hashes: Sequence[int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Sample ``rows`` to find keys that fill at least half of an average shuffle partition."""
        counts = (
            rows.select(xxhash64(*keys).alias("key"))
            .sample(_SAMPLE_FRACTION, seed=0)
            .rollup("key")
            .count()
        )
        top_counts = dict(
            counts.orderBy(desc("count"), "key").take(_MAX_SALTED_KEYS + 1)
        )
        rows_per_partition = top_counts.pop(None, 0) / get_shuffle_partitions(
            rows.sparkSession
        )
        threshold = max(rows_per_partition / 2, _MIN_SAMPLED_ROWS)
        return cls(
            keys, [key for key, count in top_counts.items() if count >= threshold]
        )

    def held(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)

    def join(
        self,
        rows: DataFrame,
        other: DataFrame,
        how: str = "inner",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Join ``rows`` to ``other``, salting the hot keys of ``rows``."""
        if not self.hashes:
            return rows.join(other, list(self.keys), how)
        salt_col = unique_column_name("_salt", rows, other)
        salted, replicated = self.salted(rows, other, salt_col, spread_by)
        return salted.join(replicated, [*self.keys, salt_col], how).drop(salt_col)

    def salted(
        self,
        rows: DataFrame,
        other: DataFrame,
        salt_col: str,
        spread_by: Sequence[str] = (),
    ) -> tuple[DataFrame, DataFrame]:
        """Salt the hot keys of ``rows`` across all tasks and replicate their matches in ``other``.

        Hashing row values distributes a key confined to one input partition, and hashing the
        partition ID distributes exact duplicates. Unlike a random salt, both are deterministic
        across task retries.
        """
        n_salts = when(
            self.held(), get_shuffle_partitions(rows.sparkSession)
        ).otherwise(1)
        row_hash = F.hash(
            spark_partition_id(), *(spread_by or _deterministic_columns(rows))
        )
        salted = rows.withColumn(
            salt_col, when(self.held(), pmod(row_hash, n_salts)).otherwise(0)
        )
        return salted, other.withColumn(
            salt_col, explode(sequence(lit(0), n_salts - 1))
        )


def unique_column_name(candidate: str, *dfs: DataFrame) -> str:
    """Append underscores to ``candidate`` until it collides with no column in ``dfs``."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def balanced_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to ``other``, broadcasting if a side is small and salting hot keys otherwise.

    ``how`` must be inner, left, semi or anti. Hot key detection scans the key columns of ``rows``;
    pass ``keys_like`` to scan a cheaper DataFrame with a similar key distribution instead.
    ``spread_by`` lists columns that distinguish rows, so salting need not read the others.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a balanced join cannot be a {how} join")
    if fits_broadcast(other):
        return rows.join(broadcast(other), list(keys), how)
    if fits_broadcast(rows):
        # Spark cannot broadcast a join's preserved side, so use its keys to prefilter the other.
        matches = other.join(broadcast(rows.select(*keys)), list(keys), "semi")
        return rows.join(matches, list(keys), how)
    hot_keys = HotKeys.of(rows if keys_like is None else keys_like, keys)
    return hot_keys.join(rows, other, how, spread_by)


def copartitioned_lookup_join(
    rows: DataFrame,
    partition_col: str,
    n_partitions: int,
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Left join several lookup tables, each on its own unique key, shuffling ``rows`` only once.

    ``partition_col`` holds each row's target partition ID and must be deterministic across
    evaluations of ``rows``. Each lookup entry is replicated once to every partition that needs it,
    so hot keys cause no skew.
    """
    is_input_col = unique_column_name("_is_row", rows, *tables.values())
    combined = rows.withColumn(is_input_col, lit(True))
    for key, table in tables.items():
        key_partitions = rows.groupBy(key).agg(
            collect_set(partition_col).alias(partition_col)
        )
        entries = key_partitions.join(table.hint("merge"), key).withColumn(
            partition_col, explode(partition_col)
        )
        combined = combined.unionByName(entries, allowMissingColumns=True)
    combined = combined.repartitionById(n_partitions, partition_col)
    for key, table in tables.items():
        lookup_first = Window.partitionBy(key, partition_col).orderBy(
            asc_nulls_first(is_input_col)
        )
        running_window = lookup_first.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        values = {
            name: first(name).over(running_window)
            for name in table.columns
            if name != key
        }
        combined = combined.withColumns(values).filter(col(is_input_col) | isnull(key))
    return combined.drop(is_input_col, partition_col)


def skew_join_distinct(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Deduplicate both sides and inner join them, handling hot keys on either side."""
    if fits_broadcast(right):
        return left.distinct().join(broadcast(right.distinct()), list(keys))
    hot_left = HotKeys.of(left, keys)
    hot_right = HotKeys.of(right, keys)
    salt_cols = ["_left_salt", "_right_salt"]
    left, right = hot_left.salted(left.distinct(), right.distinct(), salt_cols[0])
    right, left = hot_right.salted(right, left, salt_cols[1])
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


def _deterministic_columns(rows: DataFrame) -> list[str]:
    """List atomic columns, excluding fractional types, whose low bits depend on summation order."""
    return [
        f"`{field.name}`"
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FractionalType)
    ]
