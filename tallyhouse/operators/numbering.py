"""Row numbering and ranking without shuffling all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tallyhouse.storage.scratch import materialize

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    rows: DataFrame, order: Sequence[str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend ``output_col``, numbering rows from ``first`` in ascending order, nulls first.

    Rows must be unique on ``order``. Each task numbers one sorted range partition, and the offsets
    come from collecting one row count per partition. The partitions are materialized before
    counting because Spark would sample different range bounds if it re-evaluated the plan.
    """
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_position", monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=first
    )
    offset = get(lit(list(offsets)), "_range")
    return partitioned.select(
        (offset + col("_position")).alias(output_col), *rows.columns
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000) before
    the shuffle, so a large group shuffles only ``limit`` rows per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_rows = rows.withColumn("place", row_number).filter(col("place") <= limit)
    return top_rows.withColumn("place", col("place").cast("long"))


def greatest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each group's last row in ascending order (nulls first), with ``aggregates`` appended.

    Ties are broken by the greatest values in the remaining columns. Using an aggregation instead
    of a window lets each task reduce a large group to one row before the shuffle.
    """
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    groups = rows.groupBy(*keys).agg(
        F.max(struct(*order, *other_cols)).alias("_row"), *aggregates
    )
    original_cols = [name if name in keys else f"_row.{name}" for name in rows.columns]
    return groups.select(*original_cols, *groups.columns[len(keys) + 1 :])
