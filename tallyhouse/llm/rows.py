"""Helpers for adding results to a DataFrame without colliding with its existing columns."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, struct

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.operators.joins import balanced_join, unique_column_name

# Estimated size of one row key in a broadcast hash table.
_KEY_BYTES = 128


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a text checksum, to handle null or duplicate ids.

    The key is a struct, so joins are null-safe. Rows with equal keys are treated as duplicates
    and get the same results.
    """
    checksum = crc32(text_or_empty().cast("binary"))
    return struct(
        col("doc_id").cast("long").alias("doc_id"), checksum.alias("checksum")
    )


def with_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once per row and add each of its fields as a column."""
    struct_col = unique_column_name("_record", df)
    with_struct = df.withColumn(struct_col, struct_expr)
    fields = with_struct.schema[struct_col].dataType.names
    return with_struct.withColumns(
        {field: col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def look_up(
    df: DataFrame, key: Column, lookup_table: DataFrame, spread_by: Sequence[str]
) -> tuple[DataFrame, str]:
    """Left join ``lookup_table`` on ``key``, adding the match as a struct (null if unmatched).

    Returns the DataFrame and the new column's name. ``lookup_table`` must be unique on ``key``. It
    is broadcast only if its measured size is small; otherwise hot keys are salted by ``spread_by``.
    """
    return _join_lookup_entry(
        df, key, lookup_table, partial(balanced_join, spread_by=spread_by)
    )


def look_up_documents(
    docs: DataFrame, lookup_table: DataFrame
) -> tuple[DataFrame, str]:
    """Join ``lookup_table`` as in ``look_up``, using ``row_key`` as the join key.

    The table grows with the corpus, so it is never broadcast. A shuffle hash join avoids sorting
    the documents.
    """
    return _join_lookup_entry(
        docs, row_key(), lookup_table.hint("shuffle_hash"), type(docs).join
    )


def exclude_documents(
    docs: DataFrame, keys: DataFrame, broadcast_bytes: int
) -> DataFrame:
    """Anti-join documents on ``row_key`` against the single-column DataFrame ``keys``.

    The keys are counted and broadcast if they fit. Otherwise the documents are shuffled once.
    """
    key_col = unique_column_name("_key", docs)
    strategy = (
        "broadcast" if keys.count() * _KEY_BYTES <= broadcast_bytes else "shuffle_hash"
    )
    excluded_keys = keys.toDF(key_col).hint(strategy)
    return (
        docs.withColumn(key_col, row_key())
        .join(excluded_keys, key_col, "anti")
        .drop(key_col)
    )


def _join_lookup_entry(
    df: DataFrame,
    key: Column,
    lookup_table: DataFrame,
    join_fn: Callable[..., DataFrame],
) -> tuple[DataFrame, str]:
    key_col = unique_column_name("_key", df)
    entry_col = unique_column_name("_entry", df)
    entry = struct(*lookup_table.drop("key").columns)
    entries = lookup_table.select(col("key").alias(key_col), entry.alias(entry_col))
    joined = join_fn(df.withColumn(key_col, key), entries, [key_col], "left")
    return joined.drop(key_col), entry_col
