"""Exact column profiles: nulls, distinct values, skew and length."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.values import total
from tallyhouse.plans.staging import to_staging
from tallyhouse.sources import datasets


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one profile row per column, even for empty input, in one scan and one large shuffle.

    Columns are unpivoted into one value column per data type, so values are compared without
    casting to string. ``top_count`` is the frequency of the most common non-null value.
    """
    data_types = dict.fromkeys(["string", *[data_type for _, data_type in df.dtypes]])
    value_cols = {data_type: f"slot_{i}" for i, data_type in enumerate(data_types)}
    structs = [
        struct(
            lit(position).alias("position"),
            *[
                (
                    col(name) if col_type == data_type else lit(None).cast(data_type)
                ).alias(value_col)
                for data_type, value_col in value_cols.items()
            ],
        )
        for position, (name, col_type) in enumerate(df.dtypes)
    ]
    counts_df = (
        df.select(inline(array(*structs)))
        .groupBy("position", *value_cols.values())
        .count()
    )
    positions_df = df.sparkSession.range(len(structs)).select(
        col("id").cast("int").alias("position"), lit(0).alias("count")
    )
    has_value = greatest(
        lit(False), *[isnotnull(value_col) for value_col in value_cols.values()]
    )
    count = col("count")
    profiles_df = (
        counts_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(
            F.sum(count).alias("n_rows"),
            total(when(~has_value, count)).alias("n_null"),
            count_if(has_value).alias("n_distinct"),
            F.max(when(has_value, count).otherwise(0)).alias("top_count"),
            F.max(length(value_cols["string"])).cast("long").alias("max_length"),
        )
    )
    name = get(lit(df.columns), "position")
    return profiles_df.select(name.alias("column_name"), *profiles_df.columns[1:])


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every staging column."""
    return profile_columns(to_staging(datasets.raw_transactions(spark, data_dir)))
