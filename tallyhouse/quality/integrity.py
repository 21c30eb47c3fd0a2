"""Star schema integrity checks, for use after an interrupted run, a restore or a manual edit."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
    zeroifnull,
)

from tallyhouse.functions.values import total
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import (
    Dimension,
    DimensionFrames,
    filter_joinable,
    read_dimensions,
    write_star_schema,
)
from tallyhouse.sources import datasets
from tallyhouse.storage.warehouse import Warehouse


def check_star_schema(
    staging_df: DataFrame, dimensions: DimensionFrames, fact_df: DataFrame
) -> DataFrame:
    """Return one row per model and check with the number of rows checked and of ``failures``.

    - ``dense_keys``: surrogate keys that are duplicated, or missing between 1 and the maximum.
    - ``relationship``: fact rows with no dimension row matching their key and text value.
    - ``row_count``: the absolute difference between the fact and joinable staging row counts.
    """
    checks = [_check_row_count(staging_df, fact_df)]
    for dimension, dim_df in dimensions.items():
        checks += [
            _check_dense_keys(dimension, dim_df),
            _check_referential_integrity(dimension, dim_df, fact_df),
        ]
    return reduce(DataFrame.union, checks)


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and check key density, referential integrity and fact row count."""
    staging_df = to_staging(datasets.raw_transactions(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    fact_df = write_star_schema(staging_df, warehouse)
    return check_star_schema(staging_df, read_dimensions(warehouse), fact_df)


def _check_dense_keys(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    valid_key = when(col(dimension.key) > 0, col(dimension.key))
    n_rows = count("*")
    n_keys = count_distinct(valid_key)
    n_duplicates = n_rows - n_keys
    n_missing = zeroifnull(F.max(valid_key)) - n_keys
    return dim_df.agg(
        *_result_columns(
            dimension.table, "dense_keys", n_rows, n_duplicates + n_missing
        )
    )


def _check_referential_integrity(
    dimension: Dimension, dim_df: DataFrame, fact_df: DataFrame
) -> DataFrame:
    shared_cols = [
        name for name in (dimension.key, dimension.text) if name in fact_df.columns
    ]
    fact_keys_df = fact_df.select(*shared_cols, lit(True).alias("in_fact"))
    key_stats_df = (
        fact_keys_df.union(dim_df.select(*shared_cols, lit(False)))
        .groupBy(*shared_cols)
        .agg(count_if("in_fact").alias("n_rows"), bool_and("in_fact").alias("dangles"))
    )
    n_orphans = total(when(col("dangles"), col("n_rows")))
    return key_stats_df.agg(
        *_result_columns(dimension.table, "relationship", total("n_rows"), n_orphans)
    )


def _check_row_count(staging_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    expected_df = filter_joinable(staging_df).select(lit(1).alias("sign"))
    combined_df = expected_df.union(fact_df.select(lit(-1)))
    n_expected = count_if(col("sign") > 0)
    return combined_df.agg(
        *_result_columns("fact", "row_count", n_expected, F.abs(total("sign")))
    )


def _result_columns(
    model: str, check_name: str, n_checked: Column, n_failures: Column
) -> list[Column]:
    name_cols = [lit(model).alias("model"), lit(check_name).alias("check_name")]
    return [*name_cols, n_checked.alias("n_checked"), n_failures.alias("failures")]
