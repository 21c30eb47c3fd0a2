"""Staging: rename raw transaction columns to warehouse names and map fraud flags to labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id

from tallyhouse.functions.values import flag_label_sql
from tallyhouse.plans.landing import RAW_TABLE
from tallyhouse.schema import LABEL_COLUMNS, STAGING_SOURCES
from tallyhouse.sources import datasets
from tallyhouse.storage.warehouse import Warehouse

STAGING_VIEW = "staging_transactions"

_SELECT_LIST = [
    f"{flag_label_sql(field) if name in LABEL_COLUMNS else field} AS {name}"
    for name, field in STAGING_SOURCES.items()
]


def to_staging(raw: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the staging columns, then ``extra_columns``. All rows are kept; only flags change."""
    return raw.select(*map(expr, _SELECT_LIST), *extra_columns)


def create_staging_view(warehouse: Warehouse) -> DataFrame:
    """Create the staging view over the raw table. It is unsorted, as no model needs ordering."""
    warehouse.register(RAW_TABLE)
    query = f"SELECT {', '.join(_SELECT_LIST)} FROM {warehouse.qualified(RAW_TABLE)}"
    return warehouse.create_view(STAGING_VIEW, query)


def sort_by_time(staging: DataFrame) -> DataFrame:
    """Sort by timestamp, nulls first. The partition ID spreads skewed timestamps across tasks."""
    return staging.orderBy("date_transaction", spark_partition_id())


def staging_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register staging as a temp view and return its rows sorted by timestamp, nulls first."""
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    staging.createOrReplaceTempView(STAGING_VIEW)
    return sort_by_time(staging)
