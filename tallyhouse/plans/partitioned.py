"""Partitioned marts: copies of the fact table, laid out so that common queries scan little data."""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from tallyhouse.functions.clock import HOUR, time_literal
from tallyhouse.functions.values import finite_total
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import (
    PAYMENT_TYPE,
    DimensionFrames,
    build_dimensions,
    build_fact,
)
from tallyhouse.schema import FRAUD
from tallyhouse.sizes import fits_broadcast
from tallyhouse.sources import datasets
from tallyhouse.storage.layouts import Layout, by_day, by_hour
from tallyhouse.storage.warehouse import Warehouse

_TIME_COLUMN = "date_transaction"


@dataclass(frozen=True)
class PartitionedMart:
    """A copy of the fact table partitioned by time period.

    Clustering sorts the rows within each file, so readers can use Parquet statistics to skip
    non-matching row groups and pages.
    """

    table: str
    layout: Layout

    def store(self, fact: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the entire mart, including stale partitions, and return it."""
        return warehouse.store(self.table, fact, self.layout)

    def build(
        self, staging: DataFrame, dimensions: DimensionFrames, warehouse: Warehouse
    ) -> DataFrame:
        """Like ``store``, but from staging. Rows are shuffled once regardless of account count."""
        if all(map(fits_broadcast, dimensions.values())):
            return self.store(build_fact(staging, dimensions), warehouse)
        prepartitioned_mart = replace(
            self, layout=replace(self.layout, come_grouped=True)
        )
        return prepartitioned_mart.store(
            build_fact(staging, dimensions, self.layout), warehouse
        )


BY_DAY = PartitionedMart("partitioned_dates", by_day(_TIME_COLUMN))
BY_HOUR_AND_LABEL = PartitionedMart(
    "clustered_fraud", by_hour(_TIME_COLUMN, "is_fraud")
)
BY_HOUR_AND_TYPE = PartitionedMart(
    "clustered_payment_type", by_hour(_TIME_COLUMN, PAYMENT_TYPE.key)
)
PARTITIONED_MARTS = (BY_DAY, BY_HOUR_AND_LABEL, BY_HOUR_AND_TYPE)


def get_daily_totals(
    daily_mart: DataFrame, payment_types: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return the row count, fraud count and total amount per day and payment type.

    Only the partitions in the requested date range are read.
    """
    totals = (
        daily_mart.filter(col("p_day").between(first_day, last_day))
        .groupBy("p_day", PAYMENT_TYPE.key)
        .agg(
            count("*").alias("n_rows"),
            count_if(col("is_fraud") == FRAUD).alias("n_fraud"),
            finite_total("amount").alias("total_amount"),
        )
    )
    enriched = totals.join(payment_types, PAYMENT_TYPE.key)
    return enriched.select(
        "p_day", PAYMENT_TYPE.text, "n_rows", "n_fraud", "total_amount"
    )


def get_fraud_between(
    hourly_mart: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return fraudulent fact rows in ``[start, end)``, reading only the matching partitions."""
    hour, time = col("p_hour"), col(_TIME_COLUMN)
    return (
        hourly_mart.filter(
            (hour > time_literal(start - HOUR)) & (hour < time_literal(end))
        )
        .filter((time >= time_literal(start)) & (time < time_literal(end)))
        .filter(col("is_fraud") == FRAUD)
        .drop("p_hour")
    )


def partitioned_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table partitioned by ``p_day``."""
    return _build_mart(spark, data_dir, BY_DAY)


def clustered_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table partitioned by ``p_hour`` and clustered by fraud label."""
    return _build_mart(spark, data_dir, BY_HOUR_AND_LABEL)


def clustered_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table partitioned by ``p_hour`` and clustered by payment type."""
    return _build_mart(spark, data_dir, BY_HOUR_AND_TYPE)


def day_range_totals(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 7, 10),
    last_day: date = date(2023, 7, 16),
) -> DataFrame:
    """Query the daily mart for totals per day and payment type, over one week by default."""
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    dimensions = build_dimensions(staging)
    mart = BY_DAY.build(staging, dimensions, Warehouse.temporary(spark))
    return get_daily_totals(mart, dimensions[PAYMENT_TYPE], first_day, last_day)


def fraud_hours_lookup(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 7, 14, 18),
    end: datetime = datetime(2023, 7, 21, 6),
) -> DataFrame:
    """Query the mart clustered by fraud label for fraudulent transactions in a time range."""
    return get_fraud_between(
        _build_mart(spark, data_dir, BY_HOUR_AND_LABEL), start, end
    )


def _build_mart(spark: SparkSession, data_dir: str, mart: PartitionedMart) -> DataFrame:
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    return mart.build(staging, build_dimensions(staging), Warehouse.temporary(spark))
