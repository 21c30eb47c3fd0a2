"""Star schema: three dimensions with surrogate keys and the fact table that references them."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import balanced_join, copartitioned_lookup_join
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.plans.staging import to_staging
from tallyhouse.schema import STAGING_COLUMNS
from tallyhouse.session import run_concurrently
from tallyhouse.sources import datasets
from tallyhouse.storage.layouts import Layout
from tallyhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, surrogate key and natural key column in staging (``text``)."""

    table: str
    key: str
    text: str


PAYMENT_TYPE = Dimension("dim_payment_type", "id_payment_type", "payment_type")
SENDER = Dimension("dim_sender", "id_sender", "name_sender")
RECIPIENT = Dimension("dim_recipient", "id_recipient", "name_recipient")
DIMENSIONS = (PAYMENT_TYPE, SENDER, RECIPIENT)

FACT_TABLE = "fact"

# Columns that distinguish rows sharing a hot account key.
_DISTINGUISHING_COLUMNS = ("id_transaction", "date_transaction")
_TASK_COLUMN = "_task"

DimensionFrames = Mapping[Dimension, DataFrame]


def build_dimension(staging: DataFrame, dimension: Dimension) -> DataFrame:
    """Assign consecutive keys from 1 to the distinct values, null first and then in byte order."""
    values = staging.select(dimension.text).distinct()
    return add_row_numbers(values, [dimension.text], dimension.key)


def build_dimensions(
    staging: DataFrame, dimensions: Iterable[Dimension] = DIMENSIONS
) -> DimensionFrames:
    """Build the given dimensions concurrently."""

    def build(dimension: Dimension) -> tuple[Dimension, DataFrame]:
        return dimension, build_dimension(staging, dimension)

    return dict(run_concurrently(staging.sparkSession, build, dimensions))


def write_dimensions(
    staging: DataFrame,
    warehouse: Warehouse,
    dimensions: Iterable[Dimension] = DIMENSIONS,
) -> DimensionFrames:
    """Overwrite the given dimension tables concurrently and return the stored tables."""

    def write(dimension: Dimension) -> tuple[Dimension, DataFrame]:
        return dimension, warehouse.store(
            dimension.table, build_dimension(staging, dimension)
        )

    return dict(run_concurrently(warehouse.spark, write, dimensions))


def read_dimensions(warehouse: Warehouse) -> DimensionFrames:
    """Read the latest version of the three dimension tables."""
    return {dimension: warehouse.read(dimension.table) for dimension in DIMENSIONS}


def filter_joinable(staging: DataFrame) -> DataFrame:
    """Keep rows with a non-null type, sender and recipient, as required by the fact table."""
    return staging.dropna(subset=[dimension.text for dimension in DIMENSIONS])


def with_dimension_keys(
    df: DataFrame, dimensions: DimensionFrames, layout: Layout | None = None
) -> DataFrame:
    """Add each dimension's surrogate key, or null where the natural key has no match.

    With a ``layout``, a single shuffle both partitions the rows and looks up their account keys,
    avoiding the two extra shuffles that separate joins would need.
    """
    enriched, n_tasks = layout.deal(df, _TASK_COLUMN) if layout else (df, None)
    account_lookups = {}
    for dimension, dimension_df in dimensions.items():
        lookup = dimension_df.select(dimension.text, dimension.key)
        if layout and dimension != PAYMENT_TYPE:
            account_lookups[dimension.text] = lookup
        else:
            enriched = balanced_join(
                enriched, lookup, [dimension.text], "left", df, _DISTINGUISHING_COLUMNS
            )
    if layout:
        enriched = copartitioned_lookup_join(
            enriched, _TASK_COLUMN, n_tasks, account_lookups
        )
    return enriched.select(*df.columns, *[dimension.key for dimension in dimensions])


def build_fact(
    staging: DataFrame,
    dimensions: DimensionFrames | None = None,
    layout: Layout | None = None,
) -> DataFrame:
    """Build the fact table, keeping duplicates and replacing the payment type with its key.

    ``dimensions`` must cover every value in ``staging``; by default they are built from it.
    With a ``layout``, the output is grouped by that layout's partitions.
    """
    joinable = filter_joinable(staging).select(*STAGING_COLUMNS)
    enriched = with_dimension_keys(
        joinable, dimensions or build_dimensions(staging), layout
    )
    return enriched.drop(PAYMENT_TYPE.text)


def write_star_schema(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the dimension and fact tables together and return the fact table.

    New values shift the surrogate keys, so no dimension is published before the matching fact.
    """
    with warehouse.release() as draft:
        return draft.store(
            FACT_TABLE, build_fact(staging, write_dimensions(staging, draft))
        )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return its fact table."""
    return write_star_schema(
        to_staging(datasets.raw_transactions(spark, data_dir)),
        Warehouse.temporary(spark),
    )


def dim_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct payment type, including invalid ones, with its surrogate key."""
    return build_dimension(
        to_staging(datasets.raw_transactions(spark, data_dir)), PAYMENT_TYPE
    )


def dim_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct sender with its surrogate key."""
    return build_dimension(
        to_staging(datasets.raw_transactions(spark, data_dir)), SENDER
    )


def dim_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct recipient with its surrogate key."""
    return build_dimension(
        to_staging(datasets.raw_transactions(spark, data_dir)), RECIPIENT
    )
