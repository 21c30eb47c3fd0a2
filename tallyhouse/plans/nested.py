"""Nested marts: each account's fraudulent or flagged transactions, stored as parallel arrays."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
)

from tallyhouse.functions.clock import EPOCH, HOUR, periods_since
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import (
    PAYMENT_TYPE,
    RECIPIENT,
    SENDER,
    Dimension,
    DimensionFrames,
    build_dimensions,
    build_fact,
    write_dimensions,
)
from tallyhouse.schema import FRAUD, LABEL_COLUMNS
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

PAGES_TABLE = "nested_recipient_pages"

# Spark rows are limited to 2 GB, and each entry takes up to 88 bytes while the row is built.
_MAX_ENTRIES_PER_ROW = 2**31 // 88
_ENTRIES_PER_CHUNK = 10_000


@dataclass(frozen=True)
class NestedMart:
    """A mart with one row per ``owner``, whose entries reference the ``counterparty`` by key."""

    table: str
    owner: Dimension
    counterparty: Dimension

    @property
    def entry_columns(self) -> tuple[str, ...]:
        """The columns collected into arrays, in sort key order."""
        return (
            "date_transaction",
            PAYMENT_TYPE.key,
            self.counterparty.key,
            *LABEL_COLUMNS,
        )

    @property
    def dimensions(self) -> tuple[Dimension, ...]:
        """The dimensions that the entries reference by key."""
        return (PAYMENT_TYPE, self.counterparty)

    def store(self, fact: DataFrame, warehouse: Warehouse) -> DataFrame:
        """Overwrite the mart and return it. ``fact`` only needs to contain the fraud cases."""
        return warehouse.store(self.table, nest_cases(fact, self))


BY_RECIPIENT = NestedMart("nested_recipient", owner=RECIPIENT, counterparty=SENDER)
BY_SENDER = NestedMart("nested_sender", owner=SENDER, counterparty=RECIPIENT)
NESTED_MARTS = (BY_RECIPIENT, BY_SENDER)


def fraud_cases(df: DataFrame) -> DataFrame:
    """Return the staging or fact rows that either label marks as fraud."""
    return df.filter((col("is_fraud") == FRAUD) | (col("is_flagged_fraud") == FRAUD))


def nest_cases(fact: DataFrame, mart: NestedMart) -> DataFrame:
    """Return one row per account with its distinct cases in ascending order.

    Cases are deduplicated and sorted in hourly buckets across the cluster, so the task that builds
    an account's row only concatenates them. Raises ``ValueError`` if a row is too large for Spark.
    """
    owner = mart.owner.text
    columns = mart.entry_columns
    hour = periods_since(EPOCH, "date_transaction", HOUR).alias("hour")
    hourly_entries = materialize(
        fraud_cases(fact).groupBy(owner, hour).agg(_sorted_entries(mart))
    )
    entry_counts = hourly_entries.groupBy(owner).agg(
        F.sum(size("entries")).alias("n_entries")
    )
    if oversized := entry_counts.filter(
        col("n_entries") > _MAX_ENTRIES_PER_ROW
    ).first():
        raise ValueError(
            f"the {oversized[1]} cases of {oversized[0]!r} fit no Spark row; use {PAGES_TABLE}"
        )
    sorted_buckets = sort_array(collect_list(struct("hour", "entries")))["entries"]
    nested = hourly_entries.groupBy(owner).agg(flatten(sorted_buckets).alias("entries"))
    return nested.select(owner, *[f"entries.{name}" for name in columns])


def paginate_cases(fact: DataFrame, mart: NestedMart, page_size: int) -> DataFrame:
    """Nest each account's cases in rows of at most ``page_size`` entries, numbered by ``page``."""
    owner = mart.owner.text
    columns = mart.entry_columns
    entries = materialize(fraud_cases(fact).select(owner, *columns).distinct())
    ranked = with_running_aggregates(
        entries, [owner], columns, sums={"n_earlier": lit(1)}
    )
    page = expr(f"n_earlier div {page_size} + 1").alias("page")
    pages = ranked.groupBy(owner, page).agg(_sorted_entries(mart))
    return pages.select(owner, "page", *[f"entries.{name}" for name in columns])


def explode_cases(
    nested: DataFrame,
    dimensions: DimensionFrames,
    mart: NestedMart,
    piece: int = _ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Explode a nested mart into one row per entry, resolving keys to dimension values.

    Arrays are first sliced into chunks of ``piece`` entries and repartitioned, so a large account
    is exploded across many tasks.
    """
    owner = mart.owner.text
    columns = mart.entry_columns
    chunk_starts = explode(sequence(lit(1), size(columns[0]), lit(piece)))
    chunks = nested.withColumn("first", chunk_starts).select(
        owner,
        "first",
        *[F.slice(name, col("first"), piece).alias(name) for name in columns],
    )
    exploded = posexplode(arrays_zip(*columns)).alias("position", "entry")
    entry_no = (col("first").cast("long") + col("position")).alias("entry_no")
    repartitioned = chunks.repartition(owner, "first")
    entries = repartitioned.select("*", exploded).select(owner, entry_no, "entry.*")
    enriched = entries
    for dimension in mart.dimensions:
        enriched = balanced_join(
            enriched, dimensions[dimension], [dimension.key], keys_like=entries
        )
    text_columns = [dimension.text for dimension in mart.dimensions]
    return enriched.select(
        mart.owner.text, "entry_no", "date_transaction", *text_columns, *LABEL_COLUMNS
    )


def nested_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of fraud cases per recipient and return it sorted by name."""
    return _sorted_mart(spark, data_dir, BY_RECIPIENT)


def nested_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mart of fraud cases per sender and return it sorted by name."""
    return _sorted_mart(spark, data_dir, BY_SENDER)


def nested_recipient_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Write a paginated recipient mart for consumers that cannot load a whole account at once."""
    pages = paginate_cases(
        _cases(spark, data_dir, BY_RECIPIENT), BY_RECIPIENT, page_size
    )
    return (
        Warehouse.temporary(spark)
        .store(PAGES_TABLE, pages)
        .orderBy(RECIPIENT.text, "page")
    )


def nested_case_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the recipient mart and flatten it into a readable case list for investigators."""
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    warehouse = Warehouse.temporary(spark)
    dimensions = write_dimensions(staging, warehouse, BY_RECIPIENT.dimensions)
    nested = BY_RECIPIENT.store(build_fact(fraud_cases(staging), dimensions), warehouse)
    return explode_cases(nested, dimensions, BY_RECIPIENT)


def _sorted_entries(mart: NestedMart) -> Column:
    # Collecting each column separately would drop nulls and misalign the arrays.
    return sort_array(collect_set(struct(*mart.entry_columns))).alias("entries")


def _cases(spark: SparkSession, data_dir: str, mart: NestedMart) -> DataFrame:
    staging = to_staging(datasets.raw_transactions(spark, data_dir))
    return build_fact(fraud_cases(staging), build_dimensions(staging, mart.dimensions))


def _sorted_mart(spark: SparkSession, data_dir: str, mart: NestedMart) -> DataFrame:
    stored = mart.store(_cases(spark, data_dir, mart), Warehouse.temporary(spark))
    return stored.orderBy(mart.owner.text)
