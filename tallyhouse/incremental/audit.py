"""Audit how each nightly load changes the transactions it contains."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    equal_null,
    isnotnull,
    isnull,
    lag,
    size,
    struct,
    when,
)

from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.numbering import greatest_per_group
from tallyhouse.schema import RAW_FIELDS
from tallyhouse.sources import datasets

_ID, *_VALUES = RAW_FIELDS


def count_load_outcomes(raw: DataFrame, changes: DataFrame) -> DataFrame:
    """Count the ids in each load that are ``new``, ``resent`` unchanged, or ``corrected``.

    An id's last row in a load is compared with its previous version, taken from earlier loads or,
    failing that, its latest raw row. Corrections are grouped by ``changed_fields``.
    """
    keyed_df = changes.filter(isnotnull(_ID))
    latest_changes_df = greatest_per_group(
        keyed_df, [_ID, "load_date"], ["change_id"]
    ).drop("change_id")
    matched_raw_df = balanced_join(raw, keyed_df.select(_ID).distinct(), [_ID], "semi")
    latest_raw_df = greatest_per_group(matched_raw_df, [_ID], ["timestamp"])
    previous_values = lag(struct(*_VALUES)).over(
        Window.partitionBy(_ID).orderBy("load_date")
    )
    is_new = isnull("before")
    changed_fields = [when(~is_new & ~equal_null(f, f"before.{f}"), f) for f in _VALUES]
    outcome = when(is_new, "new").when(size("changed_fields") > 0, "corrected")
    return (
        latest_changes_df.unionByName(latest_raw_df, allowMissingColumns=True)
        .withColumn("before", previous_values)
        .filter(isnotnull("load_date"))
        .withColumn("changed_fields", array_compact(array(*changed_fields)))
        .groupBy(
            "load_date", outcome.otherwise("resent").alias("outcome"), "changed_fields"
        )
        .agg(count("*").alias("n_ids"))
    )


def load_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions each load adds, resends or corrects, grouped by changed fields."""
    raw = datasets.raw_transactions(spark, data_dir)
    return count_load_outcomes(raw, datasets.transaction_loads(spark, data_dir))
