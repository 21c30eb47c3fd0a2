"""Feature drift detection against week 1, the baseline on which the models were tuned."""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    floor,
    hour,
    lit,
    ln,
    log1p,
    posexplode,
    when,
    zeroifnull,
)

from tallyhouse.functions.values import is_positive
from tallyhouse.schema import LAST_STEP, PAYMENT_TYPES, STEPS_PER_WEEK
from tallyhouse.sources import datasets

_WEEKS = range(1, ceil(LAST_STEP / STEPS_PER_WEEK) + 1)
# Additive smoothing keeps the logarithm finite when a bin is empty in one week.
_SMOOTHING = 0.5


def compute_weekly_psi(raw_df: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) for later weeks against week 1.

    A PSI below 0.1 is commonly considered stable, while one above 0.25 suggests retraining.
    Invalid values share a bin, so an increase in dirty rows also registers as drift.
    """
    week = F.ceil(col("step") / STEPS_PER_WEEK).alias("week")
    bin_cols = [expr.cast("int").alias(name) for name, expr in _feature_bins().items()]
    bin_counts_df = (
        raw_df.filter(col("step").between(1, LAST_STEP))
        .select(week, *bin_cols)
        .unpivot("week", None, "feature", "bin")
        .groupBy("feature", "bin")
        .agg(array(*[count_if(col("week") == n) for n in _WEEKS]).alias("counts"))
        .select("feature", col("counts")[0].alias("n_first"), posexplode("counts"))
        .select(
            (col("pos") + 1).cast("long").alias("week"), "feature", "n_first", "col"
        )
        .withColumnRenamed("col", "n_rows")
    )

    def bin_proportion(count_col: str) -> Column:
        smoothed = col(count_col) + _SMOOTHING
        return smoothed / F.sum(smoothed).over(Window.partitionBy("week", "feature"))

    actual = bin_proportion("n_rows")
    expected = bin_proportion("n_first")
    return (
        bin_counts_df.withColumn("shift", (actual - expected) * ln(actual / expected))
        .groupBy("week", "feature")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("shift").alias("stability_index"))
        .filter((col("week") > 1) & (col("n_rows") > 0))
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly drift from week 1 in payment type, amount, sender balance and hour of day."""
    return compute_weekly_psi(datasets.raw_transactions(spark, data_dir))


def _feature_bins() -> dict[str, Column]:
    def log_bin(col_name: str) -> Column:
        return when(is_positive(col_name), floor(log1p(col_name)))

    return {
        "payment_type": zeroifnull(
            array_position(lit(list(PAYMENT_TYPES)), col("type"))
        ),
        "amount": log_bin("amount"),
        "sender_balance": log_bin("oldbalanceOrg"),
        "hour_of_day": hour("timestamp"),
    }
