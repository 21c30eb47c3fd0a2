"""Audit raw transactions for values that trigger warnings and rows excluded from the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from tallyhouse.functions.clock import HOUR, periods_since
from tallyhouse.functions.values import finite_total, fraud_count
from tallyhouse.schema import LAST_STEP, PAYMENT_TYPES, RAW_FIELDS, STAGING_SOURCES
from tallyhouse.sources import datasets

_ACCEPTED_RAW_VALUES = {
    "payment_type": PAYMENT_TYPES,
    "is_fraud": (0, 1),
    "is_flagged_fraud": (0, 1),
}


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return duplicate IDs. ``n_versions`` is 1 for exact duplicates and higher for conflicts."""
    versions = raw.filter(col("transactionID").isNotNull()).groupBy(*RAW_FIELDS).count()
    return (
        versions.groupBy(col("transactionID").alias("id_transaction"))
        .agg(F.sum("count").alias("n_records"), count("*").alias("n_versions"))
        .filter(col("n_records") > 1)
    )


def find_unaccepted_values(raw: DataFrame) -> DataFrame:
    """Count rows per unknown payment type and flag code, using the raw values before decoding."""
    invalid_values = []
    for column, accepted in _ACCEPTED_RAW_VALUES.items():
        value = col(STAGING_SOURCES[column])
        invalid_values.append(
            when(~value.isin(*accepted), value.cast("string")).alias(column)
        )
    return (
        raw.select(*invalid_values)
        .unpivot([], None, "column_name", "bad_value")
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("n_records"))
    )


def summarise_missing_join_keys(raw: DataFrame) -> DataFrame:
    """Aggregate row count, fraud count and amount by which of the three fact join keys are null."""
    no_type, no_sender, no_recipient = (
        isnull(key) for key in ("type", "nameOrig", "nameDest")
    )
    return raw.groupBy(
        no_type.alias("no_type"),
        no_sender.alias("no_sender"),
        no_recipient.alias("no_recipient"),
        (~(no_type | no_sender | no_recipient)).alias("in_fact"),
    ).agg(
        count("*").alias("n_rows"),
        fraud_count().alias("n_fraud"),
        finite_total("amount").alias("total_amount"),
    )


def find_invalid_steps(raw: DataFrame, first_step_start: datetime) -> DataFrame:
    """Return rows with a step or timestamp error: ``missing``, ``out_of_range`` or ``mismatch``."""
    step = col("step")
    expected_step = periods_since(first_step_start, "timestamp", HOUR) + 1
    problem = (
        when(step.isNull() | isnull("timestamp"), "missing")
        .when(~step.between(1, LAST_STEP), "out_of_range")
        .when(step != expected_step, "mismatch")
    )
    audit_columns = [expected_step.alias("expected_step"), problem.alias("problem")]
    return raw.select("transactionID", step, "timestamp", *audit_columns).filter(
        isnotnull("problem")
    )


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report IDs that fail the uniqueness test and whether their rows are identical or conflict."""
    return find_duplicate_ids(datasets.raw_transactions(spark, data_dir))


def unaccepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment types and flag codes outside the accepted values, with row counts."""
    return find_unaccepted_values(datasets.raw_transactions(spark, data_dir))


def fact_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise rows kept in the fact table or dropped for a null type, sender or recipient."""
    return summarise_missing_join_keys(datasets.raw_transactions(spark, data_dir))


def step_clock_check(
    spark: SparkSession,
    data_dir: str,
    first_step_start: datetime = datetime(2023, 7, 1),
) -> DataFrame:
    """Return rows whose hourly step is inconsistent with their timestamp."""
    return find_invalid_steps(
        datasets.raw_transactions(spark, data_dir), first_step_start
    )
