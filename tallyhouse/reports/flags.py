"""Evaluation of the source system's fraud flag, which is meant to mark transfers above a limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide

from tallyhouse.functions.values import (
    finite_total,
    flag_label,
    fraud_count,
    is_finite,
    is_over_limit,
    is_transfer,
)
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize


def flag_confusion_matrix(raw_df: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by limit rule outcome, source flag and fraud label."""
    return raw_df.groupBy(
        is_over_limit().alias("over_limit"),
        flag_label("isFlaggedFraud").alias("is_flagged_fraud"),
        flag_label("isFraud").alias("is_fraud"),
    ).agg(count("*").alias("n_rows"), finite_total("amount").alias("total_amount"))


def evaluate_thresholds(raw_df: DataFrame) -> DataFrame:
    """Compute precision and recall with each distinct labelled transfer amount as the threshold."""
    amount_counts_df = materialize(
        raw_df.filter(is_transfer() & is_finite("amount") & col("isFraud").isin(0, 1))
        .groupBy("type", col("amount").alias("threshold"))
        .agg(count("*").alias("n_rows"), fraud_count().alias("n_fraud"))
    )
    cumulative_df = with_running_aggregates(
        amount_counts_df.withColumn("descending", -col("threshold")),
        ["type"],
        ["descending"],
        sums={"n_flagged": "n_rows", "n_caught": "n_fraud"},
    )
    total_fraud = amount_counts_df.agg(F.sum("n_fraud")).scalar()
    return cumulative_df.select(
        "threshold",
        "n_flagged",
        "n_caught",
        try_divide("n_caught", "n_flagged").alias("flag_precision"),
        try_divide("n_caught", total_fraud).alias("flag_recall"),
    )


def flag_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the source flag with its documented rule and with the fraud label."""
    return flag_confusion_matrix(datasets.raw_transactions(spark, data_dir))


def flag_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision and recall for every candidate transfer limit."""
    return evaluate_thresholds(datasets.raw_transactions(spark, data_dir))
