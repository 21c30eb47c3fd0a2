"""Account activity summaries and point-in-time account history for each transaction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    nullif,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.clock import DAY, HOUR, day_of
from tallyhouse.functions.values import (
    finite_total,
    fraud_count,
    positive_or_null,
    is_merchant,
)
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.running import with_running_aggregates, with_rolling_sums
from tallyhouse.sources import datasets


def account_activity(raw_df: DataFrame) -> DataFrame:
    """Aggregate sent and received activity into one row per account in a single scan."""

    def role_struct(is_sender: bool, account_col: str, counterparty_col: str) -> Column:
        return struct(
            lit(is_sender).alias("sent"),
            col(account_col).alias("account"),
            nullif(counterparty_col, account_col).alias("counterparty"),
        )

    roles = array(
        role_struct(True, "nameOrig", "nameDest"),
        role_struct(False, "nameDest", "nameOrig"),
    )
    is_sender = col("sent")
    is_fraud = col("isFraud") == 1
    amount = col("amount")
    return (
        raw_df.select(inline(roles), "amount", "isFraud", "timestamp")
        .filter(col("account").isNotNull())
        .groupBy("account")
        .agg(
            is_merchant("account").alias("is_merchant"),
            count_if(is_sender).alias("n_sent"),
            count_if(~is_sender).alias("n_received"),
            finite_total(when(is_sender, amount)).alias("amount_sent"),
            finite_total(when(~is_sender, amount)).alias("amount_received"),
            count_if(is_sender & is_fraud).alias("n_fraud_sent"),
            count_if(~is_sender & is_fraud).alias("n_fraud_received"),
            count_distinct("counterparty").alias("n_counterparties"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def recipient_history(raw_df: DataFrame) -> DataFrame:
    """Compute the recipient's trailing 1h and 24h activity and prior fraud count per transaction.

    Transactions with the same timestamp are excluded from each other's history.
    """
    keys = ["nameDest", "timestamp"]
    valid_df = raw_df.dropna(subset=keys)
    per_timestamp_df = valid_df.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.sum(positive_or_null("amount")).alias("paid"),
        fraud_count().alias("n_fraud"),
    )
    history_df = with_rolling_sums(
        with_running_aggregates(
            per_timestamp_df,
            ["nameDest"],
            ["timestamp"],
            sums={"n_prior_fraud": "n_fraud"},
            slices=day_of("timestamp"),
        ),
        ["nameDest"],
        "timestamp",
        DAY,
        sums={"n_24h": "n_rows", "amount_24h": "paid"},
        shorter_counts={"n_1h": ("n_rows", HOUR)},
    )
    return balanced_join(valid_df, history_df, keys).select(
        "transactionID", *keys, "n_1h", "n_24h", "amount_24h", "n_prior_fraud"
    )


def sender_history(raw_df: DataFrame) -> DataFrame:
    """Compute the sender's point-in-time history for each transaction.

    Includes the prior transaction count, previous timestamp, mean amount and a new-recipient flag.
    Transactions with the same timestamp are excluded from each other's history.
    """
    history_keys = ["nameOrig", "timestamp"]
    pair_keys = ["nameOrig", "nameDest"]
    valid_df = raw_df.dropna(subset=history_keys)
    per_timestamp_df = valid_df.groupBy(*history_keys).agg(
        count("*").alias("n_rows"),
        count(positive_or_null("amount")).alias("n_paid"),
        F.sum(positive_or_null("amount")).alias("paid"),
    )
    history_df = with_running_aggregates(
        per_timestamp_df,
        ["nameOrig"],
        ["timestamp"],
        sums={"n_prior": "n_rows", "n_paid_before": "n_paid", "paid_before": "paid"},
        maxima={"previous_time": "timestamp"},
        slices=day_of("timestamp"),
    )
    first_seen_df = valid_df.groupBy(*pair_keys).agg(
        F.min("timestamp").alias("first_contact")
    )
    enriched_df = balanced_join(
        balanced_join(valid_df, history_df, history_keys),
        first_seen_df,
        pair_keys,
        "left",
        keys_like=valid_df,
    )
    return enriched_df.select(
        "transactionID",
        *history_keys,
        "amount",
        "n_prior",
        "previous_time",
        try_divide("paid_before", "n_paid_before").alias("usual_amount"),
        (col("timestamp") == col("first_contact")).alias("new_recipient"),
    )


def account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account summarizing its activity as sender and recipient."""
    return account_activity(datasets.raw_transactions(spark, data_dir))


def recipient_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the recipient's recent activity and prior fraud count for each transaction."""
    return recipient_history(datasets.raw_transactions(spark, data_dir))


def sender_habit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each transaction with its sender's prior timing, mean amount and new-recipient flag."""
    return sender_history(datasets.raw_transactions(spark, data_dir))
