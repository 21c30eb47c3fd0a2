"""Balance reconciliation, continuity checks and daily totals."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from tallyhouse.functions.clock import day_of
from tallyhouse.functions.values import fraud_count, is_finite, is_merchant, total
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.schema import HALF_CENT
from tallyhouse.sources import datasets

# Maps each posting column to its (sender, recipient) source columns.
_POSTING_COLUMNS = {
    "account": ("nameOrig", "nameDest"),
    "old_balance": ("oldbalanceOrg", "oldbalanceDest"),
    "new_balance": ("newbalanceOrig", "newbalanceDest"),
}


def customer_postings(raw_df: DataFrame, *balance_cols: str) -> DataFrame:
    """Unpivot timestamped transactions into sender and recipient postings with known balances.

    All ``balance_cols`` must be finite. Merchants are excluded because their balances are unknown.
    """

    def posting_struct(is_recipient: bool) -> Column:
        fields = [
            col(_POSTING_COLUMNS[name][is_recipient]).alias(name)
            for name in ("account", *balance_cols)
        ]
        return struct(lit(is_recipient).alias("is_recipient"), *fields)

    is_customer = isnotnull("account") & ~is_merchant("account")
    return (
        raw_df.filter(col("timestamp").isNotNull())
        .select(
            "transactionID",
            "timestamp",
            inline(array(posting_struct(False), posting_struct(True))),
        )
        .filter(reduce(and_, map(is_finite, balance_cols), is_customer))
    )


def reconcile_balances(raw_df: DataFrame) -> DataFrame:
    """Count rows by payment type and by whether each side's balance change matches the amount.

    Each side's status is ``ok``, ``off`` or ``unknown`` (a null or non-finite value, or a merchant
    recipient).
    """

    def balance_status(old_col: str, new_col: str, is_known: Column) -> Column:
        is_known = (
            is_known & is_finite("amount") & is_finite(old_col) & is_finite(new_col)
        )
        discrepancy = F.abs(F.abs(col(new_col) - col(old_col)) - F.abs("amount"))
        return (
            when(~is_known, "unknown")
            .when(discrepancy <= HALF_CENT, "ok")
            .otherwise("off")
        )

    return raw_df.groupBy(
        col("type").alias("payment_type"),
        balance_status("oldbalanceOrg", "newbalanceOrig", lit(True)).alias(
            "sender_status"
        ),
        balance_status(
            "oldbalanceDest", "newbalanceDest", ~is_merchant("nameDest")
        ).alias("recipient_status"),
    ).agg(count("*").alias("n_rows"), fraud_count().alias("n_fraud"))


def find_balance_breaks(raw_df: DataFrame) -> DataFrame:
    """Return postings whose opening balance differs from the account's previous closing balance."""
    order_cols = [
        "timestamp",
        "transactionID",
        "is_recipient",
        "old_balance",
        "new_balance",
    ]
    valid_df = raw_df.filter(col("transactionID").isNotNull())
    postings_df = customer_postings(valid_df, "old_balance", "new_balance")
    with_previous_df = with_running_aggregates(
        postings_df.distinct(),
        ["account"],
        order_cols,
        maxima={"previous": struct(*order_cols)},
        slices_like=postings_df,
    )
    discrepancy = F.abs(col("old_balance") - col("previous.new_balance"))
    return with_previous_df.filter(discrepancy > HALF_CENT).select(
        "account",
        "transactionID",
        "timestamp",
        when(col("is_recipient"), "recipient").otherwise("sender").alias("side"),
        "old_balance",
        col("previous.transactionID").alias("previous_id"),
        col("previous.new_balance").alias("expected_balance"),
    )


def closing_balance_totals(
    raw_df: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each day's total balance and its counts of known-balance and zero-balance accounts.

    Closing balances are forward-filled until the account's next one. They are aggregated by
    validity interval before exploding into days, so the work does not scale with accounts * days.
    """
    day = day_of("timestamp")
    latest_posting = F.max(struct("timestamp", "transactionID", "new_balance"))
    balances_df = (
        customer_postings(raw_df.filter(day <= last_day), "new_balance")
        .groupBy("account", greatest(day, lit(first_day)).alias("since"))
        .agg(latest_posting["new_balance"].alias("balance"))
    )
    next_start = lead("since").over(Window.partitionBy("account").orderBy("since"))
    measures = {
        "n_accounts": count("*"),
        "n_empty": count_if(col("balance") == 0),
        "total_balance": F.sum("balance"),
    }
    intervals_df = (
        balances_df.withColumn(
            "until", coalesce(date_sub(next_start, 1), lit(last_day))
        )
        .groupBy("since", "until")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
    )
    full_range_df = raw_df.sparkSession.range(1, numPartitions=1).select(
        lit(first_day).alias("since"), lit(last_day).alias("until")
    )
    return (
        intervals_df.unionByName(full_range_df, allowMissingColumns=True)
        .filter(col("since") <= col("until"))
        .withColumn("p_day", explode(sequence("since", "until")))
        .groupBy("p_day")
        .agg(*[total(name).alias(name) for name in measures])
    )


def balance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often sender and recipient balance changes match the amount, by payment type."""
    return reconcile_balances(datasets.raw_transactions(spark, data_dir))


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balance discontinuities between an account's consecutive transactions."""
    return find_balance_breaks(datasets.raw_transactions(spark, data_dir))


def daily_balance_totals(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 7, 1),
    last_day: date = date(2023, 7, 31),
) -> DataFrame:
    """Report total end-of-day customer balances, including inactive accounts."""
    return closing_balance_totals(
        datasets.raw_transactions(spark, data_dir), first_day, last_day
    )
