"""Fraud monitoring job: generate rule-based alerts, group them into cases and rank cases per day."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from tallyhouse.functions.clock import DAY, day_of, interval_literal
from tallyhouse.functions.values import is_over_limit
from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.patterns.cash_outs import LEG_JOIN_KEYS, cash_out_legs, transfer_legs
from tallyhouse.patterns.senders import find_structuring_windows, is_drain
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse

ALERTS_TABLE = "fraud_alerts"
CASES_TABLE = "fraud_cases"


def build_rule_alerts(transactions: DataFrame) -> DataFrame:
    """Apply the four fraud rules and return distinct (``account``, ``time``, ``rule``) alerts."""
    alerts_by_rule = {
        "over_limit": transactions.filter(is_over_limit()).select(
            "nameOrig", "timestamp"
        ),
        "drain": transactions.filter(is_drain()).select("nameOrig", "timestamp"),
        "split": find_structuring_windows(transactions).select(
            "name_sender", "window_end"
        ),
        "pass_through": _transfer_funded_cash_outs(transactions),
    }
    tagged = [df.select("*", lit(rule)) for rule, df in alerts_by_rule.items()]
    return (
        reduce(DataFrame.union, tagged)
        .toDF("account", "time", "rule")
        .dropna()
        .distinct()
    )


def sessionize_alerts(alerts: DataFrame, gap: timedelta = DAY) -> DataFrame:
    """Add the session start ``opened_at``, splitting an account's alerts at gaps over ``gap``."""

    def with_running_max(df: DataFrame, column: str, alias: str) -> DataFrame:
        return with_running_aggregates(
            df, ["account"], ["time"], None, {alias: column}, day_of("time")
        )

    alerts_by_time = alerts.groupBy("account", "time").agg(
        collect_set("rule").alias("rules")
    )
    is_same_session = col("time") - col("previous") <= interval_literal(gap)
    with_session_starts = with_running_max(
        materialize(alerts_by_time), "time", "previous"
    ).withColumn("opens", when(is_same_session, None).otherwise(col("time")))
    opened_at = coalesce("opens", "opened").alias("opened_at")
    sessionized = with_running_max(materialize(with_session_starts), "opens", "opened")
    return sessionized.select(
        "account", opened_at, "time", explode("rules").alias("rule")
    )


def rank_cases(alerts: DataFrame) -> DataFrame:
    """Return one row per case with its daily rank in ``place``: most rules, then most alerts."""
    cases = alerts.groupBy("account", "opened_at").agg(
        F.max("time").alias("last_alert"),
        count("*").alias("n_alerts"),
        sort_array(collect_set("rule")).alias("rules"),
    )
    sort_keys = {"by_rules": -size("rules"), "by_alerts": -col("n_alerts")}
    daily_cases = materialize(
        cases.withColumns({"day": day_of("opened_at"), **sort_keys})
    )
    ranked = with_running_aggregates(
        daily_cases, ["day"], [*sort_keys, "opened_at", "account"], {"n_ahead": lit(1)}
    )
    return ranked.select(*cases.columns, (col("n_ahead") + 1).alias("place"))


def refresh_alerts_and_cases(
    transactions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the alerts and cases tables in a single release and return the cases."""
    with warehouse.release() as release:
        alerts = release.store(
            ALERTS_TABLE, sessionize_alerts(build_rule_alerts(transactions))
        )
        return release.store(CASES_TABLE, rank_cases(alerts))


def fraud_case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each account's alerts into cases and rank them per day for investigators."""
    return refresh_alerts_and_cases(
        datasets.raw_transactions(spark, data_dir), Warehouse.temporary(spark)
    )


def _transfer_funded_cash_outs(transactions: DataFrame) -> DataFrame:
    """Return the account and time of cash-outs within 24 hours after an equal incoming transfer.

    Checking only the same day's first transfer and the previous day's last is sufficient, and
    avoids generating every transfer and cash-out pair.
    """
    transfer_time = col("transfer_time")
    cash_out_time = col("cashout_time")
    is_same_day = day_of(transfer_time) == col("cashout_day")
    transfer_bounds = (
        transfer_legs(transactions, "transactionID")
        .groupBy(LEG_JOIN_KEYS)
        .agg(
            F.min(when(is_same_day, transfer_time)).alias("first_today"),
            F.max(when(~is_same_day, transfer_time)).alias("last_yesterday"),
        )
    )
    is_funded = (col("first_today") <= cash_out_time) | (
        cash_out_time <= col("last_yesterday") + interval_literal(DAY)
    )
    cash_outs = cash_out_legs(transactions, "transactionID")
    return (
        balanced_join(cash_outs, transfer_bounds, LEG_JOIN_KEYS)
        .filter(is_funded)
        .select("mule", cash_out_time)
    )
