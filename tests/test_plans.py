"""Tests for the physical plans Spark produces when no table is small enough to broadcast."""

import re

import pytest

from tallyhouse import catalog
from tests.support import physical_plan

QUERIES = catalog.discover_queries()

# Query name -> (max columns per scan, max shuffles).
BUDGETS = {
    "step_clock_check": (3, 0),
    "unaccepted_values": (3, 1),
    "fact_loss_audit": (5, 1),
    "flag_rule_audit": (4, 1),
    "balance_audit": (8, 1),
    "csv_file_audit": (3, 1),
    "approx_amount_quantiles": (3, 1),
    "staging_transactions": (13, 1),
    "account_summary": (5, 2),
    "column_profile": (13, 2),
    "duplicate_ids": (13, 2),
    "hourly_fraud_trend": (3, 2),
    "top_fraud_recipients": (5, 3),
    "fraud_dashboard_cube": (7, 3),
    "transfer_cashout_pairs": (6, 4),
    "daily_balance_totals": (6, 4),
}


@pytest.mark.parametrize("name", BUDGETS)
def test_query_stays_within_column_and_shuffle_budgets(shuffling, small_dir, name):
    max_columns, max_shuffles = BUDGETS[name]
    plan = physical_plan(QUERIES[name](shuffling, small_dir))
    read_schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert max(len(schema.split(",")) for schema in read_schemas) <= max_columns
    assert plan.count("Exchange ") <= max_shuffles
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Broadcast|EvalPython", plan
    )


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("top_fraud_recipients", "EqualTo(isFraud,1)"),
        ("transfer_cashout_pairs", "EqualTo(type,CASH_OUT)"),
        ("split_transfers", "LessThanOrEqual(amount,200000.0)"),
        ("hourly_volume_forecast", "LessThanOrEqual(step,672)"),
    ],
)
def test_predicate_is_pushed_down_to_parquet_scan(
    shuffling, small_dir, name, condition
):
    assert condition in physical_plan(QUERIES[name](shuffling, small_dir))
