"""Skew-resistant operators match their naive equivalents and keep partitions balanced."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    nullif,
    spark_partition_id,
    zeroifnull,
)

from tallyhouse.operators.graphs import Graph
from tallyhouse.operators.joins import balanced_join, skew_join_distinct
from tallyhouse.operators.numbering import (
    top_n_per_group,
    greatest_per_group,
    add_row_numbers,
)
from tallyhouse.operators.running import with_running_aggregates, with_rolling_sums
from tallyhouse.plans.staging import sort_by_time
from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.scratch import LoopState
from tests.awkward import EDGE_CASE_NAMES
from tests.support import NAN, assert_same_rows, timestamp_at, physical_plan

N_ROWS = 60_000


@pytest.fixture(scope="module")
def wide(spark):
    """Return a session fixed at 16 shuffle partitions so that skew can be measured."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="module")
def skewed(wide):
    """Return a DataFrame where half of the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 5 > 0 THEN id % 1001 END AS key"
    return wide.range(N_ROWS, numPartitions=16).selectExpr(key_expr, "id")


def largest_partition_fraction(df):
    counts_df = df.groupBy(spark_partition_id()).agg(
        F.count("*"), *map(F.max, df.columns)
    )
    return max(row[1] for row in counts_df.collect()) / N_ROWS


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_balanced_join_matches_standard_join(wide, skewed, how):
    right_df = wide.range(900).selectExpr("nullif(id % 600, 599) AS key", "id AS match")
    assert_same_rows(
        balanced_join(skewed, right_df, ["key"], how), skewed.join(right_df, "key", how)
    )


def test_balanced_join_distributes_hot_key(wide, skewed):
    right_df = wide.range(1001).selectExpr("id AS key", "-id AS match")
    assert largest_partition_fraction(skewed.join(right_df, "key", "left")) >= 0.5
    assert (
        largest_partition_fraction(balanced_join(skewed, right_df, ["key"], "left"))
        < 0.25
    )


def test_balanced_join_distributes_hot_key_from_single_partition(wide, skewed):
    right_df = wide.range(1001).selectExpr("id AS key", "-id AS match")
    repartitioned_df = skewed.repartition(16, col("key") + 1)
    assert (
        largest_partition_fraction(
            balanced_join(repartitioned_df, right_df, ["key"], "left")
        )
        < 0.25
    )


def test_graph_step_shuffles_only_messages_from_active_nodes(wide, skewed):
    edges_df = skewed.dropna().toDF("src", "dst")
    nodes_df = wide.range(1001).selectExpr("id AS node", "id % 100 = 0 AS active")
    state_df = LoopState(bucket_key="node").advance(nodes_df.repartition(16, "node"))
    messages_df = Graph(edges_df).inboxes(state_df, col("src"), F.min)
    plan = physical_plan(messages_df)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["dst"]
    assert plan.count("EqualTo(active,true)") == 2
    assert plan.count("BroadcastExchange") == 1 and "Sort" not in plan
    assert_same_rows(messages_df, edges_df.filter("src % 100 = 0").select("dst", "src"))


def test_skew_join_distinct_handles_skew_on_either_side(wide, skewed):
    uniform_df = wide.range(2002).selectExpr(
        "id % 1001 AS key", "-(id % 1001) AS match"
    )
    for left_df, right_df in ((skewed, uniform_df), (uniform_df, skewed)):
        joined_df = skew_join_distinct(left_df, right_df, ["key"])
        assert_same_rows(joined_df, left_df.join(right_df, "key").distinct())
        assert largest_partition_fraction(joined_df) < 0.25


def test_balanced_join_respects_broadcast_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    left_df, small_df, large_df = (session.range(count) for count in (5000, 10, 4000))
    assert "Broadcast" in physical_plan(balanced_join(left_df, small_df, ["id"]))
    assert "Broadcast" not in physical_plan(balanced_join(left_df, large_df, ["id"]))
    assert_same_rows(
        balanced_join(small_df, large_df.filter("id > 0"), ["id"], "anti"), [(0,)]
    )


def test_row_numbers_follow_byte_order_across_range_partitions(wide):
    names = [
        None,
        *sorted([*EDGE_CASE_NAMES, *[f"C{n}" for n in range(3000)]], key=str.encode),
    ]
    df = create_small_dataframe(
        wide, [(name,) for name in reversed(names)], "name string"
    )
    numbered_df = add_row_numbers(df, ["name"], "id", first=5)
    assert len(numbered_df.inputFiles()) > 8
    assert_same_rows(numbered_df, enumerate(names, start=5))


def test_sort_by_time_splits_hot_timestamp_across_partitions(skewed):
    sorted_df = sort_by_time(skewed.select(col("key").alias("date_transaction")))
    assert largest_partition_fraction(sorted_df) < 0.25


def test_top_n_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_n_per_group(skewed, ["key"], [desc("id")], 2)
    assert "WindowGroupLimit" in physical_plan(top_df).split("Exchange")[-1]
    assert_same_rows(top_df.filter("key = 0"), [(0, N_ROWS - 2, 1), (0, N_ROWS - 4, 2)])


def test_greatest_per_group_ranks_null_lowest_and_nan_highest(spark):
    rows = [(1, None, 9.0), (1, 2, 1.0), (1, 2, NAN), (1, 2, None), (2, None, None)]
    versions_df = create_small_dataframe(spark, rows, "key int, time int, value double")
    greatest_df = greatest_per_group(
        versions_df, ["key"], ["time"], F.count("*").alias("n")
    )
    assert_same_rows(greatest_df, [(1, 2, NAN, 4), (2, None, None, 1)])


@pytest.mark.parametrize("slices", [None, "id div 700"], ids=["sampled", "given"])
def test_running_aggregates_match_window_functions_and_distribute_hot_key(
    skewed, slices
):
    df = skewed.dropna()
    value_col = nullif(F.hash("id") % 9, lit(3))
    window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*", zeroifnull(F.sum(value_col).over(window)), F.max("id").over(window)
    )
    actual_df = with_running_aggregates(
        df,
        ["key"],
        ["id"],
        {"sum": value_col},
        {"previous": "id"},
        slices and expr(slices),
    )
    assert_same_rows(actual_df, expected_df)
    assert largest_partition_fraction(actual_df) < 0.25


def test_rolling_sums_match_brute_force(spark):
    rng = random.Random(3)
    long_window = timedelta(hours=5)
    short_window = timedelta(hours=1)
    rows = [
        (
            key,
            timestamp_at(minutes=15 * quarter_hour),
            rng.randint(1, 4),
            rng.choice([None, 0.25, 1e18]),
        )
        for key in "ab"
        for quarter_hour in rng.sample(range(-200, 200), 120)
    ]

    def compute_rolling_sum(key, ts, duration, column_index):
        window_rows = [
            row for row in rows if row[0] == key and ts - duration <= row[1] < ts
        ]
        return sum(row[column_index] or 0 for row in window_rows)

    df = create_small_dataframe(
        spark, rows, "key string, time timestamp_ntz, n bigint, amount double"
    )
    actual_df = with_rolling_sums(
        df, ["key"], "time", long_window, {"paid": "amount"}, {"m": ("n", short_window)}
    )
    assert_same_rows(
        actual_df.select("key", "time", "paid", "m"),
        [
            (
                key,
                ts,
                float(compute_rolling_sum(key, ts, long_window, 3)),
                compute_rolling_sum(key, ts, short_window, 2),
            )
            for key, ts, *_ in rows
        ],
    )
