"""Tests that loads minimise shuffles of full transaction rows when no table can be broadcast."""

from unittest.mock import Mock

import pytest

from tallyhouse.incremental import loads, star
from tallyhouse.incremental.loads import apply_pending_loads
from tallyhouse.incremental.nightly import nightly_refresh
from tallyhouse.incremental.star import CurrentFact, IncrementalPartitionedMart
from tallyhouse.incremental.transactions import transactions_upsert
from tallyhouse.plans.partitioned import BY_DAY, partitioned_dates
from tallyhouse.storage import layouts
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    timestamp_at,
    make_change_record,
    frame,
    make_transaction,
    write_data_dir,
)

N_ROWS = 2000


@pytest.fixture(scope="module")
def strained(spark):
    """Return a session with a tiny broadcast threshold and partition size to mimic large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_fields(n):
        accounts = {"nameOrig": f"C{n % 1500}", "nameDest": f"M{n if n % 2 else 0}"}
        return {
            "transactionID": n,
            "timestamp": timestamp_at(days=n // 500),
            **accounts,
        }

    raw_rows = [make_transaction(**make_fields(n)) for n in range(N_ROWS)]
    raw_rows += [
        raw_rows[7],
        raw_rows[8] | {"transactionID": None},
        raw_rows[9] | {"timestamp": timestamp_at(days=3)},
    ]
    changes = [
        make_change_record(n, 1, **make_fields(n), amount=1.0)
        for n in range(0, N_ROWS + 200, 100)
    ]
    changes += [
        make_change_record(1, 1, transactionID=1501),
        make_change_record(2, 1, transactionID=2, type=None),
    ]
    directory = tmp_path_factory.mktemp("loaded")
    return write_data_dir(
        directory, raw_transactions=raw_rows, transaction_loads=changes
    )


@pytest.fixture
def shuffles(monkeypatch):
    """Record the row count of each shuffle of full transaction rows during table writes."""
    original_arrange = layouts.Layout.arrange
    row_counts = []

    def record_shuffles(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            record_shuffles(plan.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            record_shuffles(plan.plan())
        elif (
            node_type == "ShuffleExchangeExec"
            and "amount" in plan.schema().fieldNames()
        ):
            row_counts.append(plan.metrics().apply("shuffleRecordsWritten").value())
        for i in range(plan.children().size()):
            record_shuffles(plan.children().apply(i))

    def arrange_spy(layout, df):
        arranged_df = original_arrange(layout, df)
        if "amount" in df.columns:
            arranged_df.collect()
            record_shuffles(arranged_df._jdf.queryExecution().executedPlan())
        return arranged_df

    monkeypatch.setattr(layouts.Layout, "arrange", arrange_spy)
    return row_counts


def test_nightly_models_share_fact_build_and_shuffle(
    strained, data_dir, shuffles, monkeypatch
):
    monkeypatch.setattr(
        star, "build_fact", build_fact_spy := Mock(wraps=star.build_fact)
    )
    monkeypatch.setattr(
        loads, "greatest_per_group", dedup_spy := Mock(wraps=loads.greatest_per_group)
    )
    assert_matches_definition(
        nightly_refresh(strained, data_dir), "nightly_refresh", data_dir
    )
    # Each row is shuffled once, plus at most one record each for its sender and recipient.
    assert N_ROWS < sum(shuffles) < 3 * N_ROWS
    assert (build_fact_spy.call_count, dedup_spy.call_count) == (2, 1)


@pytest.mark.parametrize("query", [star.fact_upsert, partitioned_dates])
def test_fact_is_shuffled_once_with_large_dimensions(
    strained, data_dir, shuffles, query
):
    assert_matches_definition(query(strained, data_dir), query.__name__, data_dir)
    assert len([n_rows for n_rows in shuffles if n_rows > N_ROWS / 10]) == 1


def test_upsert_handles_removed_ids_exceeding_broadcast_limit(
    shuffling, data_dir, monkeypatch
):
    monkeypatch.setattr(loads, "_MOST_BROADCAST_KEY_BYTES", 0)
    merged_df = transactions_upsert(shuffling, data_dir)
    assert_matches_definition(merged_df, "transactions_upsert", data_dir)


def test_layout_compacts_rows_from_many_small_files(strained, tmp_path):
    df = strained.range(400, numPartitions=20)
    df.write.parquet(path := str(tmp_path / "scattered"))
    layout = layouts.Layout("parity", "id % 2")
    strained.conf.set("spark.sql.files.minPartitionNum", "20")
    arranged_df = layout.arrange(layouts.with_source_file(strained.read.parquet(path)))
    partition_assignments = arranged_df.selectExpr(
        "id", "parity", "spark_partition_id()"
    ).collect()
    strained.conf.unset("spark.sql.files.minPartitionNum")
    assert_same_rows([row[:1] for row in partition_assignments], df)
    assert len({row[1:] for row in partition_assignments}) < 20


def test_lagging_mart_catches_up_with_fact_table(spark, warehouse):
    raw_df = frame(spark, [make_transaction(transactionID=n) for n in (1, 2)])
    changes = [
        make_change_record(1, 1, timestamp=timestamp_at(days=1)),
        make_change_record(2, 1, transactionID=2, type=None),
    ]
    changes_df = frame(spark, changes, "transaction_loads")
    apply_pending_loads(CurrentFact(warehouse), raw_df, changes_df)
    mart = IncrementalPartitionedMart(warehouse, BY_DAY)
    fact_df = apply_pending_loads(CurrentFact(warehouse, [mart]), raw_df, changes_df)
    assert_same_rows(mart.read(), fact_df)
    assert fact_df.count() == 1
