"""Incremental loads minimize scans of their input and of the stored tables."""

from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, isnotnull

from tallyhouse.incremental import loads, star
from tallyhouse.incremental.loads import Load, IncrementalTable, apply_pending_loads
from tallyhouse.incremental.star import (
    CurrentFact,
    IncrementalPartitionedMart,
    IncrementalDimension,
)
from tallyhouse.plans.partitioned import BY_DAY
from tallyhouse.plans.star import SENDER
from tallyhouse.quality.column_tests import ColumnTest, run_tests
from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.layouts import by_id_range, with_source_file
from tallyhouse.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_change_record,
    frame,
    create_warehouse,
    make_transaction,
)

N_ROWS = 40_000
ID_RANGE_PARTITIONING = by_id_range("id", N_ROWS // 2, 8)


@pytest.fixture(scope="module")
def session(spark):
    """Return a session where a few thousand rows exceed the broadcast and partition size limits."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    session.conf.set("spark.sql.files.minPartitionNum", "64")
    # AQE would otherwise prune scans with empty results from the plan, losing their row metrics.
    pruning_rule = "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    session.conf.set("spark.sql.adaptive.optimizer.excludedRules", pruning_rule)
    return session


@pytest.fixture
def table(session, tmp_path):
    return IncrementalTable(create_warehouse(session, tmp_path), "numbers")


@pytest.fixture
def rows_read(session):
    """Return a function that runs an action and counts the rows read by its file scans."""
    dataframe_cls = type(session.range(0))
    scan_counts = []
    original_collect = dataframe_cls.collect
    original_write = DataFrameWriter.parquet

    def count_scanned_rows(plan):
        node_type = plan.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scanned_rows(plan.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scanned_rows(plan.plan())
        if node_type == "FileSourceScanExec":
            return plan.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    def instrumented_collect(df):
        rows = original_collect(df)
        scan_counts.append(count_scanned_rows(df._jdf.queryExecution().executedPlan()))
        return rows

    def instrumented_write(writer, *args, **kwargs):
        instrumented_collect(writer._df)
        original_write(writer, *args, **kwargs)

    def measure_rows_read(action):
        scan_counts.clear()
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(dataframe_cls, "collect", instrumented_collect)
            patch.setattr(
                dataframe_cls,
                "count",
                lambda df: len(instrumented_collect(df.select())),
            )
            patch.setattr(DataFrameWriter, "parquet", instrumented_write)
            action()
        return sum(scan_counts)

    return measure_rows_read


def numbers(session, *ids, version=0):
    return create_small_dataframe(
        session, [(n, version) for n in ids], "id long, revision int"
    )


def make_load(day):
    return Load((date(2023, 8, day),), None)


def test_merge_scans_target_table_once(session, table, rows_read):
    table.start(
        numbers(session, *range(N_ROWS), 1, 2, None, None), ID_RANGE_PARTITIONING
    )
    ids = (1, N_ROWS - 1, N_ROWS)
    upserts_df = materialize(numbers(session, *ids, version=1))
    keys_df = numbers(session, *ids, None).select("id")
    n_scanned = rows_read(
        lambda: table.merge(make_load(1), keys_df, with_source_file(upserts_df))
    )
    assert N_ROWS <= n_scanned < 1.1 * N_ROWS
    unchanged_df = numbers(session, 0, 2, *range(2, N_ROWS - 1), None, None)
    assert_same_rows(table.read(), unchanged_df.union(upserts_df))


def test_repeated_merges_do_not_accumulate_small_files(session, table):
    table.start(
        numbers(session, *range(N_ROWS // 2)).coalesce(1), ID_RANGE_PARTITIONING
    )
    n_files = len(table.read().inputFiles())
    for day in range(1, 5):
        upserts_df = materialize(numbers(session, day, day + 10, day + 20, version=day))
        table.merge(
            make_load(day), upserts_df.select("id"), with_source_file(upserts_df)
        )
    assert len(table.read().inputFiles()) <= n_files + 1
    assert table.read().count() == N_ROWS // 2


def test_not_null_and_accepted_values_checks_share_one_scan(session, rows_read):
    rows = [("a", 0), ("x", 0), ("x", 7), ("x", 7), ("", None), (None, 8), (None, None)]
    df = materialize(
        create_small_dataframe(session, rows, "kind string, count int").coalesce(1)
    )
    column_tests = [
        ColumnTest("kind", "accepted_values", ("a",)),
        ColumnTest("count", "accepted_values", (0, 8)),
        ColumnTest("kind", "not_null"),
        ColumnTest("count", "not_null"),
    ]
    failures_df = run_tests(df, column_tests).select("failures")
    assert rows_read(lambda: materialize(failures_df)) == len(rows)
    assert failures_df.collect() == [(2,), (1,), (2,), (2,)]
    empty_input_results_df = run_tests(df.filter(col("count") < 0), column_tests)
    assert_same_rows(
        empty_input_results_df.select("failures", "status"), [(0, "PASS")] * 4
    )


def test_fact_and_mart_share_one_lookup_of_removed_ids(
    shuffling, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        star, "balanced_join", join_spy := Mock(wraps=star.balanced_join)
    )
    monkeypatch.setattr(loads, "balanced_join", join_spy)
    ids = (1, 1, 2, 3, 3, None)
    raw_rows = [
        make_transaction(transactionID=n, timestamp=timestamp_at(days=day))
        for day, n in enumerate(ids)
    ]
    changes = [
        make_change_record(n or 0, 1, transactionID=n, amount=1.0) for n in (1, 4, None)
    ]
    changes += [make_change_record(2, 1, transactionID=2, nameOrig=None)]
    warehouse = create_warehouse(shuffling, tmp_path)
    mart = IncrementalPartitionedMart(warehouse, BY_DAY)
    sources = frame(shuffling, raw_rows), frame(shuffling, changes, "transaction_loads")
    fact_df = apply_pending_loads(CurrentFact(warehouse, [mart]), *sources)
    assert join_spy.call_count == 1
    expected = [(1, 1.0), (3, 10.0), (3, 10.0), (4, 1.0), (None, 10.0)]
    assert_same_rows(fact_df.select("id_transaction", "amount"), expected)
    assert_same_rows(mart.read(), fact_df)


def test_surrogate_keys_continue_from_last_added_rows(session, tmp_path, rows_read):
    n_existing = 1000
    raw_df = frame(
        session, [make_transaction(nameOrig=f"C{n}") for n in range(n_existing)]
    )
    names = [(1, "B"), (1, None), (1, "B"), (2, None), (2, "C7"), (3, "A")]
    rows = [
        make_change_record(n, day, nameOrig=name) for n, (day, name) in enumerate(names)
    ]
    changes_df = frame(session, rows, "transaction_loads")
    last_day = date(2023, 8, 3)
    sender_dim = IncrementalDimension(create_warehouse(session, tmp_path), SENDER)
    apply_pending_loads(
        sender_dim, raw_df, changes_df.filter(col("load_date") < last_day)
    )
    assert (
        rows_read(lambda: sender_dim.apply(Load.of(changes_df, last_day)))
        < 1.1 * n_existing
    )
    added_df = (
        sender_dim.read().filter(isnotnull("added_on")).select(SENDER.key, SENDER.text)
    )
    assert_same_rows(added_df, enumerate([None, "B", "A"], start=n_existing + 1))


@pytest.mark.parametrize(
    ("ids", "n_readings"),
    [
        pytest.param("id", 2, id="in order"),
        pytest.param(
            "CASE id WHEN 7 THEN 30000 WHEN 8 THEN NULL ELSE id END", 2, id="few strays"
        ),
        pytest.param("id % 2 * 20000 + id div 2", 2, id="in no order"),
        pytest.param(
            "IF(id % 500 = 0, id div 500 % 4 * 20000, id)", 3, id="strays in every file"
        ),
    ],
)
def test_initial_load_limits_scans_and_output_files(
    session, table, rows_read, ids, n_readings
):
    source_df = materialize(
        session.range(N_ROWS, numPartitions=20).selectExpr(f"{ids} AS id")
    )
    assert (
        rows_read(
            lambda: table.start(with_source_file(source_df), ID_RANGE_PARTITIONING)
        )
        == n_readings * N_ROWS
    )
    assert_same_rows(table.read(), source_df)
    assert len(table.read().inputFiles()) < 30
