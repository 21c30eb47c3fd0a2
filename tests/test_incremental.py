"""Tests that nightly loads are applied exactly once despite interruptions and reruns."""

from datetime import date
from functools import partial

import pytest

from tallyhouse.incremental.labels import LabelHistory, get_labels_as_of
from tallyhouse.incremental.loads import apply_pending_loads, split_loads
from tallyhouse.incremental.nightly import METRICS_TABLE, NightlyWarehouse
from tallyhouse.incremental.star import (
    CurrentFact,
    CurrentNestedMart,
    IncrementalDimension,
)
from tallyhouse.incremental.transactions import (
    CURRENT_TABLE,
    DAILY_TABLE,
    MISSING_ID_CHANGES_TABLE,
    CurrentTransactions,
    backfill_days,
    deduplicate,
)
from tallyhouse.plans.nested import BY_RECIPIENT
from tallyhouse.plans.star import SENDER
from tallyhouse.sources import datasets
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    timestamp_at,
    make_change_record,
    frame,
    create_warehouse,
    precompute_concurrently,
    make_transaction,
)

INCREMENTAL_MODELS = {
    "fact_upsert": CurrentFact,
    "nested_recipient_upsert": partial(CurrentNestedMart, mart=BY_RECIPIENT),
    "transactions_upsert": CurrentTransactions,
    "dim_sender_append": partial(IncrementalDimension, dimension=SENDER),
    "fraud_label_history": LabelHistory,
}


def create_loads_df(spark, *changes):
    return frame(spark, changes, "transaction_loads")


@pytest.fixture(scope="module")
def sources(spark, awkward_dir):
    raw_df = datasets.raw_transactions(spark, awkward_dir)
    return raw_df, datasets.transaction_loads(spark, awkward_dir)


@pytest.fixture(scope="module")
def interrupted(request, spark, sources, tmp_path_factory, despite_stops):
    def run_with_interruptions(name):
        warehouse = create_warehouse(spark, tmp_path_factory.mktemp(name))
        despite_stops(
            warehouse,
            lambda: apply_pending_loads(INCREMENTAL_MODELS[name](warehouse), *sources),
        )
        model = INCREMENTAL_MODELS[name](warehouse)
        model.apply(split_loads(sources[1])[0])
        return model.read()

    yield from precompute_concurrently(request, run_with_interruptions)


@pytest.mark.parametrize("name", INCREMENTAL_MODELS)
def test_interrupted_and_replayed_loads_are_idempotent(
    request, interrupted, awkward_dir, name
):
    assert_matches_definition(
        interrupted[request.node.name].result(), name, awkward_dir
    )


def test_backfilled_partitions_match_upsert_result(
    sources, warehouse, awkward_dir, despite_stops
):
    despite_stops(warehouse, lambda: backfill_days(*sources, warehouse))
    backfilled_df = warehouse.read(DAILY_TABLE).drop("p_day")
    assert_matches_definition(backfilled_df, "transactions_upsert", awkward_dir)


def test_backfill_clears_emptied_partition_and_skips_unchanged_partitions(
    spark, warehouse
):
    raw_df = frame(
        spark,
        [
            make_transaction(transactionID=n, timestamp=timestamp_at(days=n))
            for n in (0, 1)
        ],
    )
    backfill_days(raw_df, create_loads_df(spark), warehouse)
    unchanged_files = warehouse.table(DAILY_TABLE).read(["2023-07-01"]).inputFiles()
    changes_df = create_loads_df(
        spark, make_change_record(1, 1, transactionID=1, timestamp=timestamp_at(days=2))
    )
    assert_same_rows(
        backfill_days(raw_df, changes_df, warehouse),
        [
            (date(2023, 7, 1), 1, 1, 10.0, False),
            (date(2023, 7, 2), 1, 0, 0.0, True),
            (date(2023, 7, 3), 0, 1, 10.0, True),
        ],
    )
    assert set(unchanged_files) < set(warehouse.read(DAILY_TABLE).inputFiles())


def test_load_rewrites_only_affected_id_range(spark, warehouse):
    raw_df = frame(spark, [make_transaction(transactionID=n) for n in range(400)])
    model = CurrentTransactions(warehouse)
    files_before = set(
        apply_pending_loads(model, raw_df, create_loads_df(spark)).inputFiles()
    )
    changes_df = create_loads_df(
        spark,
        make_change_record(1, 1, transactionID=390),
        make_change_record(2, 1, transactionID=None),
    )
    files_after = set(apply_pending_loads(model, raw_df, changes_df).inputFiles())
    assert len(files_before) >= 4 and len(files_before - files_after) == 1
    assert (
        spark.table(warehouse.qualified(MISSING_ID_CHANGES_TABLE)).first().change_id
        == 2
    )
    current_df = spark.table(warehouse.qualified(CURRENT_TABLE))
    assert current_df.filter("load_date IS NOT NULL").count() == 1


def test_small_load_rewrites_only_one_nested_mart_file(spark, warehouse):
    fraud_rows = [
        make_transaction(transactionID=n, nameDest=f"C{n}", isFraud=1)
        for n in range(200)
    ]
    raw_df = frame(spark, fraud_rows)
    model = CurrentNestedMart(warehouse, BY_RECIPIENT)
    files_before = set(
        apply_pending_loads(model, raw_df, create_loads_df(spark)).inputFiles()
    )
    changes_df = create_loads_df(spark, make_change_record(1, 1, transactionID=7))
    files_after = set(apply_pending_loads(model, raw_df, changes_df).inputFiles())
    assert len(files_before) >= 16 and len(files_before - files_after) == 1


def test_interrupted_nightly_run_publishes_nothing_until_resumed(
    spark, warehouse, stop_at
):
    def assert_row_counts(n_rows):
        for name in (
            "transactions",
            "dim_sender",
            "fact",
            "nested_sender",
            "clustered_fraud",
        ):
            assert spark.table(warehouse.qualified(f"{name}_current")).count() == n_rows

    raw_df = frame(spark, [make_transaction(isFraud=1)])
    nightly = NightlyWarehouse(warehouse)
    changes_df = create_loads_df(
        spark, make_change_record(1, 1, transactionID=2, nameOrig="C0", isFraud=1)
    )
    nightly.start(raw_df)
    with stop_at(warehouse, METRICS_TABLE):
        apply_pending_loads(nightly, raw_df, changes_df)
    warehouse.register_all()
    assert_row_counts(1)
    for _ in range(2):
        assert apply_pending_loads(nightly, raw_df, changes_df).count() == 24
    assert_row_counts(2)


def test_out_of_order_load_is_rejected(spark, warehouse):
    raw_df = frame(spark, [])
    model = CurrentTransactions(warehouse)
    apply_pending_loads(model, raw_df, create_loads_df(spark, make_change_record(1, 2)))
    with pytest.raises(ValueError, match="newer load of 2023-08-02"):
        apply_pending_loads(
            model, raw_df, create_loads_df(spark, make_change_record(2, 1))
        )


def test_label_history_supports_point_in_time_lookup(spark, warehouse):
    changes_df = create_loads_df(
        spark,
        make_change_record(1, 2, isFraud=1),
        make_change_record(2, 3, isFraud=1),
        make_change_record(3, 4),
    )
    history_df = apply_pending_loads(
        LabelHistory(warehouse), frame(spark, [make_transaction()]), changes_df
    )
    assert history_df.count() == 3
    for day, label in {1: 0, 2: 1, 3: 1, 4: 0}.items():
        assert_same_rows(get_labels_as_of(history_df, date(2023, 8, day)), [(1, label)])


def test_deduplication_is_idempotent(sources, warehouse):
    deduplicated_df = deduplicate(sources[0], warehouse).drop("n_rows")
    assert_same_rows(
        deduplicate(deduplicated_df, warehouse), deduplicated_df.selectExpr("*", "1")
    )
