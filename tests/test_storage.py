"""Test that stored tables stay consistent after failed, interrupted and retried writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tallyhouse.schema import RAW_SCHEMA
from tallyhouse.storage.layouts import by_day, fit_id_range_layout
from tallyhouse.storage.scratch import (
    LoopState,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from tallyhouse.storage.warehouse import Warehouse
from tests.support import assert_same_rows, timestamp_at, frame, make_transaction


def create_df_for_days(spark, *days):
    rows = [
        make_transaction(step=day, timestamp=day and timestamp_at(days=day - 1))
        for day in days
    ]
    return frame(spark, rows)


def local_files(df):
    return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]


def test_overwrite_drops_stale_partitions_and_preserves_reader_snapshot(
    spark, warehouse
):
    warehouse.store("t", create_df_for_days(spark, 1, 2), by_day("timestamp"))
    snapshot_df = warehouse.read("t")
    stored_df = warehouse.store(
        "t", create_df_for_days(spark, 2, None), by_day("timestamp")
    )
    for current_df in (stored_df, warehouse.read("t")):
        assert_same_rows(
            current_df.select("step", "p_day"), [(2, date(2023, 7, 2)), (None, None)]
        )
    assert_same_rows(snapshot_df.select("step"), [(1,), (2,)])


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.store("t", spark.range(2))
    failing_df = spark.range(9).filter("assert_true(id < 8, 'broken row') IS NULL")
    with pytest.raises(Exception, match="broken row"):
        warehouse.store("t", failing_df)
    assert_same_rows(warehouse.read("t"), [(0,), (1,)])
    assert_same_rows(spark.table(warehouse.qualified("t")), [(0,), (1,)])


def test_replace_partitions_does_not_rewrite_other_partitions(spark, warehouse):
    table = warehouse.table("t")
    table.replace(create_df_for_days(spark, 1, 2, 3), by_day("timestamp"))
    original_files = table.read(["2023-07-01"]).inputFiles()
    table.replace_partitions(
        create_df_for_days(spark, 2, 2), ["2023-07-02", "2023-07-03"]
    )
    assert_same_rows(table.read().select("step"), [(1,), (2,), (2,)])
    assert table.read(["2023-07-01"]).inputFiles() == original_files
    superseded = [Path(folder).name for folder in table.superseded_folders()]
    assert superseded == ["p_day=2023-07-02", "p_day=2023-07-03"]


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, warehouse):
    table = warehouse.table("t")
    table.replace(create_df_for_days(spark, 1, 1, 2), by_day("timestamp"))
    with pytest.raises(ValueError, match="2023-07-01"):
        table.replace_partitions(create_df_for_days(spark, 1), ["2023-07-02"])
    assert table.read().count() == 3


def test_id_range_partitions_are_balanced_despite_large_id_gaps(spark):
    ids = spark.range(-3000, 0).union(spark.range(10**15, 10**15 + 5000))
    layout = fit_id_range_layout(ids, "id", 8)
    sizes = [
        row["count"]
        for row in layout.arrange(ids).groupBy(layout.column).count().collect()
    ]
    assert len(sizes) >= 5 and max(sizes) <= 2100


def test_interrupted_append_is_applied_exactly_once(spark, warehouse, despite_stops):
    table = warehouse.append_table("t", RAW_SCHEMA)
    table.append(create_df_for_days(spark, 1), "first")
    despite_stops(
        warehouse, lambda: table.append(create_df_for_days(spark, 2), "second")
    )
    assert_same_rows(table.read().select("step"), [(1,), (2,)])


def test_retry_completes_partially_moved_append(spark, warehouse, tmp_path):
    df = spark.range(6, numPartitions=3)
    table = warehouse.append_table("t", df.schema)
    table.append(df, "first")
    # Simulate an interrupted directory rename on storage that moves files one at a time.
    table_dir = tmp_path / "warehouse" / "t"
    staging_dir = (
        table_dir / next((table_dir / "_appends" / "first").glob("_draft-*")).name
    )
    staging_dir.mkdir()
    part_file = next((table_dir / "first").glob("part-*"))
    part_file.rename(staging_dir / part_file.name)
    table.append(spark.range(0), "first")
    assert_same_rows(table.read(), df)


def test_commits_alter_the_catalog_table_without_dropping_it(spark, warehouse):
    for name, layout in {"whole": None, "by_day": by_day("timestamp")}.items():
        warehouse.store(name, create_df_for_days(spark, 1, 2, None), layout)
        spark.sql(
            f"ALTER TABLE {warehouse.qualified(name)} SET TBLPROPERTIES (steward = 'ops')"
        )
        stored_df = warehouse.store(
            name, create_df_for_days(spark, 2, 2, 3, None, None), layout
        )
        assert_same_rows(stored_df.select("step"), [(2,), (2,), (3,), (None,), (None,)])
        properties = spark.sql(f"SHOW TBLPROPERTIES {warehouse.qualified(name)}")
        assert "steward" in dict(properties.collect())


def test_appends_are_visible_in_catalog_table(spark, warehouse):
    table = warehouse.append_table("t", RAW_SCHEMA)
    for n_appends in (1, 2):
        table.append(create_df_for_days(spark, 1), f"append-{n_appends}")
        assert spark.table(warehouse.qualified("t")).count() == n_appends


def test_managed_table_of_the_same_name_is_not_dropped(spark, warehouse):
    spark.sql(f"CREATE DATABASE {warehouse.namespace}")
    spark.range(3).write.saveAsTable(warehouse.qualified("t"))
    with pytest.raises(ValueError, match="not an external table"):
        warehouse.store("t", spark.range(1))
    assert spark.table(warehouse.qualified("t")).count() == 3


def test_warehouse_path_supports_spaces_and_quotes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "the team's tables"), "spaced")
    assert (
        warehouse.store(
            "t", create_df_for_days(spark, 1, 2), by_day("timestamp")
        ).count()
        == 2
    )


def test_namespace_must_be_an_identifier(spark, tmp_path):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse(spark, str(tmp_path), "two words")


def test_scope_removes_only_its_own_scratch_files(spark):
    outer_files = local_files(materialize(spark.range(1)))
    with scratch_scope():
        inner_files = local_files(materialize(spark.range(1)))
    assert all(
        path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        for path in inner_files
    )
    assert all(path.exists() for path in outer_files)
    assert not any(path.exists() for path in inner_files)


def test_temporary_warehouse_is_removed_on_scope_exit(spark):
    with scratch_scope():
        warehouse = Warehouse.temporary(spark)
        warehouse.store("t", spark.range(1))
    assert not warehouse.root.exists() and not spark.catalog.databaseExists(
        warehouse.namespace
    )


def test_loop_keeps_only_its_latest_state(spark):
    state = LoopState()
    first_df = state.advance(spark.range(2))
    first_files = local_files(first_df)
    assert_same_rows(
        state.advance(first_df.withColumn("id", col("id") + 1)), [(1,), (2,)]
    )
    assert not any(path.exists() for path in first_files)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
