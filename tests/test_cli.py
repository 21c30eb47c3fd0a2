"""End-to-end CLI tests, from export files to warehouse tables."""

import pytest

from tallyhouse import catalog
from tallyhouse.cli import main
from tests.support import (
    assert_matches_definition,
    make_change_record,
    make_csv_line,
    write_export,
    write_table,
)


@pytest.fixture
def run(spark, warehouse):
    def run_command(*args):
        warehouse_args = [
            "--warehouse",
            warehouse.root.path,
            "--namespace",
            warehouse.namespace,
        ]
        main([*map(str, args), *warehouse_args], spark)

    return run_command


def test_daily_jobs_run_end_to_end(spark, warehouse, run, tmp_path):
    export_dir = tmp_path / "exports"
    changes_path = tmp_path / "changes.parquet"
    write_export(
        export_dir / "a.csv",
        make_csv_line(isFraud=1),
        make_csv_line(transactionID=2, nameDest="C3"),
    )
    write_table(
        changes_path, "transaction_loads", [make_change_record(1, 1, transactionID=3)]
    )
    run("refresh", "--exports", export_dir, "--layer", "source")
    run("load", "--changes", changes_path, "--table", "transactions")
    run("train")
    run("relay", "--exports", export_dir)
    run("consume", "alerts")
    run("consume", "scores")
    run("compact")
    run("recover")
    expected_counts = {
        "transactions_current": 3,
        "stream_fraud_alerts": 1,
        "stream_fraud_scores": 2,
        "stream_transactions_by_day": 2,
        "recovered_transactions": 0,
    }
    for name, n_rows in expected_counts.items():
        assert len(spark.table(warehouse.qualified(name)).collect()) == n_rows


def test_sql_resolves_tables_not_registered_in_catalog(spark, warehouse, run, tmp_path):
    write_export(
        tmp_path / "a.csv", make_csv_line(isFraud=1), make_csv_line(transactionID=2)
    )
    run("refresh", "--exports", tmp_path / "a.csv", "--layer", "source")
    warehouse.append_table("ids", spark.range(2).schema).append(spark.range(2), "first")
    other_namespace_args = [
        "--warehouse",
        warehouse.root.path,
        "--namespace",
        "attached",
    ]
    join_clause = (
        "attached.staging_transactions JOIN attached.ids ON id_transaction = id"
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "sql",
            f"SELECT id, is_fraud FROM {join_clause}",
            "--output",
            output_path,
            *other_namespace_args,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).collect() == [(1, "Fraud")]


def test_superseded_lists_the_replaced_version(spark, warehouse, run, capsys):
    for n_rows in (1, 2):
        warehouse.store("t", spark.range(n_rows))
    run("superseded")
    data_path, commit_path = capsys.readouterr().out.splitlines()
    assert spark.read.parquet(data_path).count() == 1
    assert commit_path.endswith("/t/_commit-0000000001.json")


def test_query_writes_its_result(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["query", "dim_sender", "--data", small_dir, "--output", output_path], spark)
    assert_matches_definition(spark.read.parquet(output_path), "dim_sender", small_dir)


def test_list_describes_each_query_in_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(
        catalog.discover_queries()
    )
