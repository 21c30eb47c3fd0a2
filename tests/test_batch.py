"""Batch job tests on real CSV files: ingestion, data quality checks, layers and reruns."""

import gzip
import re

import pytest

from tallyhouse.incremental.files import LEDGER_TABLE, ROWS_TABLE, ingest_files
from tallyhouse.plans.landing import (
    RAW_TABLE,
    REFUSED_FILES_TABLE,
    REJECTS_TABLE,
    land_exports,
    read_exports,
)
from tallyhouse.plans.refresh import CATALOGUE_TABLE, refresh
from tallyhouse.plans.staging import STAGING_VIEW, to_staging, staging_transactions
from tallyhouse.plans.star import SENDER, read_dimensions, write_star_schema
from tallyhouse.quality.column_tests import (
    CLEAN_TABLE,
    RESULTS_TABLE,
    ColumnTest,
    FailedTestError,
    check_staging,
    quarantine_staging,
)
from tallyhouse.quality.integrity import check_star_schema
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.lines import InvalidLineError
from tallyhouse.storage.files import Location
from tests.support import (
    HEADER,
    assert_same_rows,
    make_csv_line,
    frame,
    physical_plan,
    collect_rows,
    make_transaction,
    transfer,
    write_export,
)


@pytest.fixture
def exports(spark, tmp_path):
    export_dir = tmp_path / "exports"
    write_export(
        export_dir / "a+b c.csv",
        make_csv_line(),
        "",
        make_csv_line(amount="ten"),
        make_csv_line(isFraud=1),
    )
    write_export(
        export_dir / "d.csv",
        "1,2",
        make_csv_line(transactionID=2, nameOrig="", step=None),
    )
    write_export(export_dir / "e.csv.tmp", make_csv_line(transactionID=3))
    return Exports(spark, str(export_dir))


def row_counts_by_model(metrics_df):
    return dict(collect_rows(metrics_df.select("model", "n_rows")))


def test_landing_separates_valid_rows_rejected_lines_and_refused_files(
    exports, warehouse
):
    land_exports(exports, warehouse)
    expected_overrides = [
        {},
        {"isFraud": 1},
        {"transactionID": 2, "nameOrig": "", "step": None},
    ]
    assert_same_rows(
        warehouse.spark.table(warehouse.qualified(RAW_TABLE)),
        [
            tuple(make_transaction(**overrides).values())
            for overrides in expected_overrides
        ],
    )
    assert_same_rows(
        warehouse.read(REJECTS_TABLE),
        [
            ("a+b c.csv", 4, "bad_value", "amount", 13, make_csv_line(amount="ten")),
            ("d.csv", 2, "field_count", None, 2, "1,2"),
        ],
    )
    assert_same_rows(warehouse.read(REFUSED_FILES_TABLE), [("e.csv.tmp", 2)])


def test_strict_landing_reports_invalid_line_and_writes_nothing(exports, warehouse):
    with pytest.raises(InvalidLineError, match="line 4: unreadable amount"):
        land_exports(exports, warehouse, strict=True)
    assert not warehouse.table(RAW_TABLE).exists()


def test_single_file_must_exist_and_have_csv_extension(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_bytes(gzip.compress(HEADER.encode()))
    with pytest.raises(ValueError, match=r"only \.csv"):
        Exports(spark, str(tmp_path / "a.csv.gz"))
    with pytest.raises(FileNotFoundError):
        Exports(spark, str(tmp_path / "absent.csv"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = [f"{n}" * (n % 7) * (1000 if n == 50 else 1) for n in range(2, 900)]
    for name in ("a.csv", "b.csv"):
        write_export(tmp_path / name, *lines)
    numbered_lines = list(enumerate([HEADER, *lines], start=1))
    expected = [(name, *line) for name in ("a.csv", "b.csv") for line in numbered_lines]
    assert_same_rows(Exports(session, str(tmp_path)).lines(), expected)


def test_files_with_same_name_are_distinguished_by_relative_path(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "all exports"
    names = ["a.csv", "day=1/a.csv", "july/100%/a.csv"]
    for name in names:
        write_export(export_dir / name, make_csv_line(), "1,2")
    assert land_exports(Exports(spark, str(export_dir)), warehouse).count() == 3
    rejects_df = warehouse.read(REJECTS_TABLE).select("file_name", "line_no")
    assert_same_rows(rejects_df, [(name, 3) for name in names])
    assert (
        Exports(spark, str(export_dir / "a.csv")).lines().first().file_name == "a.csv"
    )


def test_skips_only_first_line_without_python_udf_or_shuffle(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    files = {
        f"{size}.csv": [make_csv_line(step=n) for n in range(size)]
        for size in (1, 2, 7, 8, 200)
    }
    files["blank start.csv"] = ["", make_csv_line()]
    for name, lines in files.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode())
    valid_df, rejects_df = read_exports(Exports(session, str(tmp_path)))
    assert (
        not re.search(r"\bExchange|Python", physical_plan(valid_df))
        and rejects_df.isEmpty()
    )
    expected = [
        (name, line.split(",")[1])
        for name, lines in files.items()
        for line in lines[1:]
    ]
    assert_same_rows(valid_df.selectExpr("file_name", "string(step)"), expected)


def test_each_file_is_ingested_exactly_once(
    spark, exports, warehouse, tmp_path, stop_at
):
    with stop_at(warehouse, LEDGER_TABLE):
        ingest_files(exports, warehouse)
    assert not warehouse.table(ROWS_TABLE).exists()
    ingest_files(exports, warehouse, files_per_append=2)
    write_export(tmp_path / "exports" / "f.csv", make_csv_line(transactionID=9))
    ledger_df = ingest_files(exports, warehouse).select(
        "file_name", "n_rows", "n_rejected"
    )
    assert_same_rows(
        ledger_df,
        [
            ("a+b c.csv", 2, 1),
            ("d.csv", 1, 1),
            ("e.csv.tmp", None, None),
            ("f.csv", 1, 0),
        ],
    )
    ingested_df = spark.table(warehouse.qualified(ROWS_TABLE)).select("transactionID")
    assert_same_rows(ingested_df, [(1,), (1,), (2,), (9,)])


def test_interrupted_refresh_keeps_surrogate_keys_consistent(spark, warehouse, stop_at):
    def write_transfers(*senders):
        write_star_schema(
            to_staging(frame(spark, [transfer(name, "C9") for name in senders])),
            warehouse,
        )

    def assert_keys(*expected):
        for name in ("fact", SENDER.table):
            for df in (warehouse.read(name), spark.table(warehouse.qualified(name))):
                assert_same_rows(df.select(SENDER.key, SENDER.text), expected)

    write_transfers("C5")
    with stop_at(warehouse, "fact"):
        write_transfers("C1", "C5")
    assert_keys((1, "C5"))
    write_transfers("C1", "C5")
    assert_keys((1, "C1"), (2, "C5"))


def test_staging_is_sorted_by_timestamp_and_registered_as_view(spark, awkward_dir):
    timestamps = [
        row.date_transaction
        for row in staging_transactions(spark, awkward_dir).collect()
    ]
    assert timestamps == [None] * timestamps.count(None) + sorted(
        filter(None, timestamps)
    )
    assert spark.table(STAGING_VIEW).count() == len(timestamps)


def test_only_error_severity_fails_the_run(spark, warehouse, caplog):
    staging_df = to_staging(
        frame(spark, [make_transaction(), make_transaction(step=None)])
    )
    assert check_staging(staging_df, warehouse).filter("status = 'WARN'").count() == 2
    assert "not_null:step (1)" in caplog.text
    with pytest.raises(FailedTestError, match="unique:id_transaction"):
        check_staging(
            staging_df, warehouse, [ColumnTest("id_transaction", "unique", (), "error")]
        )
    assert collect_rows(warehouse.read(RESULTS_TABLE)) == [
        ("id_transaction", "unique", 1, "ERROR")
    ]


def test_union_of_clean_and_quarantined_rows_equals_staging(
    spark, warehouse, awkward_dir
):
    staging_df = to_staging(datasets.raw_transactions(spark, awkward_dir))
    quarantined_df = quarantine_staging(staging_df, warehouse).drop("failed_tests")
    clean_df = warehouse.read(CLEAN_TABLE)
    assert_same_rows(clean_df.union(quarantined_df), staging_df)
    assert check_staging(clean_df, warehouse).filter("status != 'PASS'").isEmpty()


def test_integrity_check_detects_missing_dimension_key_and_duplicate_row(
    spark, warehouse
):
    staging_df = to_staging(
        frame(spark, [transfer(name, "C9") for name in ("C1", "C1", "C2", "C3")])
    )
    fact_df = write_star_schema(staging_df, warehouse)
    dimensions = dict(read_dimensions(warehouse))
    dimensions[SENDER] = dimensions[SENDER].filter("name_sender != 'C1'")
    checks_df = check_star_schema(
        staging_df, dimensions, fact_df.union(fact_df.filter("name_sender = 'C3'"))
    )
    assert_same_rows(
        checks_df.filter("failures > 0").drop("n_checked"),
        [
            (SENDER.table, "dense_keys", 1),
            (SENDER.table, "relationship", 2),
            ("fact", "row_count", 1),
        ],
    )


def test_refreshing_layers_separately_matches_full_refresh(exports, warehouse):
    assert row_counts_by_model(refresh(exports, warehouse, ["source"])) == {
        RAW_TABLE: 3,
        STAGING_VIEW: 3,
    }
    refresh(None, warehouse, ["staging", "warehouse"])
    assert not warehouse.table("nested_sender").exists()
    metrics = collect_rows(refresh(None, warehouse, ["datamart"]))
    assert len(metrics) == 12
    assert ("nested_sender", "datamart", 1, 1, None) in metrics
    assert ("clustered_fraud", "datamart", 3, None, 30.0) in metrics
    assert_same_rows(refresh(exports, warehouse), metrics)
    catalogue = warehouse.read(CATALOGUE_TABLE).collect()
    assert all(column.description for entry in catalogue for column in entry.columns)


def test_rerun_after_interruption_leaves_no_partial_or_duplicate_data(
    exports, warehouse, monkeypatch
):
    original_rename = Location.rename

    def fail_on_fact_commit(source, target):
        if "/fact/" in target.path:
            raise InterruptedError
        original_rename(source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "rename", fail_on_fact_commit)
        refresh(exports, warehouse)
    assert not warehouse.table("fact").exists()
    expected_counts = {"raw": 3, "dim_sender": 2, "fact": 3, "partitioned_dates": 3}
    assert (
        expected_counts.items()
        <= row_counts_by_model(refresh(exports, warehouse)).items()
    )


def test_catalogue_lists_columns_and_upstream_models(exports, warehouse):
    refresh(exports, warehouse, ["source", "warehouse"])
    entry = warehouse.read(CATALOGUE_TABLE).filter("model = 'dim_sender'").first()
    assert (entry.layer, entry.upstream) == ("warehouse", [STAGING_VIEW])
    columns = [(column.name, column.type) for column in entry.columns]
    assert columns == [("id_sender", "bigint"), ("name_sender", "string")]


def test_refresh_rejects_unknown_layer_and_missing_input(warehouse):
    with pytest.raises(ValueError, match="unknown layers"):
        refresh(None, warehouse, ["marts"])
    with pytest.raises(ValueError, match="needs export files"):
        refresh(None, warehouse)
    with pytest.raises(FileNotFoundError, match="fact"):
        refresh(None, warehouse, ["datamart"])
