"""Tests for mart file layout, partition pruning and the ordering of nested rows."""

from datetime import date
from itertools import groupby
from pathlib import Path
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans.nested import (
    BY_RECIPIENT,
    explode_cases,
    nest_cases,
    nested_sender,
    paginate_cases,
)
from tallyhouse.plans.partitioned import (
    BY_DAY,
    BY_HOUR_AND_LABEL,
    BY_HOUR_AND_TYPE,
    get_fraud_between,
    get_daily_totals,
)
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import (
    PAYMENT_TYPE,
    build_dimension,
    build_dimensions,
    build_fact,
)
from tallyhouse.sources import datasets
from tallyhouse.storage.layouts import by_day
from tallyhouse.storage.scratch import materialize
from tests.support import assert_matches_definition, timestamp_at, create_warehouse


@pytest.fixture(scope="module")
def staging(spark, awkward_dir):
    return to_staging(datasets.raw_transactions(spark, awkward_dir))


@pytest.fixture(scope="module")
def fact(staging):
    return materialize(build_fact(staging))


def partition_files(root_dir: Path) -> list[tuple[str, Path]]:
    return [
        (unquote(path.parent.name).split("=")[1], path)
        for path in root_dir.rglob("*.parquet")
    ]


def assert_clustered_by_hour(root_dir: Path, column: str, n_rows: int) -> None:
    for partition, path in partition_files(root_dir):
        data = pq.ParquetFile(path).read().to_pydict()
        hours = {ts and f"{ts:%Y-%m-%d %H}:00:00" for ts in data["date_transaction"]}
        assert hours == {None if partition.startswith("__") else partition}
        assert len(list(groupby(data[column]))) == len(set(data[column]))
        n_rows -= len(data[column])
    assert n_rows == 0


def corrupt_partitions_except(root_dir: Path, prefix: str) -> None:
    for partition, path in partition_files(root_dir):
        if not partition.startswith(prefix):
            path.write_bytes(b"spoilt by the test, so that reading this file fails")


@pytest.mark.parametrize(
    "mart", [BY_HOUR_AND_LABEL, BY_HOUR_AND_TYPE], ids=lambda mart: mart.table
)
def test_files_are_partitioned_by_hour_and_clustered(fact, warehouse, tmp_path, mart):
    mart.store(fact, warehouse)
    assert_clustered_by_hour(tmp_path, *mart.layout.cluster_by, fact.count())


def test_daily_totals_prune_daily_partitions(staging, fact, warehouse, tmp_path):
    mart_df = BY_DAY.store(fact, warehouse)
    day = date(2023, 7, 14)
    corrupt_partitions_except(tmp_path, str(day))
    totals = get_daily_totals(
        mart_df, build_dimension(staging, PAYMENT_TYPE), day, day
    ).collect()
    expected_count = fact.filter(f"date(date_transaction) = '{day}'").count()
    assert sum(row.n_rows for row in totals) == expected_count


def test_fraud_lookup_prunes_hourly_partitions(fact, warehouse, tmp_path):
    mart_df = BY_HOUR_AND_LABEL.store(fact, warehouse)
    corrupt_partitions_except(tmp_path, "2023-07-14 17")
    start = timestamp_at(days=13, hours=17, minutes=30)
    end = timestamp_at(days=13, hours=18)
    fraud_timestamps = [
        row.date_transaction for row in fact.filter("is_fraud = 'Fraud'").collect()
    ]
    expected = sorted(ts for ts in fraud_timestamps if ts and start <= ts < end)
    actual = sorted(
        row.date_transaction for row in get_fraud_between(mart_df, start, end).collect()
    )
    assert expected and actual == expected


def test_large_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    df = session.range(200_000, numPartitions=8).selectExpr(
        "id", "DATE '2023-07-01' AS day"
    )
    assert (
        len(
            create_warehouse(session, tmp_path)
            .store("t", df, by_day("day"))
            .inputFiles()
        )
        > 3
    )


def test_nested_rows_are_sorted_by_name_in_byte_order(spark, awkward_dir):
    names = [row.name_sender for row in nested_sender(spark, awkward_dir).collect()]
    assert names == sorted(names, key=str.encode)


def test_concatenated_pages_match_nested_mart(fact):
    pages = paginate_cases(fact, BY_RECIPIENT, 4).orderBy("page").collect()
    assert max(len(page.id_sender) for page in pages) == 4
    for account in nest_cases(fact, BY_RECIPIENT).collect():
        account_pages = [
            page for page in pages if page.name_recipient == account.name_recipient
        ]
        assert [page.page for page in account_pages] == list(
            range(1, len(account_pages) + 1)
        )
        for column in BY_RECIPIENT.entry_columns:
            assert [
                entry for page in account_pages for entry in page[column]
            ] == account[column]


def test_high_volume_account_nests_into_one_complete_sorted_row(spark):
    cases_df = spark.range(60_000, numPartitions=5).selectExpr(
        "'C1' AS name_recipient",
        "TIMESTAMP_NTZ '2023-07-01' + make_dt_interval(0, 0, nullif(id % 999, 7)) date_transaction",
        "1L AS id_payment_type",
        "id AS id_sender",
        "'Fraud' AS is_fraud",
        "CAST(NULL AS STRING) AS is_flagged_fraud",
    )
    [row] = nest_cases(cases_df.union(cases_df), BY_RECIPIENT).toArrow().to_pylist()
    assert row["id_sender"] == sorted(
        range(60_000), key=lambda n: (n % 999 != 7, n % 999, n)
    )
    assert row["is_flagged_fraud"] == [None] * 60_000


def test_case_numbers_are_consecutive_across_chunks(staging, fact, awkward_dir):
    nested_df = nest_cases(fact, BY_RECIPIENT)
    cases_df = explode_cases(
        nested_df, build_dimensions(staging), BY_RECIPIENT, piece=4
    )
    assert_matches_definition(cases_df, "nested_case_list", awkward_dir)
