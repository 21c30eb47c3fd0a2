"""Helpers for building test inputs and comparing results with their SQL definitions."""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.definitions import load_definition
from tallyhouse.schema import RAW_FIELDS, RAW_SCHEMA
from tallyhouse.sources.datasets import LOAD_SCHEMA
from tallyhouse.sources.topics import DELIVERY_SCHEMA
from tallyhouse.storage.warehouse import Warehouse

START = datetime(2023, 7, 1)
NAN, INF = float("nan"), float("inf")
HEADER = ",".join(RAW_FIELDS)
TABLES = {
    "raw_transactions": to_arrow_schema(RAW_SCHEMA),
    "transaction_loads": to_arrow_schema(LOAD_SCHEMA),
    "csv_lines": pa.schema(
        {"file_name": pa.string(), "line_no": pa.int64(), "line_text": pa.string()}
    ),
    "topic_messages": to_arrow_schema(DELIVERY_SCHEMA),
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def make_transaction(**changes) -> dict:
    """Build a synthetic raw transaction, overriding default fields with ``changes``."""
    defaults = (1, 1, "TRANSFER", 10.0, "C1", 100.0, 90.0, "C2", 5.0, 15.0, 0, 0, START)
    return dict(zip(RAW_FIELDS, defaults)) | changes


def transfer(sender: str | None, recipient: str | None, **changes) -> dict:
    """Build a transfer between two accounts."""
    return make_transaction(nameOrig=sender, nameDest=recipient, **changes)


def make_csv_line(**changes) -> str:
    """Build a transaction CSV line without quoting or escaping its values."""
    values = make_transaction(**changes).values()
    return ",".join("" if value is None else str(value) for value in values)


def payload(**changes) -> bytes:
    """Build a JSON-encoded transaction message payload."""
    return json.dumps(make_transaction(**changes), default=str).encode()


def make_delivery(message_id: int, publish_time: datetime = START, **changes) -> dict:
    """Build a delivery record for a transaction message."""
    return {
        "message_id": message_id,
        "publish_time": publish_time,
        "payload": payload(**changes),
    }


def make_change_record(change_id: int, day: int, **changes) -> dict:
    """Build a transaction change record loaded on the given day of August 2023."""
    return {
        "change_id": change_id,
        "load_date": date(2023, 8, day),
        **make_transaction(**changes),
    }


def frame(
    spark: SparkSession, rows: Sequence[dict], table: str = "raw_transactions"
) -> DataFrame:
    """Create a DataFrame with the schema of a source table."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), TABLES[table]))


def write_table(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file with the schema of a source table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), TABLES[table]), path)


def write_data_dir(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all four source tables as Parquet, leaving unspecified tables empty."""
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def read_table(data_dir: str, table: str) -> list[dict]:
    """Read the rows of a source table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def write_export(path: Path, *lines: str) -> None:
    """Write a CSV export file with a header followed by the given lines."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in (HEADER, *lines)), encoding="utf-8")


def create_warehouse(spark: SparkSession, base_dir: Path) -> Warehouse:
    """Create an empty warehouse with a unique namespace under ``base_dir``."""
    return Warehouse(spark, str(base_dir / "warehouse"), f"test_{uuid.uuid4().hex}")


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def precompute_concurrently(
    request: pytest.FixtureRequest, compute: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``compute`` with the parameters of each test that uses the calling module fixture.

    Jobs on tiny inputs are latency-bound, so running them concurrently is much faster.
    """
    pool = ThreadPoolExecutor(6)
    yield {
        item.name: pool.submit(compute, **item.callspec.params)
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    }
    pool.shutdown(cancel_futures=True)


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(query)
        return result.columns, result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as plain tuples."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
):
    """Assert that rows match in any order, counting duplicates, within floating-point tolerance."""
    found, wanted = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for found_row, wanted_row in zip(found, wanted):
        same = len(found_row) == len(wanted_row) and all(
            map(_same_value, found_row, wanted_row)
        )
        assert (
            same
        ), f"found {found_row}, wanted {wanted_row} ({len(found)} and {len(wanted)} rows)"
    assert len(found) == len(wanted), f"found {len(found)} rows, wanted {len(wanted)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the query result."""
    columns, rows = run_sql(query, data_dir)
    assert df.columns == columns
    assert_same_rows(df, rows)


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the named SQL definition."""
    assert_matches_sql(df, load_definition(name), data_dir)


def _sort_key(row: tuple) -> tuple:
    exact_keys = [
        "number" if isinstance(value, float) else repr(value) for value in row
    ]
    float_keys = [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)]
    return exact_keys, float_keys


def _same_value(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
