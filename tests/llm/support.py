"""Test corpus builders and assertions. All texts, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyhouse.definitions import load_definition
from tests.support import assert_same_rows, physical_plan

TABLE_SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}
# Names that the operators use for output and intermediate columns.
COLLIDING_COLUMN_NAMES = """_key _entry _record _salt _spans _candidates _accepted key spans score size copy host
    words start fingerprint n_words kept items count verdict""".split()
_SYLLABLES = {
    "aa": "ta ko mi ru sa ne ho ki yu wa".split(),
    "bb": "sch ein ung ver ge lich keit zü ba ör".split(),
    "cc": "eau oi que ré pel aux ien çu vré lè".split(),
}


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language; texts with different seeds share no passages."""
    rng = random.Random(f"{seed} {lang}")
    words = [rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words)]
    return " ".join(map("".join, words))


def document(doc_id: int | None, text: str | None, lang="aa", source="web") -> tuple:
    """Build a row for the ``documents`` table."""
    return doc_id, text, lang, source, None if text is None else len(text)


def table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table using the schema of the named corpus table."""
    schema = TABLE_SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return spark.createDataFrame(
        table("documents", [document(*row) for row in enumerate(texts)])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names may collide or need quoting, all set to the sentinel ``mine``."""
    return df.withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMN_NAMES, "a.b c")}
    )


def assert_conflicting_columns_preserved(
    df: DataFrame, overwritten: Iterable[str] = ()
) -> list[dict]:
    """Assert that conflicting columns are unchanged and no temporary columns remain.

    Columns in ``overwritten`` may change. Return the collected rows.
    """
    rows = df.toArrow().to_pylist()
    preserved = {*COLLIDING_COLUMN_NAMES, "a.b c"} - set(overwritten)
    assert len(set(df.columns)) == len(df.columns)
    assert not [
        name for name in df.columns if name.startswith("_") and name not in preserved
    ]
    assert rows and all(row[name] == "mine" for row in rows for name in preserved)
    return rows


def write_corpus(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all three corpus tables as Parquet, leaving unspecified tables empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_matches_definition(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the leading columns match the named SQL definition in names and values."""
    with duckdb.connect() as connection:
        for source in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{source}.parquet").create_view(source)
        expected = connection.sql(load_definition(name))
        assert df.columns[: len(expected.columns)] == expected.columns
        assert_same_rows(df.select(expected.columns), expected.fetchall())


def assert_jvm_only_plan(df: DataFrame) -> None:
    """Assert that the plan runs entirely in the JVM, with no cross or nested loop joins."""
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", physical_plan(df)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def build_baseline_report(
    doc_id: int | None, text: str | None, patterns: dict
) -> tuple[tuple, set[str]]:
    """Return a span report's leading columns and its spans, computed by plain regex search."""
    matches = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    )
    counts = [sum(rank == n for _, rank, _ in matches) for n in range(len(patterns))]
    spans = [span for *_, span in matches]
    return (doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()), set(
        spans
    )


def assert_reports_baseline_spans(
    report: list[tuple], docs: list[dict], patterns: dict
) -> None:
    """Assert that counts and digests match the baseline and all baseline spans are reported."""
    expected = [
        build_baseline_report(row["doc_id"], row["text"], patterns) for row in docs
    ]
    assert_same_rows([row[:-1] for row in report], [columns for columns, _ in expected])
    spans = dict(expected)
    assert all(spans[row[:-1]] <= set(row[-1].split(",")) for row in report)
