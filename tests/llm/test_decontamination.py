"""Test benchmark overlap detection and the removal of contaminated documents and spans."""

import pytest
from tallyhouse.llm.decontamination import (
    benchmark_overlap,
    remove_benchmark_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.support import (
    create_documents_df,
    document,
    table,
)
from tests.support import assert_same_rows, physical_plan


@pytest.mark.parametrize("broadcast_bytes, shuffles", [(1 << 20, False), (200, True)])
def test_shuffles_documents_only_above_broadcast_threshold(
    shuffling, broadcast_bytes, shuffles
):
    clean = [
        document(1, "x"),
        document(None, "x"),
        document(None, None),
        *[document(4, "")] * 2,
    ]
    contaminated = [
        document(1, "leak"),
        document(None, "leak"),
        *[document(3, "a leak")] * 2,
    ]
    docs_df = shuffling.createDataFrame(table("documents", clean + contaminated))
    benchmark_df = shuffling.createDataFrame(table("benchmark", [(1, "leak")]))
    cleaned_df = drop_contaminated(
        docs_df, benchmark_df, broadcast_bytes=broadcast_bytes
    )
    assert ("hashpartitioning" in physical_plan(cleaned_df)) == shuffles
    assert_same_rows(cleaned_df, clean)


def test_word_delimiters_and_case_folding_are_ascii_only(spark):
    characters = [
        *map(chr, range(0x100)),
        "\N{KELVIN SIGN}",
        "\N{EM SPACE}",
        "\U0001f600",
    ]
    expected_hits = {
        f"A{c}b": 2 * (c.isascii() and not c.isalnum()) for c in characters
    }
    expected_hits |= {"ÉTÉ": 1, "été": 0, "K": 1, "\N{KELVIN SIGN}": 0}
    benchmark_df = spark.createDataFrame(
        table("benchmark", [(1, "a B"), (2, "ÉtÉ"), (3, "k")])
    )
    marked_df = mark_contamination(
        create_documents_df(spark, expected_hits), benchmark_df
    )
    assert {row.text: row.n_hit for row in marked_df.collect()} == expected_hits


def test_removes_spans_and_preserves_remaining_text(spark):
    benchmark_df = spark.createDataFrame(
        table("benchmark", [(1, "one two three four"), (2, "two")])
    )
    expected = {"- Say: ONE, two; three four! Then\ntwo more.": "- Say: Then\nmore."}
    expected |= {"x": "x", None: None}
    cleaned_df = remove_benchmark_spans(
        create_documents_df(spark, expected), benchmark_df, window=3
    )
    assert [row.text for row in sorted(cleaned_df.collect())] == [*expected.values()]
