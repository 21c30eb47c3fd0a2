"""Test the corpus pipeline end to end on injected bad documents and on empty input."""

import pytest

import corpus_pipeline
from tests.llm.support import (
    document,
    generate_text,
    write_corpus,
)

STAGES = dict(corpus_pipeline.STAGES)


def test_drops_or_redacts_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    clean = {
        n: (generate_text(n, 200, lang), lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 8)
    }
    clean[24] = generate_text(24, 5000), "aa"
    benchmark_text = generate_text(90, 30)
    filler = generate_text(91, 100)
    bad_docs = [
        document(50, clean[0][0]),
        document(51, f"{clean[24][0]} tako"),
        document(52, f"{generate_text(92, 100)} {benchmark_text}"),
        document(53, "1234 5678", None),
        document(54, "これは日本語の文です。", None),
        # Dummy password, not a real credential.
        document(55, f"{filler} password=opensesame"),
    ]
    docs = [*[document(n, *row) for n, row in clean.items()], *bad_docs]
    data_dir = write_corpus(tmp_path, documents=docs, benchmark=[(1, benchmark_text)])
    mixed_df = corpus_pipeline.run(spark, data_dir)
    rows = mixed_df.collect()
    expected = {n: text for n, (text, _) in clean.items()} | {
        55: f"{filler} password=[REDACTED]"
    }
    assert {row.doc_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
    assert {row["copy"] for row in rows} == {1, 2}


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
