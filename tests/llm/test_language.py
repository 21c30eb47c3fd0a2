"""Test language identification, including accuracy on held-out documents."""

import zlib

import pytest
from tallyhouse.llm.language import (
    LanguageClassifier,
    document_languages,
    identify_languages,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import read_table

DICTIONARIES = {
    lang: generate_text(0, 5000, lang).encode() for lang in ("aa", "bb", "cc")
}


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(medium_dir, "documents")}
    held_out = document_languages(spark, medium_dir).filter("held_out").collect()
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert sum(row.accepted for row in held_out) >= 0.97 * len(held_out)


def test_rejects_low_margin_predictions_and_scores_full_text(spark):
    mostly_bb = f"{generate_text(1, 3000, 'aa')} {generate_text(1, 30_000, 'bb')}"
    texts = [
        generate_text(1, 40, "cc").upper(),
        mostly_bb,
        "これは日本語の文です。" * 3,
        None,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(create_documents_df(spark, texts)), DICTIONARIES
    )
    rows = assert_conflicting_columns_preserved(predictions_df, ["score"])
    assert [row["accepted"] and row["lang_pred"] for row in rows] == [
        "cc",
        "bb",
        False,
        False,
    ]


def test_handles_ties_single_language_and_no_languages():
    text = generate_text(1, 50)
    dictionary = DICTIONARIES["aa"]
    assert LanguageClassifier({"y": dictionary, "x": dictionary}, 0).classify(text) == (
        "x",
        0.0,
        False,
    )
    assert LanguageClassifier({"x": dictionary}, 0.02).classify(text)[::2] == (
        "x",
        True,
    )
    assert LanguageClassifier({}, 0.02).classify(text) == ("und", 0.0, False)
