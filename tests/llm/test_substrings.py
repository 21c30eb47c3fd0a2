"""Test substring deduplication against a brute-force sliding window reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import superkmers
from tallyhouse.llm.substrings import (
    passage_removals,
    plan_partitioning,
    remove_repeated_passages,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

SHARED_PASSAGE = generate_text(0, 30)
# Three out of four texts contain the shared passage between a unique prefix and suffix.
OVERLAPPING_TEXTS = [
    f"{generate_text(n, 8, 'bb')} {SHARED_PASSAGE if n % 4 else ''} {generate_text(n, 8, 'cc')}"
    for n in range(6000)
]


def reference_kept_words(texts, window):
    seen, kept_words = set(), []
    for words in map(str.split, texts):
        ngrams = [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(window)
        }
        kept_words.append([word for n, word in enumerate(words) if n not in removed])
        seen.update(ngrams)
    return kept_words


def collect_kept_words(df):
    return [
        text.split() for _, text in sorted(df.select("doc_id", "kept_text").collect())
    ]


@pytest.mark.parametrize(("window", "minimiser"), [(6, 2), (4, 4)])
def test_matches_brute_force_on_small_vocabulary(spark, window, minimiser):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", "ab", "é"], k=rng.randrange(40)))
        for _ in range(150)
    ]
    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, texts).repartition(3), window, minimiser
    )
    assert collect_kept_words(cleaned_df) == reference_kept_words(texts, window)


def test_keeps_frequent_passage_only_in_first_document(spark):
    assert collect_kept_words(
        remove_repeated_passages(create_documents_df(spark, OVERLAPPING_TEXTS))
    ) == reference_kept_words(OVERLAPPING_TEXTS, 13)


def test_distributes_skewed_passage_across_buckets(spark):
    texts_df = create_documents_df(spark, OVERLAPPING_TEXTS).select(
        "doc_id", lit(0).cast("long").alias("checksum"), col("text").cast("binary")
    )
    partitioning = plan_partitioning(texts_df, 13, 3, bucket_size=300)
    super_kmers = superkmers.cut(
        pa.concat_batches(texts_df.toArrow().to_batches()), 13, 3
    )
    assert np.unique(super_kmers.minimisers, return_counts=True)[1].max() >= 4500
    assert (
        np.unique(partitioning.buckets_of(super_kmers), return_counts=True)[1].max()
        < 2250
    )


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, ["a b c", " x\ty\n\na  b\nc z\n", None])
    )
    rows = assert_conflicting_columns_preserved(
        remove_repeated_passages(docs_df, 3, 2), ["n_words"]
    )
    actual = {
        row["doc_id"]: (row["n_words"], row["n_removed"], row["kept_text"])
        for row in rows
    }
    assert actual == {0: (3, 0, "a b c"), 1: (6, 3, " x\ty\n\nz\n"), 2: (0, 0, "")}
