"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from tallyhouse.llm.pigeonring import (
    RingConfig,
    build_bounded_buckets,
    link_fingerprints,
)
from tallyhouse.llm.simhash import fingerprint, near_duplicate_groups
from tallyhouse.session import create_small_dataframe
from tests.llm.support import (
    ascii_lower,
    generate_text,
    split_words,
)
from tests.support import read_table, collect_rows


def reference_fingerprint(text):
    words = split_words(ascii_lower(text or ""))
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def reference_clusters(data_dir):
    rows = [
        (r["doc_id"], reference_fingerprint(r["text"]))
        for r in read_table(data_dir, "documents")
    ]
    fingerprints = {value for _, value in rows}
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )

    def get_min_doc_id(value):
        return min(
            {n for n, other in rows if other in components[value]} - {None},
            default=None,
        )

    return [(doc_id, f"{value:016x}", get_min_doc_id(value)) for doc_id, value in rows]


def test_hashes_long_text_without_truncation():
    text = f"{'again and again ' * 23_000}{generate_text(1, 2000)}"
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "ring", [RingConfig(), RingConfig(3, 8), RingConfig(2, 5), RingConfig(0, 1)]
)
def test_chain_filter_has_no_false_negatives(ring):
    patterns = [
        sum(1 << b for b in bits) for bits in combinations(range(64), ring.max_distance)
    ]
    differences = np.array(patterns, np.uint64).view(np.int64)
    passed = set()
    for start in range(ring.n_segments):
        candidates = differences[
            differences & ring.chain(start, ring.exact_length()) == 0
        ]
        passed.update(
            candidates[ring.viable(candidates, np.full(len(candidates), start))]
        )
    assert len(passed) == len(patterns)


def test_chain_filter_prunes_bucket_key_false_positives():
    ring = RingConfig()
    differences = np.random.default_rng(0).integers(0, 2**63, 10_000) & ~ring.chain(
        0, 3
    )
    assert len(ring.viable(differences, np.zeros(10_000, int))) == 0


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    rng = random.Random(2)
    masks = [
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(2, 4)))
        for _ in range(500)
    ]
    fingerprints = sorted({-0x123456789ABCDEF ^ mask for mask in masks})
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    assert (
        build_bounded_buckets(df, RingConfig(), 60)
        .agg(F.max(size("members")))
        .first()[0]
        <= 60
    )
    edges = collect_rows(link_fingerprints(df, RingConfig(), bucket_size=60))
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
