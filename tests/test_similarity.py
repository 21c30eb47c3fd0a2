"""Sender similarity finds all matching pairs with few candidates, even with popular merchants."""

import random
from fractions import Fraction
from itertools import combinations

from tallyhouse.patterns.similarity import (
    generate_candidate_pairs,
    find_similar_senders,
    build_recipient_sets,
)
from tests.support import assert_same_rows, frame, transfer


def payments(spark, merchant_sets):
    return frame(
        spark,
        [
            transfer(sender, f"M{n}")
            for sender, merchants in merchant_sets.items()
            for n in merchants
        ],
    )


def test_popular_merchants_generate_few_candidate_pairs(spark):
    rng = random.Random(1)
    merchant_sets = {f"C{n}": rng.sample(range(100), 5) for n in range(2000)}
    _, members_df = build_recipient_sets(payments(spark, merchant_sets), 5)
    assert generate_candidate_pairs(members_df, Fraction(1, 2), 5).count() < 1000


def test_jaccard_similarity_matches_brute_force_across_set_sizes(spark):
    rng = random.Random(2)
    sizes = [rng.choice([rng.randint(4, 18), rng.randint(4, 90)]) for _ in range(300)]
    merchant_sets = {
        f"C{n}": set(rng.sample(range(size * 3 // 2), size))
        for n, size in enumerate(sizes)
    }
    merchant_sets |= {f"twin{n}": merchant_sets[f"C{n % 7}"] for n in range(20)}
    scored_pairs = [
        (
            a,
            b,
            len(merchant_sets[a] & merchant_sets[b]),
            len(merchant_sets[a] & merchant_sets[b])
            / len(merchant_sets[a] | merchant_sets[b]),
        )
        for a, b in combinations(
            sorted(
                sender for sender in merchant_sets if len(merchant_sets[sender]) >= 5
            ),
            2,
        )
    ]
    assert_same_rows(
        find_similar_senders(payments(spark, merchant_sets)),
        [row for row in scored_pairs if row[3] >= 0.5],
    )
