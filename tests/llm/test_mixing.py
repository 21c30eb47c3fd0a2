"""Test source mixing against per-source target sizes."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest

from tallyhouse.llm import corpus
from tallyhouse.llm.mixing import plan_copies, source_mixture
from tests.support import read_table


def reference_targets(sizes):
    weights = dict(
        zip(sorted(sizes, key=lambda s: (s is None, s or "")), cycle([5, 2, 1]))
    )
    targets, budget = {}, Fraction(3, 2) * sizes.total()
    while weights:
        shares = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets


def test_sampled_source_sizes_approximate_targets(spark, medium_dir):
    sampled_sizes, targets = Counter(), {}
    for row in plan_copies(corpus.documents(spark, medium_dir)).collect():
        sampled_sizes[row.source] += row.size * row.copies
        targets[row.source] = row.target
    assert dict(sampled_sizes) == pytest.approx(targets, rel=0.08)
