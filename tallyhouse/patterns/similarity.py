"""Find senders with near-identical recipient sets, which suggests common account ownership.

This is an exact set-similarity join that avoids comparing all senders of a recipient. Each sender's
recipients are sorted by ascending frequency, and two sets can only meet the threshold if their
prefixes share several recipients. Senders are therefore joined on combinations of prefix elements
(Wang, Li and Feng, "Can we beat the prefix filtering?", SIGMOD 2012), which stay selective even
when every recipient is frequent. Senders with identical sets share a single representative.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.operators.joins import balanced_join
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize

# Maps the maximum size of the smaller set to the number of recipients per signature. This limits
# a sender to about ten signatures per recipient.
_SIGNATURE_WIDTHS = {8: 3, 40: 2, 2**40: 1}


def find_similar_senders(
    raw: DataFrame, min_similarity: Fraction = Fraction(1, 2), min_size: int = 5
) -> DataFrame:
    """Return all sender pairs whose recipient sets meet the Jaccard similarity threshold."""
    sender_groups, members = build_recipient_sets(raw, min_size)
    candidates = materialize(
        generate_candidate_pairs(members, min_similarity, min_size).distinct()
    )
    small_recipients, large_recipients = (
        members.select(col("sender").alias(side), "recipient")
        for side in ("small", "large")
    )
    n_shared = col("n_shared")
    sizes = (col("small_size"), col("large_size"))
    similar_pairs = (
        balanced_join(small_recipients, candidates, ["small"])
        .join(large_recipients, ["large", "recipient"], "semi")
        .groupBy(*candidates.columns)
        .agg(count("*").alias("n_shared"))
        .filter(_meets_jaccard_threshold(min_similarity, n_shared, *sizes))
        .select(
            "small",
            "large",
            n_shared,
            (n_shared / (sum(sizes) - n_shared)).alias("similarity"),
        )
    )
    duplicate_sets = sender_groups.filter(col("sender") != col("leader"))
    identical_pairs = duplicate_sets.select(
        "leader", col("leader").alias("same"), "size", lit(1.0)
    )
    pairs = similar_pairs.union(identical_pairs.distinct())
    for side in ("small", "large"):
        senders = sender_groups.select("leader", "sender").toDF(side, f"{side}_sender")
        pairs = balanced_join(senders, materialize(pairs), [side])
    names = col("small_sender"), col("large_sender")
    return pairs.filter((col("small") != col("large")) | (names[0] < names[1])).select(
        least(*names).alias("sender_a"),
        greatest(*names).alias("sender_b"),
        n_shared,
        "similarity",
    )


def build_recipient_sets(raw: DataFrame, min_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the sender-to-``leader`` mapping and each leader's recipients.

    A leader represents all senders with an identical recipient set. ``n_left`` counts a recipient
    and those that follow it in the set, in ascending order of frequency.
    """
    payments = raw.select("nameOrig", "nameDest").toDF("sender", "recipient")
    edges = materialize(payments.dropna().distinct())
    digest = array(*[bit_xor(xxhash64(lit(seed), "recipient")) for seed in range(2)])
    sets = edges.groupBy("sender").agg(count("*").alias("size"), digest.alias("digest"))
    sets = materialize(sets.filter(col("size") >= min_size))
    leaders = sets.groupBy("size", "digest").agg(F.min("sender").alias("leader"))
    sender_groups = materialize(
        balanced_join(sets, leaders, ["size", "digest"]).drop("digest")
    )
    leader_edges = balanced_join(
        edges, sender_groups.filter(col("sender") == col("leader")), ["sender"]
    )
    recipient_counts = edges.groupBy("recipient").agg(count("*").alias("popularity"))
    members = materialize(
        balanced_join(leader_edges, recipient_counts, ["recipient"], keys_like=edges)
    )
    ranked = with_running_aggregates(
        members, ["sender"], ["popularity", "recipient"], {"n_rarer": lit(1)}
    )
    n_left = (col("size") - col("n_rarer")).alias("n_left")
    shared_members = ranked.filter(col("popularity") > 1)
    return sender_groups, materialize(
        shared_members.select("recipient", "sender", "size", n_left)
    )


def generate_candidate_pairs(
    members: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Return the ``small`` and ``large`` senders that share a signature, with their set sizes."""
    size = col("size")
    small_signatures = []
    large_signatures = []
    for lower, upper, width in _size_classes(threshold, min_size):
        max_overlap = least(col("n_left") + width - 1, size)
        in_small_prefix = size.between(lower, upper) & _meets_jaccard_threshold(
            threshold, max_overlap, size, size
        )
        in_large_prefix = size.between(
            lower, int(upper / threshold)
        ) & _meets_jaccard_threshold(
            threshold, max_overlap, size, greatest(max_overlap, lit(lower))
        )
        small_signatures.append(_signatures(members.filter(in_small_prefix), width))
        large_signatures.append(_signatures(members.filter(in_large_prefix), width))
    large, small = (
        reduce(DataFrame.union, parts).toDF(
            "signature", side, f"{side}_size", f"{side}_reach"
        )
        for side, parts in (("large", large_signatures), ("small", small_signatures))
    )
    sizes = col("small_size"), col("large_size")
    return (
        balanced_join(materialize(large), materialize(small), ["signature"])
        .filter(struct(sizes[0], "small") < struct(sizes[1], "large"))
        .filter(
            _meets_jaccard_threshold(
                threshold, least("small_reach", "large_reach"), *sizes
            )
        )
        .select("small", "large", *sizes)
    )


def similar_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sender pairs with at least five recipients each and Jaccard similarity >= 0.5."""
    return find_similar_senders(datasets.raw_transactions(spark, data_dir))


def _meets_jaccard_threshold(
    threshold: Fraction, n_shared: Column, size_a: Column, size_b: Column
) -> Column:
    return (
        n_shared * threshold.denominator
        >= (size_a + size_b - n_shared) * threshold.numerator
    )


def _size_classes(threshold: Fraction, min_size: int) -> Iterator[tuple[int, int, int]]:
    """Yield the minimum set size, maximum set size and signature width of each size class."""
    for max_size, width in _SIGNATURE_WIDTHS.items():
        if min_size <= max_size:
            min_overlap = math.ceil(2 * min_size * threshold / (1 + threshold))
            yield min_size, max_size, max(min(width, min_overlap), 1)
            min_size = max_size + 1


def _signatures(prefixes: DataFrame, width: int) -> DataFrame:
    """Return a hash and an overlap upper bound for each ``width``-subset of a sender's prefix."""
    if width == 1:
        return prefixes.select(xxhash64("recipient"), "sender", "size", "n_left")
    entries = collect_list(struct("n_left", xxhash64("recipient").alias("code")))
    df = prefixes.groupBy("sender", "size").agg(
        sort_array(entries, asc=False).alias("rest"),
        lit(0).cast("long").alias("signature"),
    )
    for _ in range(width):
        exploded = posexplode("rest").alias("place", "entry")
        df = df.select("sender", "size", "rest", "signature", exploded).withColumns(
            {
                "signature": xxhash64("signature", "entry.code"),
                "rest": F.slice("rest", col("place") + 2, F.size("rest")),
            }
        )
    return df.select("signature", "sender", "size", col("entry.n_left") + width - 1)
