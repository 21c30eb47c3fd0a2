"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into a ring of m segments. If two fingerprints differ in at most d bits, there is a
starting segment from which every chain of l consecutive segments has at most l * d / m differing
bits (Qin and Xiao, 2018). Short chains must match exactly, so they serve as shuffle keys. Longer
ones prune the candidate pairs within a bucket before the full Hamming distance check.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, lit, posexplode, size

from tallyhouse.llm.batches import limit_arrow_batch_size
from tallyhouse.operators.joins import balanced_join
from tallyhouse.session import create_small_dataframe
from tallyhouse.storage.scratch import materialize

_FINGERPRINT_BITS = 64
_BUCKET_COLUMNS = ["start", "mask", "shared"]


@dataclass(frozen=True)
class RingConfig:
    """The maximum Hamming distance between linked fingerprints and the number of ring segments."""

    max_distance: int = 2
    n_segments: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < self.n_segments <= _FINGERPRINT_BITS:
            raise ValueError(
                "a ring needs more segments than differing bits, and at most 64"
            )

    def budget(self, length: int) -> int:
        """Return the number of bits allowed to differ in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask for ``length`` segments from ``start``, wrapping around the ring."""
        segments = {(start + offset) % self.n_segments for offset in range(length)}
        return _build_bitmask(
            bit
            for bit in range(_FINGERPRINT_BITS)
            if bit * self.n_segments // _FINGERPRINT_BITS in segments
        )

    def exact_length(self) -> int:
        """Return the length of the longest chain that must match exactly."""
        return max(n for n in range(1, self.n_segments + 1) if self.budget(n) == 0)

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of candidates whose longer chains are all within their distance budgets."""
        indices = np.arange(len(diff_bits))
        for length in range(self.exact_length() + 1, self.n_segments):
            masks = np.array(
                [self.chain(i, length) for i in range(self.n_segments)], np.int64
            )
            distances = _bit_counts(diff_bits[indices] & masks[starts[indices]])
            indices = indices[distances <= self.budget(length)]
        return indices

    def finer_masks(self, mask: int) -> list[int]:
        """Extend ``mask`` so that linked fingerprints that match on it match on at least one extension.

        The unmasked bits are split round-robin into ``max_distance + 1`` parts, so one has no differences.
        """
        unmasked_bits = [bit for bit in range(_FINGERPRINT_BITS) if not mask >> bit & 1]
        n_parts = self.max_distance + 1
        return [
            mask | _build_bitmask(unmasked_bits[part::n_parts])
            for part in range(n_parts)
        ]


def link_fingerprints(
    fingerprints: DataFrame, ring: RingConfig, bucket_size: int = 256
) -> DataFrame:
    """Link distinct fingerprints with ``src``/``dst`` edges that preserve their connected components.

    Each batch reduces its matching pairs to a spanning forest, so the edge count is linear in the
    size of a dense near-duplicate cluster. Connectivity does not depend on ``bucket_size``.
    """
    limit_arrow_batch_size(fingerprints.sparkSession)

    def build_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                _build_spanning_forest(ring, batch["start"], batch["members"]),
                ["src", "dst"],
            )

    buckets = build_bounded_buckets(fingerprints, ring, bucket_size)
    return buckets.mapInArrow(build_edges, "src long, dst long")


def build_bounded_buckets(
    fingerprints: DataFrame, ring: RingConfig, bucket_size: int
) -> DataFrame:
    """Build size-bounded buckets of ``members`` that share the exact-match chain from ``start``.

    Oversized buckets are repeatedly split on additional bits before their members are collected.
    This terminates because a bucket with n unmasked bits has at most 2 ** n distinct fingerprints.
    """
    spark = fingerprints.sparkSession
    max_size = max(bucket_size, 2**ring.max_distance)
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    masks = [
        lit(ring.chain(i, ring.exact_length())).cast("long")
        for i in range(ring.n_segments)
    ]
    chains = posexplode(array(masks)).alias("start", "mask")
    entries = fingerprints.select("fingerprint", chains)
    bounded_entries = []
    while True:
        entries = entries.withColumn("shared", masked_bits)
        sizes = entries.groupBy(*_BUCKET_COLUMNS).count()
        oversized = materialize(sizes.filter(col("count") > max_size).drop("count"))
        oversized_masks = [
            mask for (mask,) in oversized.select("mask").distinct().collect()
        ]
        if not oversized_masks:
            break
        bounded_entries.append(
            balanced_join(entries, oversized, _BUCKET_COLUMNS, "anti")
        )
        splits = [
            (mask, finer_mask)
            for mask in oversized_masks
            for finer_mask in ring.finer_masks(mask)
        ]
        oversized_entries = materialize(
            balanced_join(entries, oversized, _BUCKET_COLUMNS, "semi")
        )
        mask_lookup = create_small_dataframe(spark, splits, "mask long, finer long")
        refined = balanced_join(oversized_entries, mask_lookup, ["mask"])
        entries = refined.select("fingerprint", "start", col("finer").alias("mask"))
    grouped = reduce(DataFrame.unionByName, bounded_entries, entries).groupBy(
        *_BUCKET_COLUMNS
    )
    buckets = grouped.agg(collect_list("fingerprint").alias("members"))
    return buckets.filter(size("members") > 1).select("start", "members")


def _build_spanning_forest(
    ring: RingConfig, starts: pa.Array, buckets: pa.ListArray
) -> list[np.ndarray]:
    """Return edges from each non-root fingerprint to the smallest one connected to it in these buckets."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    member_starts = np.repeat(starts.to_numpy(), sizes)
    n_following = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(members)) - 1
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[n_following[left] >= offset]
        diff_bits = members[left] ^ members[left + offset]
        candidates = ring.viable(diff_bits, member_starts[left])
        matched = left[
            candidates[_bit_counts(diff_bits[candidates]) <= ring.max_distance]
        ]
        roots = _union_pairs(roots, node_ids[matched], node_ids[matched + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return [nodes[non_roots], nodes[roots[non_roots]]]


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the node pairs with union-find and return each node's root."""
    while (unmerged := roots[left] != roots[right]).any():
        pair_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _bit_counts(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values.view(np.uint64))


def _build_bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )
