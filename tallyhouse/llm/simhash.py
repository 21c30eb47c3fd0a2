"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lower, lpad, struct

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.pigeonring import RingConfig, link_fingerprints
from tallyhouse.llm.rows import look_up_documents, row_key
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import balanced_join
from tallyhouse.storage.scratch import materialize

_SEED = 42
_SHINGLES_PER_PASS = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. Text shorter than ``shingle_words`` forms a single shingle, and
    text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(b" ".join, zip(*[words[offset:] for offset in range(width)]))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    for chunk_start in range(0, n_shingles, _SHINGLES_PER_PASS):
        chunk = np.fromiter(
            hashes, ">u8", min(n_shingles - chunk_start, _SHINGLES_PER_PASS)
        )
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring_config: RingConfig = RingConfig(),
    bucket_size: int = 256,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    ``component_id`` is the minimum id in the connected component. Null or blank texts have
    fingerprint 0 and are matched as usual. Rows with a null id are matched too, but do not supply
    the component id, which is null only if every member's id is null.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    joined = balanced_join(
        fingerprints,
        _find_representatives(fingerprints, ring_config, bucket_size),
        ["fingerprint"],
        "left",
    )
    component_id = coalesce("leader.doc_id", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    ring_config: RingConfig = RingConfig(),
    bucket_size: int = 256,
) -> DataFrame:
    """Keep exactly one document per near-duplicate component, with its columns unchanged.

    The document with the minimum id is kept, with nulls ordered last. Ties are broken by text
    checksum, and rows that match on both are deduplicated to one.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    members = balanced_join(
        fingerprints,
        _find_representatives(fingerprints, ring_config, bucket_size),
        ["fingerprint"],
    )
    is_representative = bool_or(col("key") == col("leader")).alias("leads")
    key_stats = materialize(
        members.groupBy("key").agg(is_representative, count("*").alias("n_rows"))
    )
    joined, lookup_col = look_up_documents(
        docs, key_stats.withColumn("row", col("key"))
    )
    is_representative = col(lookup_col)["leads"]
    has_unique_key = col(lookup_col)["n_rows"] == 1
    deduplicated = joined.filter(
        col(lookup_col).isNull() | (is_representative & has_unique_key)
    )
    if not key_stats.filter("leads AND n_rows > 1").isEmpty():
        deduplicated = deduplicated.union(
            joined.filter(is_representative & ~has_unique_key).dropDuplicates(
                [lookup_col]
            )
        )
    return deduplicated.drop(lookup_col)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and near-duplicate group."""
    groups = group_near_duplicates(corpus.documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Materialize ``doc_id``, ``key`` and ``fingerprint`` so clustering need not reread text."""
    keyed = docs.select(
        "doc_id", row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    fingerprints = with_computed_columns(
        keyed,
        lambda text: (fingerprint(text, shingle_words),),
        "fingerprint long",
        col("text"),
    )
    return materialize(fingerprints.drop("text"))


def _find_representatives(
    fingerprints: DataFrame, ring_config: RingConfig, bucket_size: int
) -> DataFrame:
    """Map each fingerprint in a multi-row component to its representative's key (``leader``)."""
    sort_key = struct(col("doc_id").isNull(), "key")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("rank"), count("*").alias("n_rows")
        )
    )
    edges = materialize(
        link_fingerprints(distinct_fingerprints, ring_config, bucket_size)
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    members = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter(col("component").isNotNull() | (col("n_rows") > 1))
        .select(
            "fingerprint",
            "rank",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives = members.groupBy("component").agg(
        F.min("rank")["key"].alias("leader")
    )
    joined = balanced_join(members, representatives, ["component"])
    return materialize(joined.select("fingerprint", "leader"))
