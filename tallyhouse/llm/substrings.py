"""Exact substring deduplication: remove passages that already occur in an earlier document.

Texts are split into super-k-mers and shuffled to buckets by minimiser. Each bucket is sorted to
find duplicate windows. Hot minimisers are salted to limit skew: each salted bucket deduplicates
locally, then emits only its earliest occurrence of each window for a final global pass.
"""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    trim,
)

from tallyhouse.llm import corpus, superkmers
from tallyhouse.llm.batches import limit_arrow_batch_size, with_computed_columns
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.rows import look_up_documents, row_key
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.storage.scratch import materialize

_SAMPLE_FRACTION = 0.01
# Minimum number of sampled super-k-mers needed to estimate a minimiser's frequency.
_MIN_SAMPLED = 20
# Only the most frequent minimisers are salted. The rest get larger buckets but exact results.
_MAX_SALTED = 500_000
_BUCKETS_PER_TASK = 4
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SPAN_FIELDS = {
    "doc_id": pa.int64(),
    "checksum": pa.int64(),
    "start": pa.int64(),
    "end": pa.int64(),
}
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class BucketPartitioner:
    """Assigns super-k-mers to buckets. Affects load balancing only, never results."""

    n_buckets: int
    hot_minimisers: np.ndarray
    n_salts: np.ndarray

    def buckets_of(self, kmers: superkmers.SuperKmers) -> np.ndarray:
        """Return each super-k-mer's bucket id. Salted minimisers get negative ids."""
        bucket_ids = kmers.minimisers % self.n_buckets
        if len(self.hot_minimisers):
            hot_indices = np.searchsorted(self.hot_minimisers, kmers.minimisers) % len(
                self.n_salts
            )
            is_hot = self.hot_minimisers[hot_indices] == kmers.minimisers
            # A large prime keeps evenly spaced ids from getting the same salt.
            salt_hashes = (
                kmers.places[:, is_hot].sum(axis=0)
                % 2_147_483_647
                * 48_271
                % 2_147_483_647
            )
            bucket_ids[is_hot] = (
                -1
                - (bucket_ids[is_hot] + salt_hashes % self.n_salts[hot_indices[is_hot]])
                % self.n_buckets
            )
        return bucket_ids


def plan_partitioning(
    texts: DataFrame, window: int, minimiser_length: int, bucket_size: int
) -> BucketPartitioner:
    """Estimate from a sample how many buckets are needed, and which minimisers must be salted."""

    def count_minimisers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minimisers = superkmers.cut(batch, window, minimiser_length).minimisers
            yield pa.record_batch(
                list(np.unique(minimisers, return_counts=True)), ["minimiser", "n"]
            )

    counts = texts.sample(_SAMPLE_FRACTION, seed=0).mapInArrow(
        count_minimisers, "minimiser long, n long"
    )
    totals = counts.rollup("minimiser").agg(F.sum("n").alias("n"))
    frequent = materialize(totals.filter(col("n") >= _MIN_SAMPLED))
    n_sampled = frequent.agg(F.max("n")).first()[0] or 0
    required_buckets = math.ceil(n_sampled / _SAMPLE_FRACTION / bucket_size)
    n_buckets = max(
        required_buckets, _BUCKETS_PER_TASK * get_shuffle_partitions(texts.sparkSession)
    )
    samples_per_salt = max(n_sampled / n_buckets / 4, 1)
    hot_candidates = frequent.filter(
        col("minimiser").isNotNull() & (col("n") > samples_per_salt)
    )
    hot_keys = (
        hot_candidates.orderBy(desc("n"), "minimiser")
        .limit(_MAX_SALTED)
        .toArrow()
        .sort_by("minimiser")
    )
    n_salts = np.ceil(hot_keys["n"].to_numpy() / samples_per_salt).astype(np.int64)
    return BucketPartitioner(n_buckets, hot_keys["minimiser"].to_numpy(), n_salts)


def repeated_stretches(
    texts: DataFrame, window: int, minimiser_length: int, partitioner: BucketPartitioner
) -> DataFrame:
    """Return the word spans covered by windows that also occur under a smaller ``doc_id``."""

    def pack_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            kmers = superkmers.cut(batch, window, minimiser_length)
            bucket_ids = partitioner.buckets_of(kmers)
            order = np.argsort(bucket_ids, kind="stable")
            distinct_ids, group_starts = np.unique(bucket_ids[order], return_index=True)
            if len(distinct_ids):
                blocks = [
                    kmers.packed(indices, compressor)
                    for indices in np.split(order, group_starts[1:])
                ]
                yield pa.record_batch(
                    [distinct_ids, *zip(*blocks)], ["bucket", "places", "words"]
                )

    def find_bucket_duplicates(
        key: tuple[pa.Scalar, ...], blocks: pa.Table
    ) -> pa.Table:
        positions, words = (blocks[name].to_pylist() for name in ("places", "words"))
        bucket = superkmers.Bucket(positions, words, window)
        schema = pa.schema(_SPAN_FIELDS | {"undecided": pa.binary()})
        duplicate_spans = bucket.repeated_stretches()
        parts = [[*duplicate_spans, pa.nulls(len(duplicate_spans[0]), pa.binary())]]
        if key[0].as_py() < 0:
            parts.append(bucket.leading_windows())
        return pa.concat_tables([pa.table(columns, schema=schema) for columns in parts])

    blocks = texts.mapInArrow(
        pack_by_bucket, "bucket long, places binary, words binary"
    )
    result_schema = "doc_id long, checksum long, start long, end long, undecided binary"
    with _eager_shuffle_cleanup(texts.sparkSession):
        bucket_results = materialize(
            blocks.groupBy("bucket").applyInArrow(find_bucket_duplicates, result_schema)
        )
    # Each window partition holds rows from at most one document per salt.
    min_doc_id = F.min("doc_id").over(Window.partitionBy("undecided"))
    candidates = bucket_results.filter(col("undecided").isNotNull()).withColumn(
        "earliest", min_doc_id
    )
    cross_bucket_duplicates = candidates.filter(col("doc_id") > col("earliest")).select(
        *_SPAN_FIELDS
    )
    return (
        bucket_results.filter(col("undecided").isNull())
        .select(*_SPAN_FIELDS)
        .union(cross_bucket_duplicates)
    )


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    minimiser_length: int = 3,
    bucket_size: int = 120_000,
) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` (the text with duplicate passages removed).

    A word is removed if it is part of ``window`` consecutive words that also occur in a document
    with a smaller ``doc_id``. Matching uses the original input, and remaining whitespace is
    preserved. Repeats within a document or under the same id are kept, as are texts shorter than
    a window. Documents with a null id are excluded from matching. Null text is treated as empty.

    ``minimiser_length`` is the number of words in a minimiser, and ``bucket_size`` is the
    approximate number of super-k-mers a task sorts at once. Neither affects the result.
    """
    if not 1 <= minimiser_length <= window:
        raise ValueError(
            "a minimiser needs at least one word, and no more than a window has"
        )
    limit_arrow_batch_size(docs.sparkSession)
    keyed = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    texts = keyed.select("key.*", "text").filter(col("doc_id").isNotNull())
    partitioner = plan_partitioning(texts, window, minimiser_length, bucket_size)
    duplicate_spans = repeated_stretches(texts, window, minimiser_length, partitioner)
    spans_by_doc = materialize(
        duplicate_spans.groupBy("doc_id", "checksum")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("cuts"))
        .select(struct("doc_id", "checksum").alias("key"), "cuts.start", "cuts.end")
    )
    joined, lookup_col = look_up_documents(docs, spans_by_doc)
    result_schema = "n_words long, n_removed long, kept_text binary"
    inputs = (
        text_or_empty().cast("binary"),
        col(lookup_col)["start"],
        col(lookup_col)["end"],
    )
    cleaned = with_computed_columns(joined, _remove_spans, result_schema, *inputs).drop(
        lookup_col
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def passage_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's total and removed word counts, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        corpus.documents(spark, data_dir).select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace("kept_text", r"[\x09-\x0D\x20]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to delete a job's shuffle files as soon as the job ends."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _remove_spans(
    text: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[int, int, bytes]:
    """Remove the given word spans, including each word's trailing whitespace.

    Returns the total word count, the removed word count and the remaining text.
    """
    if not starts:
        return len(text.split()), 0, text
    text_bytes = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE[text_bytes]
    word_starts = np.flatnonzero(~is_space & np.r_[True, is_space[:-1]])
    start_counts, end_counts = (
        np.bincount(offsets, minlength=len(word_starts) + 1)
        for offsets in (starts, ends)
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0
    keep_mask = np.repeat(
        np.r_[True, ~is_removed], np.diff(word_starts, prepend=0, append=len(text))
    )
    return len(word_starts), int(is_removed.sum()), text_bytes[keep_mask].tobytes()
