"""Benchmark decontamination of training data using only built-in Spark functions.

The benchmark's word n-grams are broadcast and joined to document n-grams on their hash, avoiding
a shuffle. Each match is then verified against the n-gram text to rule out hash collisions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.arrays import let
from tallyhouse.llm.corpus import ascii_lower, text_or_empty, word_count
from tallyhouse.llm.rows import look_up_documents, row_key, exclude_documents
from tallyhouse.llm.spans import running_max_ends
from tallyhouse.storage.scratch import materialize

# Non-alphanumeric ASCII separates words; matching ignores ASCII case and punctuation.
# Java matches these named classes several times faster than a negated list of ranges.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"
_SEPARATOR_PATTERN = r"[\p{ASCII}&&\P{Alnum}]*"
# Per-row overhead of the broadcast hash table, excluding text.
_ROW_BYTES = 96


def build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct n-grams per item: ``item``, ``length``, ``code`` (hash) and ``phrase``."""
    items = _tokenise(benchmark, col("item_id").cast("string").alias("item"))
    with_length = items.withColumn("length", least(size("words"), lit(window)))
    ngrams = _explode_ngrams(with_length.filter(col("length") > 0))
    return ngrams.select(
        "item", "length", "code", _ngram_text().alias("phrase")
    ).distinct()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``items`` and ``hit_spans`` per matching document.

    The size of the n-gram index is estimated first. If it exceeds ``broadcast_bytes``, the index is
    split into shards of about that size, and the documents are scanned once per shard.
    """
    index = materialize(build_benchmark_ngrams(benchmark, window))
    row_bytes = octet_length(concat_ws("", "item", "phrase")).cast("long") + _ROW_BYTES
    index_bytes, lengths = index.agg(F.sum(row_bytes), collect_set("length")).first()
    n_shards = max(math.ceil((index_bytes or 0) / broadcast_bytes), 1)
    ngram_length = explode(lit(sorted(lengths) or [window]))
    doc_ngrams = _explode_ngrams(
        _tokenise(docs, row_key().alias("key")).withColumn("length", ngram_length)
    )

    def find_shard_matches(shard: int) -> DataFrame:
        shard_ngrams = index.filter(
            pmod(xxhash64("code", "item"), lit(n_shards)) == shard
        )
        candidates = doc_ngrams.join(broadcast(shard_ngrams.drop("length")), "code")
        span = struct("start", (col("start") + col("length")).alias("end")).alias(
            "span"
        )
        verified = candidates.filter(col("phrase") == _ngram_text())
        return materialize(
            verified.select("key", size("words").alias("n_words"), span, "item")
        )

    by_document = reduce(
        DataFrame.union, map(find_shard_matches, range(n_shards))
    ).groupBy("key")
    overlaps = by_document.agg(
        F.max("n_words").cast("long").alias("n_words"),
        sort_array(collect_set("item")).alias("items"),
        let(sort_array(collect_set("span")), _merged).alias("hit_spans"),
    )
    lengths = transform("hit_spans", lambda span: span["end"] - span["start"])
    n_hit = aggregate(
        lengths, lit(0).cast("long"), lambda total, length: total + length
    )
    return materialize(overlaps.withColumn("n_hit", n_hit))


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, the matched ``items`` and a ``contaminated`` flag.

    A word matches if it is part of a ``window``-word n-gram from an item, or of a full match of a
    shorter item. A text with a match is contaminated if at least ``min_percent`` of its words
    match. Null texts have no words, and an empty benchmark matches nothing. ``items`` holds
    distinct ids, sorted as strings; an item with a null id still matches but is not listed.
    """
    with_counts = docs.withColumn("n_words", word_count(text_or_empty(), _WORD_PATTERN))
    joined, overlap_col = _with_overlaps(
        with_counts, benchmark, window, broadcast_bytes
    )
    overlap = col(overlap_col)
    result_columns = {
        "n_hit": zeroifnull(overlap["n_hit"]),
        "items": coalesce(overlap["items"], array()),
        "contaminated": _is_contaminated(overlap, min_percent),
    }
    return joined.withColumns(result_columns).drop(overlap_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: float = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Drop the documents that ``mark_contamination`` would flag, leaving the rest unchanged.

    No text is shuffled as long as the contaminated documents' keys fit in ``broadcast_bytes``.
    """
    overlaps = find_overlaps(docs, benchmark, window, broadcast_bytes)
    contaminated = overlaps.filter(
        _is_contaminated(struct("n_hit", "n_words"), min_percent)
    )
    return exclude_documents(docs, contaminated.select("key"), broadcast_bytes)


def remove_benchmark_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove matched words and their trailing separators from each text, keeping all documents."""
    joined, overlap_col = _with_overlaps(docs, benchmark, window, broadcast_bytes)
    spans = col(overlap_col)["hit_spans"]

    def concat_unmatched(tokens: Column) -> Column:
        starts = concat(array(lit(0)), spans["end"])
        ends = concat(spans["start"], array(size(tokens)))
        unmatched = zip_with(
            starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
        )
        return array_join(flatten(unmatched), "")

    leading_separators = regexp_extract("text", f"^{_SEPARATOR_PATTERN}", 0)
    tokens = regexp_extract_all("text", lit(_WORD_PATTERN + _SEPARATOR_PATTERN), 0)
    cleaned_text = concat(leading_separators, let(tokens, concat_unmatched))
    text = when(spans.isNull(), col("text")).otherwise(cleaned_text)
    return joined.withColumn("text", text).drop(overlap_col)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched items."""
    docs = corpus.documents(spark, data_dir)
    return mark_contamination(docs, corpus.benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _with_overlaps(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> tuple[DataFrame, str]:
    return look_up_documents(
        docs, find_overlaps(docs, benchmark, window, broadcast_bytes)
    )


def _is_contaminated(overlap: Column, min_percent: float) -> Column:
    return overlap.isNotNull() & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def _tokenise(df: DataFrame, id_col: Column) -> DataFrame:
    words = transform(
        regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0), ascii_lower
    )
    tokenised = df.select(id_col, words.alias("words"))
    return tokenised.withColumn(
        "word_codes", transform("words", lambda word: xxhash64(word))
    )


def _explode_ngrams(df: DataFrame) -> DataFrame:
    """Return one row per n-gram of ``length`` words, with its ``start`` and hash ``code``."""
    max_start = size("word_codes") - col("length")
    ngrams = df.withColumn(
        "start", explode(when(max_start >= 0, sequence(lit(0), max_start)))
    )
    ngram_hash = xxhash64(F.slice("word_codes", col("start") + 1, "length"))
    return ngrams.withColumn("code", ngram_hash)


def _ngram_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, "length"), " ")


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted."""

    def merge(max_ends: Column) -> Column:
        indices = sequence(lit(0), size(spans) - 1)
        gap_indices = F.filter(
            indices, lambda i: (i > 0) & (spans[i]["start"] > max_ends[i])
        )
        return zip_with(
            concat(array(lit(0)), gap_indices),
            concat(gap_indices, array(size(spans))),
            lambda start_index, end_index: struct(
                spans[start_index]["start"].alias("start"),
                max_ends[end_index].alias("end"),
            ),
        )

    return let(running_max_ends(spans), merge)
