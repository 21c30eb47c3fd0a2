"""Compression-based language identification using per-language Zstandard dictionaries."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import chain, groupby, zip_longest

import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    crc32,
    greatest,
    length,
    lit,
    make_valid_utf8,
    map_from_arrays,
    substring,
    xxhash64,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.operators.joins import unique_column_name
from tallyhouse.operators.numbering import top_n_per_group

UNDETERMINED = "und"

# Compress each block independently, or a long text would act as its own dictionary.
_BLOCK_BYTES = 1024
# Negative levels store literals uncompressed, so all savings come from matches.
_COMPRESSION_LEVEL = -1
# Zstandard does not search for matches in very short inputs or at the very end of an input.
_PADDING = bytes(40)
_EXCERPT_CHARS = 4096
_PASSAGE_BYTES = 512
_OVERSAMPLING = 3
# Map ASCII digits, punctuation and control characters to spaces; they carry little language signal.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_rows: int = 256,
    dictionary_bytes: int = 96 << 10,
    max_languages: int = 300,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from passages of its texts.

    Uses excerpts of at most ``sample_rows`` distinct texts per language. Sampling is hash-based, so
    duplicates and row order do not affect the result. Rows with no label or no letters are ignored.
    Raises ``ValueError`` if there are more than ``max_languages`` labels.
    """
    text = make_valid_utf8(text_or_empty()).alias("text")
    texts = labelled_docs.select(col("lang").cast("string"), text)
    texts = texts.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed = texts.withColumn("draw", xxhash64("text") / 2.0**64 + 0.5)
    counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    if not counts:
        return {}
    sampling_rates = map_from_arrays(
        lit([lang for lang, _ in counts]),
        lit([_OVERSAMPLING * (sample_rows + 10) / count for _, count in counts]),
    )
    start = (greatest(length("text") - _EXCERPT_CHARS, lit(0)) / 2).cast("int") + 1
    excerpts = hashed.filter(col("draw") <= sampling_rates[col("lang")]).select(
        "lang", "draw", substring("text", start, _EXCERPT_CHARS).alias("excerpt")
    )
    sample = top_n_per_group(excerpts.distinct(), ["lang"], ["draw"], sample_rows)
    by_language = defaultdict(list)
    for row in sorted(sample.collect()):
        by_language[row.lang].append(_normalise(row.excerpt))
    return {
        lang: _interleave(texts)[:dictionary_bytes]
        for lang, texts in by_language.items()
    }


class LanguageClassifier:
    """Predicts the language whose dictionary compresses a text to the fewest bytes."""

    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._dictionaries = dict(dictionaries)
        self._min_margin = min_margin

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the language, its relative size margin over the runner-up and an accepted flag."""
        if not self._dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        blocks = _pieces(b" ".join([b"", _normalise(text), _PADDING]), _BLOCK_BYTES)
        compressed_sizes = [
            (sum(map(len, map(compressor.compress, blocks))), lang)
            for lang, compressor in self._compressors
        ]
        best_size, lang = min(compressed_sizes[: len(self._dictionaries)])
        compressed_sizes.remove((best_size, lang))
        margin = max(0.0, 1 - best_size / min(compressed_sizes)[0])
        return lang, margin, margin > 0 and margin >= self._min_margin

    @cached_property
    def _compressors(self) -> list[tuple[str, zstandard.ZstdCompressor]]:
        """Compressors, created lazily in the task because they cannot be pickled.

        A single language is compared against a no-dictionary baseline.
        """
        baseline = [(UNDETERMINED, b"")] if len(self._dictionaries) == 1 else []
        return [
            (lang, _build_compressor(text))
            for lang, text in [*self._dictionaries.items(), *baseline]
        ]


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Classify each full text and add ``lang_pred``, ``score`` and ``accepted`` columns.

    The score, from 0 to 1, is the margin over the second-best language; below ``min_margin`` the
    text is not accepted. Ties resolve to the first language by name and are never accepted. Returns
    ``und`` with score 0 if the text is null or has no letters, or if there are no dictionaries.
    """
    classify = LanguageClassifier(dictionaries, min_margin).classify
    schema = "lang_pred string, score double, accepted boolean"
    return with_computed_columns(
        docs, classify, schema, make_valid_utf8(text_or_empty())
    )


def filter_identified_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Keep the documents that ``identify_languages`` accepts, with their columns unchanged."""
    classify = LanguageClassifier(dictionaries, min_margin).classify
    accepted_col = unique_column_name("_accepted", docs)
    classified = with_computed_columns(
        docs,
        lambda text: classify(text)[2:],
        f"{accepted_col} boolean",
        make_valid_utf8(text_or_empty()),
    )
    return classified.filter(col(accepted_col)).drop(accepted_col)


def held_out() -> Column:
    """Return whether a document is in the 25% test split; false if ``doc_id`` is null."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def fit_corpus_dictionaries(spark: SparkSession, data_dir: str) -> dict[str, bytes]:
    """Fit dictionaries on the corpus's labelled documents, excluding the held-out split."""
    return fit_dictionaries(corpus.documents(spark, data_dir).filter(~held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document and flag those in the held-out split."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "text")
    predictions = identify_languages(docs, fit_corpus_dictionaries(spark, data_dir))
    flagged = predictions.withColumn("held_out", held_out())
    return flagged.select("doc_id", "held_out", "lang_pred", "score", "accepted")


def _normalise(text: str) -> bytes:
    """Return lowercase words joined by single spaces, with consecutive duplicates removed."""
    words = text.lower().encode().translate(_LETTERS_ONLY).split()
    return b" ".join([word for word, _ in groupby(words)])


def _pieces(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _interleave(texts: Sequence[bytes]) -> bytes:
    """Interleave passages round-robin so that no single text dominates a dictionary."""
    rounds = zip_longest(*[_pieces(text, _PASSAGE_BYTES) for text in texts])
    return b" ".join(filter(None, chain.from_iterable(rounds)))


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=5,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
