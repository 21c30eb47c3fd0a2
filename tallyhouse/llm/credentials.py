"""Secret detection and redaction using known patterns and token randomness scores."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_sort,
    col,
    lit,
    make_valid_utf8,
    struct,
    transform,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.markov import (
    RandomnessModel,
    bootstrap_samples,
    fit_randomness_model,
)
from tallyhouse.llm.spans import redact_spans, build_span_report
from tallyhouse.operators.joins import unique_column_name

# Keywords that indicate a secret, matched case-insensitively.
_SECRET_KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
# Known formats: an assignment to a secret keyword, a cloud access key, and a long hex string.
# Each entry is (regex, minimum length of the secret value).
BASE_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            rf"""(?:{"|".join(_SECRET_KEYWORDS)})["']?\x20*[:=]\x20*["']?"""
            r"(?P<value>[A-Za-z0-9+/_.=-]+)",
            re.ASCII | re.IGNORECASE,
        ),
        6,
    ),
    "access": (re.compile(r"(?P<value>AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"(?P<value>[0-9a-f]{24,})"), 24),
}
RANDOM = "random"

_TOKEN_PATTERN = re.compile(r"([A-Za-z0-9+/_-]{16,})={0,2}")
# Excludes separator lines and placeholders such as "xxxx", which are neither words nor keys.
_MIN_DISTINCT_CHARACTERS = 7
_SPANS_SCHEMA = "array<struct<kind string, start int, end int, value_start int>>"


def find_secrets(text: str, model: RandomnessModel, min_bits: float) -> list[tuple]:
    """Return ``(kind, start, end, value_start)`` for each secret, ordered by start, then kind."""
    tokens = list(_TOKEN_PATTERN.finditer(text))
    # Access keys and hex secrets are long enough to always fall within a token match.
    search_ranges = dict.fromkeys(
        BASE_SECRET_PATTERNS, [token.span() for token in tokens]
    )
    search_ranges["assign"] = [(0, len(text))] if _has_secret_keyword(text) else []
    spans = [
        (kind, *match.span(), match.start("value"))
        for kind, (pattern, min_length) in BASE_SECRET_PATTERNS.items()
        for start, end in search_ranges[kind]
        for match in pattern.finditer(text, start, end)
        if len(match["value"]) >= min_length
    ]
    matched_ranges = {(value_start, end) for _, _, end, value_start in spans}
    spans += [
        (RANDOM, *match.span(), match.start())
        for match in tokens
        if match.span() not in matched_ranges
        and len(set(match[1])) >= _MIN_DISTINCT_CHARACTERS
        and model.bits_per_character(match[1]) >= min_bits
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secrets(
    docs: DataFrame, model: RandomnessModel, min_bits: float = 0.9
) -> DataFrame:
    """Scan each full text and add the ``spans`` of all secrets; null text has none.

    Matches of ``BASE_SECRET_PATTERNS`` are always reported, even if they overlap. Any other token
    of 16 or more characters has kind ``random`` if it scores at least ``min_bits`` per character.
    Each span includes ``value_start``, which for an assignment comes after the keyword.
    """
    return _with_spans(docs, "spans", model, min_bits)


def redact_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = 0.9,
    label: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret value with ``label``. Texts without secrets are unchanged."""
    spans_col = unique_column_name("_spans", docs)
    value_spans = array_sort(
        transform(
            spans_col,
            lambda s: struct(s["value_start"].alias("start"), s["end"].alias("end")),
        )
    )
    redacted = redact_spans(col("text"), value_spans, lambda _: lit(label))
    return (
        _with_spans(docs, spans_col, model, min_bits)
        .withColumn("text", redacted)
        .drop(spans_col)
    )


def fit_corpus_randomness_model(docs: DataFrame) -> RandomnessModel:
    """Fit a randomness model on samples generated from an unlabelled corpus."""
    return fit_randomness_model(bootstrap_samples(docs))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values."""
    docs = corpus.documents(spark, data_dir).select("doc_id", "text")
    return build_span_report(
        scan_secrets(docs, fit_corpus_randomness_model(docs)), BASE_SECRET_PATTERNS
    )


def _has_secret_keyword(text: str) -> bool:
    lowered = text.encode().lower()
    return any(keyword.encode() in lowered for keyword in _SECRET_KEYWORDS)


def _with_spans(
    docs: DataFrame, output_col: str, model: RandomnessModel, min_bits: float
) -> DataFrame:
    find = partial(find_secrets, model=model, min_bits=min_bits)
    text = make_valid_utf8(text_or_empty())
    return with_computed_columns(
        docs, lambda text: (find(text),), f"{output_col} {_SPANS_SCHEMA}", text
    )
