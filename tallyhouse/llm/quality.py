"""Document-level quality rules and host-level filtering by failure rate."""

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    var_samp,
    when,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.batches import with_computed_columns
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.rows import look_up
from tallyhouse.storage.scratch import materialize

# Failure predicates. Base rules reject the document; all rules count toward the host failure rate.
BASE_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = {
    "symbol_heavy": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 12 * n_words",
}

_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
_REPEAT_WINDOW = 5
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Bounds on prior strength, in pseudo-documents. The maximum applies when host rates do not vary.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its mean and strength in pseudo-documents."""

    mean: float
    strength: float

    def shrunk_rate(self, n_failed: Column, n_docs: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def measure(text: bytes) -> tuple[int, ...]:
    """Count words, word code points, symbols, duplicate lines, repeated words and lines."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
        len(lines),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior on failure rates from per-host ``n_docs`` and ``n_failed`` counts.

    Uses the method of moments on the variance in excess of sampling noise (Kleinman, 1973).
    Hosts are weighted equally so that one very large host cannot dominate the prior.
    """
    rate = col("n_failed") / col("n_docs")
    moments = avg(rate), var_samp(rate), avg(1 / col("n_docs"))
    mean, variance, mean_inverse_size = host_counts.agg(*moments).first()
    if not variance or mean_inverse_size == 1:
        return BetaPrior(mean or 0.0, _STRONGEST_PRIOR)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _STRONGEST_PRIOR
    return BetaPrior(mean, min(max(strength, _WEAKEST_PRIOR), _STRONGEST_PRIOR))


def compute_host_failure_rates(rule_results: DataFrame, host_col: str) -> DataFrame:
    """Return ``n_docs``, ``n_failed`` and the smoothed ``failure_rate`` for each host ``key``."""
    counts = rule_results.groupBy(col(host_col).alias("key")).agg(
        count("*").alias("n_docs"), count_if(size("failed_rules") > 0).alias("n_failed")
    )
    host_counts = materialize(counts.filter(col("key").isNotNull()))
    rate = fit_prior(host_counts).shrunk_rate(col("n_failed"), col("n_docs"))
    return host_counts.withColumn("failure_rate", rate)


def evaluate_quality(
    docs: DataFrame,
    host_col: str = "source",
    max_failure_rate: float = 0.5,
    host_rules: Mapping[str, str] = HOST_RULES,
) -> DataFrame:
    """Apply the quality rules and return one result row per document, without its text.

    Output columns are ``doc_id``, ``host``, the metrics, ``failed_rules``, ``base_failed``,
    ``host_failure_rate`` and ``kept``. A document is rejected if it fails a base rule or its host's
    smoothed failure rate is strictly above ``max_failure_rate``. Null text has no words and fails
    as too short. Documents with a null host are filtered by the base rules only.
    """
    texts = docs.select(
        "doc_id",
        col(host_col).cast("string").alias("host"),
        text_or_empty().alias("text"),
    )
    metrics_schema = ", ".join(f"{name} long" for name in _METRICS)
    metrics = with_computed_columns(
        texts, measure, metrics_schema, col("text").cast("binary")
    ).drop("text")
    failures = [
        when(expr(rule), name) for name, rule in {**BASE_RULES, **host_rules}.items()
    ]
    rule_results = materialize(
        metrics.withColumn("failed_rules", array_compact(array(*failures)))
    )
    joined, lookup_col = look_up(
        rule_results,
        col("host"),
        compute_host_failure_rates(rule_results, "host"),
        ["doc_id"],
    )
    base_failed = arrays_overlap("failed_rules", lit(list(BASE_RULES)))
    rate = col(lookup_col)["failure_rate"]
    is_kept = ~base_failed & (rate.isNull() | (rate <= max_failure_rate))
    result_columns = {
        "base_failed": base_failed,
        "host_failure_rate": rate,
        "kept": is_kept,
    }
    return joined.withColumns(result_columns).drop(lookup_col)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and whether it passes the document and host checks."""
    results = evaluate_quality(corpus.documents(spark, data_dir))
    return results.select(
        "doc_id", *_METRICS[:5], "base_failed", "kept", "host_failure_rate"
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by n-grams that occur more than once in the text."""
    ngrams = list(zip(*[words[offset:] for offset in range(_REPEAT_WINDOW)]))
    if len(set(ngrams)) == len(ngrams):
        return 0
    counts = Counter(ngrams)
    n_covered = 0
    covered_end = 0
    for start, ngram in enumerate(ngrams):
        if counts[ngram] > 1:
            n_covered += start + _REPEAT_WINDOW - max(start, covered_end)
            covered_end = start + _REPEAT_WINDOW
    return n_covered
