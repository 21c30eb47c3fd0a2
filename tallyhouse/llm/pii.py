"""Detect and redact personal data (PII) in a single pass using built-in Spark functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    upper,
)

from tallyhouse.llm import corpus
from tallyhouse.llm.arrays import let
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.pii_candidates import (
    BASE_PATTERNS,
    CANDIDATE_GENERATORS,
    generate_candidates,
    find_matches,
    is_valid_base,
)
from tallyhouse.llm.pii_examples import generate_synthetic_examples
from tallyhouse.llm.pii_model import SpanModel, fit_span_model
from tallyhouse.llm.spans import running_max_ends, redact_spans, build_span_report
from tallyhouse.operators.joins import unique_column_name


def scan_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column with the PII found in each full text, sorted by start and then kind.

    Valid email addresses, IP addresses, card numbers and phone numbers are always reported, even if
    they overlap. Candidates accepted by the model are added unless contained in another span. For
    candidates with the same offsets, the kind listed first is kept. A null text has no spans.
    """
    return _with_spans(docs, "spans", model)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span with a placeholder such as ``[EMAIL]``. Texts without PII are unchanged."""
    spans_col = unique_column_name("_spans", docs)

    def build_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    redacted_text = redact_spans(col("text"), col(spans_col), build_placeholder)
    return (
        _with_spans(docs, spans_col, model)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of PII in each document without exposing the values."""
    docs = corpus.documents(spark, data_dir)
    model = fit_span_model(generate_synthetic_examples(spark))
    return build_span_report(scan_personal_data(docs, model), BASE_PATTERNS)


def _with_spans(docs: DataFrame, output_col: str, model: SpanModel) -> DataFrame:
    candidates_col = unique_column_name("_candidates", docs)
    base_spans = F.filter(find_matches(text_or_empty(), BASE_PATTERNS), is_valid_base)
    ranked = concat(
        *[
            transform(group, _span_sort_key)
            for group in (base_spans, model.accepted(candidates_col))
        ]
    )
    spans = let(sort_array(ranked), _drop_contained_spans)
    return (
        docs.withColumn(candidates_col, generate_candidates(text_or_empty()))
        .withColumn(output_col, spans)
        .drop(candidates_col)
    )


def _span_sort_key(span: Column) -> Column:
    """Build a struct that sorts the span after all spans that contain it."""
    rank = array_position(lit([*BASE_PATTERNS, *CANDIDATE_GENERATORS]), span["kind"])
    return struct(
        span["start"].alias("start"),
        (span["start"] - span["end"]).alias("shortness"),
        rank.alias("rank"),
        span["end"].alias("end"),
        span["kind"].alias("kind"),
    )


def _drop_contained_spans(ranked: Column) -> Column:
    def filter_spans(max_ends: Column) -> Column:
        n_base_kinds = len(BASE_PATTERNS)
        return F.filter(
            ranked, lambda s, i: (s["rank"] <= n_base_kinds) | (s["end"] > max_ends[i])
        )

    def select_fields(spans: Column, *names: str) -> Column:
        return transform(
            spans, lambda s: struct(*[s[name].alias(name) for name in names])
        )

    sorted_spans = sort_array(
        select_fields(
            let(running_max_ends(ranked), filter_spans), "start", "rank", "kind", "end"
        )
    )
    return select_fields(sorted_spans, "kind", "start", "end")
