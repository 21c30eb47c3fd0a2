"""Helpers for text spans, stored as arrays of structs with ``kind``, ``start`` and ``end``.

Offsets are zero-based code point indices, and ``end`` is exclusive.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sha2,
    shiftright,
    size,
    substring,
    transform,
    when,
)

from tallyhouse.llm.arrays import let, prefix_scan

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def running_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(spans["end"], greatest)


def redact_spans(
    text: Column, spans: Column, label_fn: Callable[[Column], Column]
) -> Column:
    """Replace each span with a label. Overlapping spans are merged under the first one's label.

    ``spans`` must be sorted by start. The text is sliced as fixed-width UTF-32, so offsets can be
    resolved without scanning.
    """

    def build_redacted_text(
        bound_spans: Column, utf32_bytes: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(end - start, lit(0))
            )
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        def redact_segment(span: Column, index: Column) -> Column:
            segment = concat(slice_text(max_ends[index], span["start"]), label_fn(span))
            return when(span["start"] >= max_ends[index], segment)

        suffix = slice_text(
            element_at(max_ends, -1), shiftright(length(utf32_bytes), 2)
        )
        return concat(array_join(transform(bound_spans, redact_segment), ""), suffix)

    def redact_if_needed(bound_spans: Column) -> Column:
        redacted = let(
            encode(make_valid_utf8(text), "UTF-32"),
            lambda utf32_bytes: let(
                running_max_ends(bound_spans),
                lambda max_ends: build_redacted_text(
                    bound_spans, utf32_bytes, max_ends
                ),
            ),
        )
        return when(size(bound_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


def build_span_report(scanned_docs: DataFrame, base_kinds: Iterable[str]) -> DataFrame:
    """Report counts per base kind, a digest of those spans and all ``spans`` for each document."""
    kinds = list(base_kinds)

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return scanned_docs.select(
        "doc_id",
        *[size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
