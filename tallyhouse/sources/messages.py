"""Encode and decode the message format: one transaction per UTF-8 JSON object.

``from_json`` coerces values the format forbids, such as a number in a name field. It is therefore
used only as a fast path for payloads that a regex proves well formed, which is nearly all of them.
The rest are parsed into Spark's variant type, which is slower but preserves each value's JSON type.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    is_valid_utf8,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.outsized_json import shrink_to_parser_limits
from tallyhouse.functions.text import parse_as
from tallyhouse.functions.values import given
from tallyhouse.schema import MESSAGE_SCHEMA, RAW_FIELDS

VALIDATION_FIELDS = (
    StructField("reason", StringType()),
    StructField("bad_field", StringType()),
)

# Values guaranteed to match their type: numbers that cannot overflow and unescaped ASCII strings.
_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,17}+)"
_FAST_PATH_VALUE_PATTERNS = {
    LongType(): _INTEGER_PATTERN,
    DoubleType(): _INTEGER_PATTERN + r"(?:\.[0-9]{1,30}+)?+(?:[eE][+-]?+[0-9]{1,2}+)?+",
    StringType(): r'"[ !#-\[\]-~]*+"',
}
_FAST_PATH_FIELDS_PATTERN = ", ?+".join(
    f'"{field.name}": ?+(?:{_FAST_PATH_VALUE_PATTERNS[field.dataType]}|null)'
    for field in MESSAGE_SCHEMA
)
_FAST_PATH_MESSAGE_PATTERN = rf"\A\{{{_FAST_PATH_FIELDS_PATTERN}\}}\z"

_VARIANT_SCHEMA = "struct<" + ", ".join(f"{name}: variant" for name in RAW_FIELDS) + ">"


def encode_payload() -> Column:
    """Serialize a row's 13 transaction fields as a binary JSON payload."""
    return to_json(struct(*RAW_FIELDS), {"ignoreNullFields": "false"}).cast("binary")


def decode_payloads(deliveries: DataFrame) -> DataFrame:
    """Decode each ``payload`` into the 13 transaction fields and add validation columns.

    ``reason`` is null for a valid message. Otherwise it is ``bad_encoding``, ``not_json``,
    ``not_object`` or ``wrong_type``. For ``wrong_type``, ``bad_field`` names the first mistyped
    field. Missing keys become null and unknown keys are ignored. An object with duplicate
    top-level keys is reported as ``not_json``.
    """
    # The inline generator ensures a payload is parsed once, however many fields and filters use it.
    return deliveries.select("*", inline(array(_decoded_payload())))


def may_hold(word: str) -> Column:
    """Build a cheap prefilter for payloads with a string value equal to the plain ASCII ``word``.

    False positives are possible, but false negatives are not.
    """
    text = col("payload").cast("string")
    return text.contains(word) | text.contains("\\u00")


def valid_messages(decoded_df: DataFrame) -> DataFrame:
    """Return the valid decoded messages, without the payload and validation columns."""
    return decoded_df.filter(col("reason").isNull()).drop(
        "payload", "reason", "bad_field"
    )


def event_time() -> Column:
    """Return the payment's event time, or null if its timestamp string cannot be parsed."""
    return parse_as("timestamp", TimestampNTZType())


def message_transactions(decoded_df: DataFrame) -> DataFrame:
    """Convert valid messages to raw transactions, with the event time as their ``timestamp``."""
    return valid_messages(decoded_df).withColumn("timestamp", event_time())


@cache
def _decoded_payload() -> Column:
    text = col("payload").cast("string")
    fast_path = from_json(text, StructType([*MESSAGE_SCHEMA, *VALIDATION_FIELDS]))
    return when(text.rlike(_FAST_PATH_MESSAGE_PATTERN), fast_path).otherwise(
        given(_parse_json_with_fallback(text), _cast_and_validate)
    )


def _parse_json_with_fallback(text: Column) -> Column:
    """Apply ``_parse_json_object``, shrinking and retrying input that may exceed parser limits."""

    def retry_if_rejected(result: Column) -> Column:
        is_rejected = result["reason"] == "not_json"
        return when(
            is_rejected, given(shrink_to_parser_limits(text), _parse_json_object)
        ).otherwise(result)

    return given(_parse_json_object(text), retry_if_rejected)


def _parse_json_object(text: Column) -> Column:
    """Parse a JSON object into untyped ``members``, or return the ``reason`` parsing failed.

    Spark's parser ignores trailing content after the first JSON value. The text is therefore parsed
    as ``[<text>,<its hash>]``: the hash is a sentinel that is read back only if the text was
    exactly one value.
    """
    sentinel = xxhash64(text)
    wrapped_json = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))

    def validate_and_unwrap(pair: Column) -> Column:
        reason = when(~is_valid_utf8(text), "bad_encoding").when(
            ~try_variant_get(pair, "$[1]", "bigint").eqNullSafe(sentinel), "not_json"
        )
        members = when(reason.isNull(), try_variant_get(pair, "$[0]", _VARIANT_SCHEMA))
        return struct(members.alias("members"), reason.alias("reason"))

    return given(try_parse_json(wrapped_json), validate_and_unwrap)


def _cast_and_validate(opened: Column) -> Column:
    members = opened["members"]
    values = []
    field_errors = []
    for field in MESSAGE_SCHEMA:
        member = members[field.name]
        values.append(member.try_cast(field.dataType).alias(field.name))
        field_errors.append(when(_is_mistyped(member, field), field.name))

    def build_result(bad_field: Column) -> Column:
        reason = when(members.isNull(), coalesce(opened["reason"], lit("not_object")))
        reason = reason.when(bad_field.isNotNull(), "wrong_type")
        return struct(*values, reason.alias("reason"), bad_field.alias("bad_field"))

    return given(coalesce(*field_errors), build_result)


def _is_mistyped(member: Column, field: StructField) -> Column:
    actual_type = schema_of_variant(member)
    if field.dataType != DoubleType():
        return ~actual_type.isin("VOID", field.dataType.simpleString().upper())
    is_number = substring_index(actual_type, "(", 1).isin(
        "VOID", "BIGINT", "DECIMAL", "DOUBLE"
    )
    return ~is_number | (F.abs(member.try_cast("double")) == float("inf"))
