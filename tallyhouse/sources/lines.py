"""Parse and validate the export format: one transaction per CSV line.

Spark's CSV parser accepts input the format forbids, converts empty strings to null and does not
report which field failed. It is therefore used only as a fast path for lines that a regex proves
well formed, which is nearly all of them. The rest use a slower but exact field-by-field parser.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    get,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.functions.text import parse_as, split_fields, unquote
from tallyhouse.functions.values import given
from tallyhouse.schema import RAW_SCHEMA

REJECT_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("reason", StringType()),
        StructField("bad_field", StringType()),
        StructField("n_fields", LongType()),
        StructField("line_text", StringType()),
    ]
)

# Values guaranteed to parse: numbers that cannot overflow, dates that are valid in every year,
# and strings without commas, quotes, control characters or U+FFFF, at which Spark's parser stops.
_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_FAST_PATH_VALUE_PATTERNS = {
    LongType(): r"-?+[0-9]{1,18}+",
    DoubleType(): r"-?+[0-9]{1,18}+(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]{1,2}+)?+",
    StringType(): r'[^,"\x00-\x1f\x{ffff}]++',
    TimestampNTZType(): (
        rf"[1-9][0-9]{{3}}-(?:{_MONTH_DAY_PATTERN}) (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    ),
}


class InvalidLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed."""


def is_fast_path_line(schema: StructType = RAW_SCHEMA) -> Column:
    """Check ``line_text`` with a cheap regex that matches most valid lines and no invalid ones."""
    value_patterns = [_FAST_PATH_VALUE_PATTERNS[field.dataType] for field in schema]
    line_pattern = ",".join(f'(?:{pattern}|"{pattern}")' for pattern in value_patterns)
    return col("line_text").rlike(rf"\A{line_pattern}\z")


def parse_lines(
    lines: DataFrame, schema: StructType = RAW_SCHEMA, allow_empty: bool = True
) -> DataFrame:
    """Parse ``line_text`` into the schema's fields by position and add validation columns.

    ``reason`` is null for a valid line, ``field_count`` if ``n_fields`` is wrong, and otherwise
    ``bad_value``, with the first invalid field in ``bad_field``. An empty number or timestamp is
    null if ``allow_empty`` is set, and invalid otherwise.
    """
    reason = when(col("n_fields") != len(schema), "field_count")
    reason = reason.when(isnotnull("bad_field"), "bad_value").alias("reason")
    # The inline generator ensures each line is parsed once, however many fields and filters use it.
    parsed_df = lines.select("*", inline(array(_parsed_line(schema, allow_empty))))
    return parsed_df.select(*lines.columns, "values.*", "n_fields", "bad_field", reason)


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that passed validation."""
    return parsed_df.filter(col("reason").isNull())


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed lines that failed validation, with ``REJECT_SCHEMA``."""
    return parsed_df.filter(col("reason").isNotNull()).select(*REJECT_SCHEMA.names)


def fail_on_rejects(rejects: DataFrame) -> None:
    """Raise ``InvalidLineError`` for the first rejected line, if there is one."""
    if first := rejects.orderBy("file_name", "line_no").first():
        error = (
            f"unreadable {first.bad_field}"
            if first.bad_field
            else f"{first.n_fields} fields"
        )
        raise InvalidLineError(f"{first.file_name}, line {first.line_no}: {error}")


@cache
def _parsed_line(schema: StructType, allow_empty: bool) -> Column:
    def parse_fields(raw_fields: Column) -> Column:
        values, field_errors = [], []
        for position, field in enumerate(schema):
            text = get(raw_fields, position)
            value = parse_as(text, field.dataType)
            is_invalid = (
                value.isNull() & (text != "") if allow_empty else value.isNull()
            )
            values.append(value.alias(field.name))
            field_errors.append(when(is_invalid, field.name))
        bad_field = when(size(raw_fields) == len(schema), coalesce(*field_errors))
        return _parse_result_struct(struct(*values), size(raw_fields), bad_field)

    line = col("line_text")
    values = from_csv(line, schema.toDDL(), {"escape": '"', "mode": "FAILFAST"})
    fast_path = _parse_result_struct(values, lit(len(schema)), lit(None))
    slow_path = given(transform(split_fields(line), unquote), parse_fields)
    return when(is_fast_path_line(schema), fast_path).otherwise(slow_path)


def _parse_result_struct(values: Column, n_fields: Column, bad_field: Column) -> Column:
    return struct(
        values.alias("values"),
        n_fields.cast("long").alias("n_fields"),
        bad_field.cast("string").alias("bad_field"),
    )
