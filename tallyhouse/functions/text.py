"""Parse CSV fields, numbers and timestamps from text.

Spark's casts and CSV reader accept padding, signs, ``NaN`` and partial dates. The export format
does not, so each cast is guarded by a regex for the exact syntax that the format allows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from tallyhouse.functions.values import as_column, is_finite

_TYPE_PATTERNS = {
    LongType(): r"\A-?[0-9]+\z",
    DoubleType(): r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z",
    TimestampNTZType(): r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# One field and its trailing comma. Possessive quantifiers avoid stack overflow on very long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes. Commas inside double quotes are not delimiters."""
    quote_aware_fields = regexp_extract_all(
        concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1
    )
    return when(line.contains('"'), quote_aware_fields).otherwise(split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted CSV field and unescape its doubled quotes."""
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return when(is_quoted, unescaped).otherwise(field)


def parse_as(text: Column | str, data_type: DataType) -> Column:
    """Parse the text as ``data_type``, returning null if it is invalid."""
    text = as_column(text)
    if data_type == StringType():
        return text
    value = when(text.rlike(_TYPE_PATTERNS[data_type]), text.try_cast(data_type))
    return when(is_finite(value), value) if data_type == DoubleType() else value
