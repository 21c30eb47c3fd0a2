"""Tests for export line parsing against a pure-Python reference parser."""

import csv
import math
import random
import re
from datetime import datetime

import pytest

from tallyhouse.schema import MESSAGE_SCHEMA, RAW_SCHEMA
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.lines import is_fast_path_line, parse_lines
from tests.support import make_csv_line

# Synthetic test values, both valid and deliberately malformed.
SAMPLE_VALUES_BY_TYPE = {
    "bigint": [
        "",
        "-0",
        "007",
        "9" * 18,
        "9" * 19,
        str(2**63 - 1),
        "+1",
        "1 ",
        "1.0",
        "x",
    ],
    "double": [
        "",
        "-0.0",
        "0." + "3" * 40,
        "1e99",
        "1E+308",
        "1e309",
        "1e-400",
        "1.",
        "NaN",
        "1f",
    ],
    "string": [
        *["", " ", " a ", "\t", "#", "\\", "a\\", "null", "\\N"],
        *["a,b", 'a"b', "é\U0001f600\x85"],
    ],
    "timestamp_ntz": [
        *[
            f"{year}-02-29 00:00:00"
            for year in ("0000", "0004", "1900", "2000", "2023")
        ],
        *[
            f"2023-{month:02}-{day} 23:59:59"
            for month in range(14)
            for day in (30, 31, 32)
        ],
        *["", "1582-10-10 00:00:00", "2023-03-12 02:30:00", "2023-07-01 00:60:00"],
    ],
}


def random_line(rng):
    raw_fields = make_csv_line().split(",")
    for position in rng.sample(range(13), rng.choice([1, 1, 2])):
        raw_fields[position] = rng.choice(
            SAMPLE_VALUES_BY_TYPE[RAW_SCHEMA[position].dataType.simpleString()]
        )
    raw_fields = (raw_fields * 2)[: rng.choice([*[13] * 20, 12, 14])]
    for position, text in enumerate(raw_fields):
        if re.search('[,"]', text) or rng.random() < 0.3:
            raw_fields[position] = '"' + text.replace('"', '""') + '"'
    return ",".join(raw_fields)


def parse_value(text, data_type):
    if data_type == "bigint" and re.fullmatch(r"-?[0-9]+", text):
        return int(text) if -(2**63) <= int(text) < 2**63 else None
    if data_type == "double" and re.fullmatch(
        r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?", text
    ):
        return float(text) if math.isfinite(float(text)) else None
    if data_type == "timestamp_ntz":
        try:
            return datetime.fromisoformat(text)
        except ValueError:
            return None
    return text if data_type == "string" else None


def parse_line(line, schema, allow_empty):
    (raw_fields,) = csv.reader([line])
    if len(raw_fields) != len(schema):
        return "field_count", None
    values = [
        parse_value(text, field.dataType.simpleString())
        for text, field in zip(raw_fields, schema)
    ]
    for name, text, value in zip(schema.names, raw_fields, values):
        if value is None and (text or not allow_empty):
            return "bad_value", name
    return values


@pytest.mark.parametrize(
    ("schema", "allow_empty"), [(RAW_SCHEMA, True), (MESSAGE_SCHEMA, False)]
)
def test_fast_path_and_fallback_match_reference_parser(spark, schema, allow_empty):
    rng = random.Random(2)
    lines_df = create_small_dataframe(
        spark, [(random_line(rng),) for _ in range(6000)], "line_text string"
    )
    parsed_df = parse_lines(lines_df, schema, allow_empty).withColumn(
        "plain", is_fast_path_line(schema)
    )
    rows = parsed_df.toArrow().to_pylist()
    for row in rows:
        values = [row[name] for name in schema.names]
        actual = (row["reason"], row["bad_field"]) if row["reason"] else values
        assert actual == parse_line(row["line_text"], schema, allow_empty), row[
            "line_text"
        ]
    assert {row["plain"] for row in rows if not row["reason"]} == {True, False}


def test_unicode_characters_are_preserved_in_names(spark):
    code_points = [code for code in range(0x10100) if not 0xD800 <= code <= 0xDFFF]
    names = [
        f"{chr(code)}x{chr(code)}" for code in code_points if chr(code) not in ',"'
    ]
    rows = [
        (name, make_csv_line(nameOrig=name, nameDest=f'"{name}"')) for name in names
    ]
    parsed_df = parse_lines(
        create_small_dataframe(spark, rows, "name string, line_text string")
    )
    round_trip_condition = "reason IS NULL AND nameOrig <=> name AND nameDest <=> name"
    assert (
        parsed_df.filter(f"NOT ({round_trip_condition})").select("name").collect() == []
    )
