"""Tests for timestamp, numeric and CSV parsing column expressions."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, transform
from pyspark.sql.types import DoubleType, LongType, TimestampNTZType

from tallyhouse.functions.clock import HOUR, floor_time, periods_since
from tallyhouse.functions.text import parse_as, split_fields, unquote
from tallyhouse.functions.values import finite_total, flag_label, is_finite, is_merchant
from tallyhouse.session import create_small_dataframe
from tests.support import INF, NAN, START, timestamp_at, collect_rows


@pytest.fixture
def check(spark):
    def check_cases(expression, data_type, cases):
        input_df = create_small_dataframe(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        assert [
            value for (value,) in collect_rows(input_df.select(expression))
        ] == list(cases.values())

    return check_cases


def test_flag_label_maps_only_zero_and_one(check):
    check(
        flag_label("x"),
        "bigint",
        {0: "Not Fraud", 1: "Fraud", 2: None, -1: None, None: None},
    )


def test_null_nan_and_infinity_are_not_finite(check):
    cases = {-1e308: True, 0.0: True, None: False, NAN: False, INF: False, -INF: False}
    check(is_finite("x"), "double", cases)


def test_finite_total_is_zero_without_finite_values(spark):
    df = create_small_dataframe(spark, [(None,), (NAN,), (INF,)], "x double")
    assert collect_rows(df.agg(finite_total("x"))) == [(0.0,)]


def test_is_merchant_requires_uppercase_m_prefix(check):
    check(
        is_merchant("x"), "string", {"M1": True, "m1": False, " M1": False, None: False}
    )


def test_floor_time_uses_wall_clock_time(check):
    cases = {
        datetime(2023, 3, 12, 2, 39, 59): datetime(2023, 3, 12, 2, 30),
        datetime(1969, 12, 31, 23, 59): datetime(1969, 12, 31, 23, 50),
        START: START,
        None: None,
    }
    check(floor_time("x", timedelta(minutes=10)), "timestamp_ntz", cases)


def test_periods_since_rounds_down_before_and_after_origin(check):
    cases = {
        timestamp_at(seconds=3599): 0,
        timestamp_at(hours=1): 1,
        timestamp_at(seconds=-1): -1,
        timestamp_at(hours=-1): -1,
    }
    check(periods_since(START, "x", HOUR), "timestamp_ntz", cases)


def test_split_and_unquote_preserve_field_contents(check):
    cases = {
        "a,, b ,": ["a", "", " b ", ""],
        '"a,b","","say ""hi""",c': ["a,b", "", 'say "hi"', "c"],
        '"' + '""' * 50_000 + '"': ['"' * 50_000],
    }
    check(transform(split_fields(col("x")), unquote), "string", cases)


def test_parse_as_long_requires_ascii_integer_within_64_bits(check):
    valid = {"-007": -7, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    invalid = dict.fromkeys([str(2**63), "+1", " 1", "1\n", "1.0", "1e3", "٣", "-", ""])
    check(parse_as("x", LongType()), "string", valid | invalid)


def test_parse_as_double_requires_finite_decimal(check):
    invalid = dict.fromkeys(
        ["1e999", "NaN", "Infinity", ".5", "5.", "1d", "0x10", "1,5", "1 "]
    )
    check(
        parse_as("x", DoubleType()), "string", {"-3": -3.0, "2.75E7": 2.75e7} | invalid
    )


def test_parse_as_timestamp_requires_valid_datetime_in_exact_format(check):
    valid = {"2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59)}
    invalid = [
        "2023-02-29 00:00:00",
        "2023-07-01 24:00:00",
        "2023-07-01T00:00:00",
        "2023-07-01",
    ]
    check(parse_as("x", TimestampNTZType()), "string", valid | dict.fromkeys(invalid))
