"""Tests for JSON message encoding, decoding and validation, and for topic sources."""

import json
import random
import sys
from datetime import datetime, timezone

import pytest

from tallyhouse.schema import MESSAGE_SCHEMA, RAW_FIELDS
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources.messages import decode_payloads, encode_payload
from tallyhouse.sources.topics import DELIVERY_SCHEMA, kafka_deliveries
from tests.support import NAN, START, payload, collect_rows, make_transaction

# Synthetic edge-case and malformed payloads, with the expected error reason and first bad field.
VALIDATION_CASES = {
    "plain": (payload(), None, None),
    "no keys": (b" {} ", None, None),
    "unknown key": (payload(TransactionID="x"), None, None),
    "whole amount": (payload(amount=10**40), None, None),
    "least id": (payload(transactionID=-(2**63)), None, None),
    "any time text": (payload(timestamp="noon"), None, None),
    "deep nesting": (
        b'{"x": ' + b'[{"a": ' * 1100 + b"1" + b"}]" * 1100 + b"}",
        None,
        None,
    ),
    "long fraction": (b'{"amount": 1.' + b"5" * 1100 + b"}", None, None),
    "long key": (payload(**{"k" * 60_000: 1}), None, None),
    "inner key twice": (b'{"x": {"a": 1, "a": 2}}', None, None),
    "deep and unbalanced": (
        b'{"x": ' + b"[" * 1100 + b"]" * 1099 + b"}}",
        "not_json",
        None,
    ),
    "deep array": (b"[" * 1100 + b"]" * 1100, "not_object", None),
    "deep as step": (
        b'{"step": ' + b"[" * 1100 + b"]" * 1100 + b"}",
        "wrong_type",
        "step",
    ),
    "long id": (
        b'{"transactionID": ' + b"7" * 1100 + b"}",
        "wrong_type",
        "transactionID",
    ),
    "latin-1": (payload(nameOrig="@").replace(b"@", b"\xe9"), "bad_encoding", None),
    "empty": (b"", "not_json", None),
    "cut off": (payload()[:-1], "not_json", None),
    "bare nan": (payload(amount=NAN), "not_json", None),
    "two values": (payload() + b"," + payload(), "not_json", None),
    "closing bracket": (b"{},1]", "not_json", None),
    "single quotes": (b"{'step': 1}", "not_json", None),
    "leading zero": (b'{"step": 01}', "not_json", None),
    "array": (b"[" + payload() + b"]", "not_object", None),
    "null": (b"null", "not_object", None),
    "quoted number": (payload(amount="1.5", isFraud="1"), "wrong_type", "amount"),
    "fraction": (payload(step=1.0), "wrong_type", "step"),
    "boolean": (payload(isFraud=True), "wrong_type", "isFraud"),
    "too large": (payload(transactionID=2**63), "wrong_type", "transactionID"),
    "infinite": (b'{"amount": 1e999}', "wrong_type", "amount"),
    "number as name": (b'{"timestamp": 1, "nameDest": 5}', "wrong_type", "nameDest"),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    cases = [
        (name, raw_payload) for name, (raw_payload, *_) in VALIDATION_CASES.items()
    ]
    decoded_df = decode_payloads(
        create_small_dataframe(spark, cases, "name string, payload binary")
    )
    return {row.name: (row.reason, row.bad_field) for row in decoded_df.collect()}


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_validation_reports_expected_reason_and_field(verdicts, name):
    assert verdicts[name] == VALIDATION_CASES[name][1:]


def test_encode_decode_round_trip_preserves_values(spark):
    messages = [
        make_transaction(timestamp="2023-07-01 00:00:00"),
        make_transaction(timestamp="", type=None, nameOrig='Zoë \U0001f600 "\\\n'),
        make_transaction(timestamp="", nameDest="x" * 40_000, oldbalanceOrg=5e-324),
        make_transaction(timestamp=None, transactionID=2**63 - 1, amount=0.1 + 0.2),
    ]
    rows = [tuple(message.values()) for message in messages]
    encoded_df = create_small_dataframe(spark, rows, MESSAGE_SCHEMA).select(
        encode_payload().alias("payload")
    )
    parsed_items = [
        list(json.loads(raw_payload).items())
        for (raw_payload,) in collect_rows(encoded_df)
    ]
    assert parsed_items == [list(message.items()) for message in messages]
    assert collect_rows(decode_payloads(encoded_df).select(*RAW_FIELDS)) == rows


def test_decodes_fields_in_payload_with_oversized_number(spark):
    raw_payload = payload(amount=0, nameOrig="a[{é").replace(
        b": 0,", b": 2.5" + b"0" * 1100 + b",", 1
    )
    decoded = decode_payloads(
        create_small_dataframe(spark, [(raw_payload,)], "payload binary")
    ).first()
    assert (decoded.reason, decoded.amount, decoded.nameOrig) == (None, 2.5, "a[{é")


def make_corrupted_payload(rng):
    buffer = bytearray(payload(nameOrig="Zo\xeb", amount=12.5e-7, extra=[{"a": None}]))
    buffer = rng.choice([buffer, bytearray(payload())])
    for _ in range(rng.choice([1, 1, 2])):
        start = rng.randrange(len(buffer) + 1)
        noise = rng.choices(
            b'0019.eE+- ",:{}[]\\/n\t\n\0\x7f\xc3\xa9', k=rng.randrange(3)
        )
        buffer[start : start + rng.randrange(3)] = noise
    return bytes(buffer)


def parse_strictly(raw_payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        message = json.loads(raw_payload.decode(), parse_constant=reject_constant)
    except ValueError as error:
        return (
            "bad_encoding" if isinstance(error, UnicodeDecodeError) else "not_json"
        ), None
    if not isinstance(message, dict):
        return "not_object", None
    for field in MESSAGE_SCHEMA:
        value = message.get(field.name)
        matches_type = {
            "string": type(value) is str,
            "bigint": type(value) is int and -(2**63) <= value < 2**63,
            "double": type(value) in (int, float) and abs(value) <= sys.float_info.max,
        }
        if value is not None and not matches_type[field.dataType.simpleString()]:
            return "wrong_type", field.name
    return [message.get(name) for name in RAW_FIELDS]


def test_decoder_matches_python_parser_on_fuzzed_payloads(spark):
    rng = random.Random(4)
    payloads_df = create_small_dataframe(
        spark, [(make_corrupted_payload(rng),) for _ in range(30_000)], "payload binary"
    )
    for row in decode_payloads(payloads_df).toArrow().to_pylist():
        values = [row[name] for name in RAW_FIELDS]
        actual = (row["reason"], row["bad_field"]) if row["reason"] else values
        assert actual == parse_strictly(row["payload"]), row["payload"]


def test_kafka_records_map_to_deliveries_with_unique_ids(spark):
    timestamp = datetime(2023, 7, 1, tzinfo=timezone.utc)
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = create_small_dataframe(
        spark, [(0, 7, timestamp, b"{}"), (1, 7, timestamp, None)], schema
    )
    deliveries_df = kafka_deliveries(records_df)
    assert deliveries_df.schema.simpleString() == DELIVERY_SCHEMA.simpleString()
    assert collect_rows(deliveries_df) == [(7, START, b"{}"), (2**48 + 7, START, b"")]
