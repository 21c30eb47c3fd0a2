"""Four small source tables covering nulls, ties, duplicates and boundary values.

All accounts, payments, malformed lines and malformed messages are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta

from tallyhouse.schema import PAYMENT_TYPES
from tests.support import (
    HEADER,
    INF,
    NAN,
    timestamp_at,
    make_change_record,
    make_csv_line,
    payload,
    transfer,
)

# The last two sort differently by UTF-8 bytes than by UTF-16 code units.
EDGE_CASE_NAMES = [
    "",
    " C1",
    "c1",
    "null",
    "m5",
    'C1,"x"',
    "Zo\xeb",
    "Zoe\u0308",
    "\uff21",
    "\U0001f600",
]
NAMES = [*[f"C{n}" for n in range(1, 14)] * 3, "M1", "M2", *EDGE_CASE_NAMES]
TYPES = [
    *PAYMENT_TYPES,
    *["TRANSFER"] * 7,
    *["CASH_OUT"] * 3,
    "CASH-IN",
    "transfer",
    "",
]
AMOUNTS = [
    *[100.0, 150_000.0] * 4,
    0.0,
    -0.0,
    -5.25,
    0.01,
    200_000.0,
    200_000.01,
    NAN,
    INF,
    -INF,
]
FLAGS = [*[0] * 8, 1, 1, 2, -1]
TIMES = [
    *[timestamp_at(days=13, hours=17, minutes=m) for m in (0, 30, 60, 1440, 1470, 1500)]
    * 3,
    *[
        timestamp_at(days=13, hours=17, seconds=s)
        for s in (1, 1801, 3599, 3601, 86_399, 86_401)
    ],
    timestamp_at(),
    timestamp_at(seconds=-1),
    timestamp_at(days=20, hours=6),
    # A timestamp in a DST gap, and one before the Unix epoch.
    datetime(2023, 3, 12, 2, 30),
    datetime(1969, 12, 31, 23, 59, 59),
]
COMPROMISED_MERCHANT_ROWS = [
    transfer("C20", "M1", type="PAYMENT", transactionID=701),
    transfer(
        "C20",
        "M2",
        type="PAYMENT",
        transactionID=702,
        timestamp=timestamp_at(seconds=-1),
    ),
    transfer(
        "C20", "C2", isFraud=1, transactionID=703, timestamp=timestamp_at(hours=168)
    ),
]

BAD_LINES = [
    "",
    " ",
    HEADER,
    "1,2,3",
    "," * 12,
    make_csv_line() + ",",
    make_csv_line().replace(",", ";"),
    ",".join(f'"{field}"' for field in make_csv_line(type="", step="").split(",")),
    *[
        make_csv_line(transactionID=text)
        for text in (2**63, 2**63 - 1, -(2**63), "+1", " 1")
    ],
    *[make_csv_line(step=text) for text in ("٣", "-", "-0", "1.0", "007", "0" * 30)],
    *[make_csv_line(amount=text) for text in ("1e999", "2.75E7", "1e-3", "NaN")],
    *[make_csv_line(oldbalanceOrg=text) for text in (".5", "5.", "1d", '"1,5"')],
    *[
        make_csv_line(timestamp=text)
        for text in (
            "2023-02-29 00:00:00",
            "2024-02-29 23:59:59",
            "2023-06-31 00:00:00",
            "2023-07-01 24:00:00",
            "2023-07-01 00:00:60",
            "2023-07-01T00:00:00",
            "2023-07-01",
        )
    ],
    make_csv_line(nameDest='"' + 'x,""' * 5000 + '"'),
]

BAD_PAYLOADS = [
    b"",
    b"null",
    b"[1]",
    b'"text"',
    b"{}",
    payload()[:-1],
    payload() + b" {}",
    payload(nameOrig="Zo@").replace(b"@", b"\xeb"),
    b" " + payload(extra={"step": "nested"}) + b"\n",
    *[payload(transactionID=value) for value in ("1", 1.0, 2**63, -(2**63), True)],
    *[payload(amount=value) for value in ("1.5", 7, 10**30, [1])],
    *[payload(timestamp=value) for value in (1688169600, "2023-07-01T00:00:00", "")],
    payload(nameDest=5, isFraud="no"),
]


def tables() -> dict[str, list[dict]]:
    """Generate deterministic rows for each source table."""
    rng = random.Random(1)
    raw = transactions(rng, 700)
    loads = [
        make_change_record(n, rng.randint(1, 3), **row)
        for n, row in enumerate(transactions(rng, 250))
    ]
    return {
        "raw_transactions": raw + COMPROMISED_MERCHANT_ROWS,
        "transaction_loads": loads,
        "csv_lines": _generate_lines(rng),
        "topic_messages": _generate_deliveries(rng, transactions(rng, 350) + raw[:50]),
    }


def transactions(rng: random.Random, count: int) -> list[dict]:
    """Generate skewed transactions with hot sender and recipient keys and many duplicate rows."""

    def sample_value(values, hot_key=None):
        if hot_key is not None and rng.random() < 1 / 3:
            return hot_key
        return None if rng.random() < 0.04 else rng.choice(values)

    def make_row():
        return {
            "transactionID": sample_value([*range(-3, 700), 2**63 - 1, -(2**63)]),
            "step": sample_value(
                [0, 1, 168, 169, 330, 331, 354, 504, 505, 672, 673, 744, 745, 9999]
            ),
            "type": sample_value(TYPES),
            "amount": sample_value([*AMOUNTS, round(rng.expovariate(1e-5), 2)]),
            "nameOrig": sample_value(NAMES, "C1"),
            "oldbalanceOrg": sample_value(AMOUNTS),
            "newbalanceOrig": sample_value(AMOUNTS),
            "nameDest": sample_value(NAMES, "C2"),
            "oldbalanceDest": sample_value(AMOUNTS),
            "newbalanceDest": sample_value(AMOUNTS),
            "isFraud": sample_value(FLAGS),
            "isFlaggedFraud": sample_value(FLAGS),
            "timestamp": sample_value(TIMES),
        }

    rows = [make_row() for _ in range(count)]
    rows += rng.choices(rows, k=count // 20) + rows[:1] * (count // 4)
    rng.shuffle(rows)
    return rows


def _generate_lines(rng: random.Random) -> list[dict]:
    def maybe_quote(value):
        needs_quotes = isinstance(value, str) and ("," in value or rng.random() < 0.1)
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    data_lines = [
        make_csv_line(**{k: maybe_quote(v) for k, v in row.items()})
        for row in transactions(rng, 200)
    ]
    files = {
        "a.csv": [HEADER, *data_lines[:20], *BAD_LINES, *data_lines[20:150]],
        "b.csv": [HEADER.lower(), *data_lines[150:]],
        "no header.csv": [make_csv_line(), make_csv_line(step=2)],
        "header only.csv": [HEADER],
        "sound.csv": [HEADER, make_csv_line(), ""],
        "c.CSV": [HEADER, make_csv_line()],
        "d.csv.tmp": [HEADER, "1,2"],
    }
    lines = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, content in files.items()
        for line_no, text in enumerate(content, start=1)
    ]
    rng.shuffle(lines)
    return lines


def _generate_deliveries(rng: random.Random, rows: list[dict]) -> list[dict]:
    def serialize(row):
        fields = [
            (key, value)
            for key, value in row.items()
            if not isinstance(value, float)
            or math.isfinite(value)
            or rng.random() < 0.1
        ]
        if rng.random() < 0.1:
            rng.shuffle(fields)
        return json.dumps(
            dict(fields), default=str, ensure_ascii=rng.random() < 0.5
        ).encode()

    delays = [timedelta(seconds=s) for s in (-5, 0, 60, 61, 2400, 2401, 200_000)]
    messages = [
        ((row["timestamp"] or timestamp_at()) + rng.choice(delays), serialize(row))
        for row in rows
    ]
    messages += [(timestamp_at(days=14), body) for body in BAD_PAYLOADS]
    deliveries = [
        {"message_id": message_id, "publish_time": publish_time, "payload": body}
        for message_id, (publish_time, body) in enumerate(messages, start=-2)
    ]
    deliveries += rng.choices(deliveries, k=40) + deliveries[:1] * 200
    rng.shuffle(deliveries)
    return deliveries
