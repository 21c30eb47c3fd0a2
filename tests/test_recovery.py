"""Dead-letter replay either recovers the original transaction exactly or skips the message."""

import json

from tallyhouse.schema import RAW_FIELDS
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.streaming.ingest import Ingest
from tallyhouse.streaming.recovery import dead_letter_replay, replay_dead_letters
from tests.support import (
    NAN,
    START,
    assert_same_rows,
    make_delivery,
    payload,
    make_transaction,
    write_data_dir,
    write_table,
)

# Synthetic malformed payloads, with their error reason and expected field values after repair.
JSON_LIKE_TEXT = '"isFraud": true, "step": NaN,'
RECOVERABLE_CASES = [
    (
        payload(nameDest="caf@").replace(b"@", b"\xe9"),
        "bad_encoding",
        {"nameDest": "café"},
    ),
    (json.dumps(payload(step="1").decode()).encode(), "not_object", {}),
    (b" [" + payload() + b"]\n", "not_object", {}),
    (payload(amount=NAN, type=NAN), "not_json", {"amount": None, "type": None}),
    (payload(amount="2.5e3", step=1.0), "wrong_type", {"amount": 2500.0}),
    (payload(isFraud=True, isFlaggedFraud=False), "wrong_type", {"isFraud": 1}),
    (
        payload(isFraud="0", nameOrig=JSON_LIKE_TEXT),
        "wrong_type",
        {"nameOrig": JSON_LIKE_TEXT},
    ),
]
UNRECOVERABLE_PAYLOADS = [
    b"",
    b"heartbeat",
    b"[]",
    payload()[:-9],
    b"[" + payload() + b"," + payload() + b"]",
    json.dumps(payload().decode()).encode() + b" and more",
    *[payload(step=value) for value in (1.5, "one", True)],
    payload(transactionID=9007199254740992.0),
    payload(timestamp=1688169600),
]


def test_replays_only_recoverable_dead_letters(spark, tmp_path):
    payloads = [
        *[raw_payload for raw_payload, *_ in RECOVERABLE_CASES],
        *UNRECOVERABLE_PAYLOADS,
        payload(),
    ]
    deliveries = [
        make_delivery(message_id) | {"payload": raw_payload}
        for message_id, raw_payload in enumerate(payloads)
    ]
    recovered_df = dead_letter_replay(
        spark, write_data_dir(tmp_path, topic_messages=deliveries)
    )
    assert recovered_df.columns == ["message_id", "publish_time", "fault", *RAW_FIELDS]
    expected = [
        (
            message_id,
            START,
            fault,
            *make_transaction(timestamp=str(START), **overrides).values(),
        )
        for message_id, (_, fault, overrides) in enumerate(RECOVERABLE_CASES)
    ]
    assert_same_rows(recovered_df, expected)


def test_dead_letters_are_replayed_exactly_once(
    spark, warehouse, tmp_path, despite_stops
):
    def consume_and_replay():
        Ingest(FolderTopic(spark, str(tmp_path / "topic")), warehouse).run()
        return replay_dead_letters(warehouse).select("message_id")

    write_table(
        tmp_path / "topic" / "a.parquet", "topic_messages", [make_delivery(1, step="1")]
    )
    assert_same_rows(consume_and_replay(), [(1,)])
    write_table(
        tmp_path / "topic" / "b.parquet", "topic_messages", [make_delivery(2, step="1")]
    )
    assert_same_rows(despite_stops(warehouse, consume_and_replay), [(1,), (2,)])
