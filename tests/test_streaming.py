"""Test that streaming tables are independent of arrival order, batching and restarts."""

import json
import os
import time
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tallyhouse.definitions import load_definition
from tallyhouse.learning.fraud_model import train_fraud_model
from tallyhouse.plans.staging import to_staging
from tallyhouse.plans.star import build_dimensions
from tallyhouse.schema import RAW_FIELDS
from tallyhouse.sketches.watchlist import build_watchlist
from tallyhouse.sources import datasets
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.lines import InvalidLineError
from tallyhouse.sources.topics import FolderTopic
from tallyhouse.storage.layouts import by_id_range
from tallyhouse.streaming import alerts, health, scoring, senders, tables, windows
from tallyhouse.streaming.compaction import compact
from tallyhouse.streaming.ingest import STREAM_TABLE, Ingest, relay
from tallyhouse.streaming.producer import (
    UNPUBLISHABLE_TABLE,
    Producer,
    stream_publish,
    warehouse_topic,
)
from tallyhouse.streaming.runner import Pace
from tallyhouse.streaming.sinks import MergedTable
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_csv_line,
    make_delivery,
    frame,
    create_warehouse,
    read_table,
    collect_rows,
    run_sql,
    precompute_concurrently,
    write_export,
    write_table,
)

ONE_FILE_PER_BATCH = Pace(batch_size=1)


def keep_deliveries(topic, warehouse, pace):
    consumer = Ingest(topic, warehouse)
    consumer.run(pace)
    return consumer.table.read()


CONSUMERS = {
    "stream_closed_windows": windows.keep_closed_windows,
    "stream_transfer_cashout": alerts.keep_cash_out_pairs,
    "stream_health": health.keep_health,
    "stream_hourly_totals": windows.keep_hourly_totals,
    "stream_recipient_bursts": windows.keep_recipient_bursts,
    "stream_append": keep_deliveries,
    "stream_dedupe": tables.keep_messages,
    "stream_upsert": tables.keep_latest,
    "stream_fact_append": tables.keep_facts,
    "stream_sender_sessions": senders.keep_sessions,
    "stream_sender_state": senders.keep_sender_state,
    "stream_fraud_alerts": alerts.keep_alerts,
}
TABLES = {
    "stream_append": STREAM_TABLE,
    "stream_dedupe": tables.MESSAGES_TABLE,
    "stream_upsert": tables.LATEST.name,
    "stream_fact_append": tables.FACT_TABLE,
}


def write_delivery_file(topic_dir, *deliveries):
    """Write deliveries to a file with the latest mtime, as Spark orders files by mtime in ms."""
    latest_mtime_ns = max(
        (file.stat().st_mtime_ns for file in topic_dir.glob("*.parquet")), default=0
    )
    mtime_ns = max(time.time_ns(), latest_mtime_ns + 1_000_000)
    file = topic_dir / f"{mtime_ns}.parquet"
    write_table(file, "topic_messages", deliveries)
    os.utime(file, ns=(mtime_ns, mtime_ns))


def collect_transaction_ids(df):
    return sorted(row.transactionID for row in df.collect())


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir, tmp_path_factory, despite_stops):
    raw_df = datasets.raw_transactions(spark, awkward_dir)
    deliveries = read_table(awkward_dir, "topic_messages")
    lookups = {
        "stream_fact_append": [build_dimensions(to_staging(raw_df))],
        "stream_fraud_alerts": [build_watchlist(raw_df)],
    }

    def run_consumer(name):
        base_dir = tmp_path_factory.mktemp(name)
        for part in range(2):
            write_delivery_file(base_dir / "topic", *deliveries[part::3])
        topic = FolderTopic(spark, str(base_dir / "topic"))
        warehouse = create_warehouse(spark, base_dir)
        arguments = [topic, warehouse, *lookups.get(name, []), ONE_FILE_PER_BATCH]
        despite_stops(warehouse, lambda: CONSUMERS[name](*arguments))
        write_delivery_file(base_dir / "topic", *deliveries[2::3])
        result_df = despite_stops(warehouse, lambda: CONSUMERS[name](*arguments))
        return result_df, spark.table(warehouse.qualified(TABLES.get(name, name)))

    yield from precompute_concurrently(request, run_consumer)


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic.create(spark, str(tmp_path / "topic"))


@pytest.fixture
def exports(spark, tmp_path):
    exports_dir = tmp_path / "exports"
    write_export(
        exports_dir / "a.csv", *[make_csv_line(transactionID=n) for n in (1, 2, "", 3)]
    )
    write_export(
        exports_dir / "b.csv", *[make_csv_line(transactionID=n) for n in (4, 4)]
    )
    return Exports(spark, str(exports_dir))


def test_published_payloads_match_source_lines(spark, awkward_dir):
    published = stream_publish(spark, awkward_dir).collect()
    messages = [json.loads(row.payload) for row in published]
    assert {tuple(message) for message in messages} == {RAW_FIELDS}
    _, expected_rows = run_sql(load_definition("stream_relay"), awkward_dir)
    assert_same_rows([tuple(message.values()) for message in messages], expected_rows)
    assert len({(row.file_name, row.line_no) for row in published}) == len(published)
    assert [row.nameDest for row in published] == [
        message["nameDest"] for message in messages
    ]


def test_relay_recovers_from_interruptions_and_ingests_new_files(
    exports, warehouse, tmp_path, despite_stops
):
    producer = Producer(exports, warehouse_topic(warehouse), warehouse)
    assert collect_transaction_ids(
        despite_stops(warehouse, lambda: relay(producer))
    ) == [1, 2, 3, 4, 4]
    write_export(tmp_path / "exports" / "c.csv", make_csv_line(transactionID=5))
    assert collect_transaction_ids(
        despite_stops(warehouse, lambda: relay(producer))
    ) == [1, 2, 3, 4, 4, 5]
    assert producer.topic.read().select("message_id").distinct().count() == 6
    rejected_df = warehouse.spark.table(warehouse.qualified(UNPUBLISHABLE_TABLE))
    assert collect_rows(rejected_df.select("file_name", "line_no")) == [("a.csv", 4)]


def test_strict_producer_rejects_entire_batch_on_invalid_line(
    exports, topic, warehouse
):
    with pytest.raises(Exception, match=InvalidLineError.__name__):
        Producer(exports, topic, warehouse, strict=True).run()
    assert topic.read().isEmpty()


def test_throttled_producer_respects_rate_limit_and_preserves_order(
    exports, topic, warehouse
):
    start_time = time.monotonic()
    Producer(exports, topic, warehouse, rows_per_second=2).run()
    assert time.monotonic() - start_time >= 2
    published = topic.read().orderBy("message_id").collect()
    assert [json.loads(row.payload)["transactionID"] for row in published] == [
        1,
        2,
        3,
        4,
        4,
    ]
    assert published[4].publish_time - published[0].publish_time > timedelta(
        seconds=1.5
    )


def test_interrupted_trial_publishes_first_rows_exactly_once(
    exports, warehouse, despite_stops
):
    topic = warehouse_topic(warehouse)
    despite_stops(
        warehouse, lambda: Producer(exports, topic, warehouse, 3).trial(rows_per_file=3)
    )
    expected_lines = [("a.csv", 2), ("a.csv", 3), ("b.csv", 2), ("b.csv", 3)]
    assert_same_rows(topic.read().select("file_name", "line_no"), expected_lines)


def test_polling_consumer_stops_at_time_limit(topic, warehouse, tmp_path):
    write_delivery_file(tmp_path / "topic", make_delivery(1))
    keep_deliveries(topic, warehouse, Pace(poll_seconds=0.1, time_limit=1))
    assert not warehouse.spark.streams.active
    assert collect_transaction_ids(keep_deliveries(topic, warehouse, Pace())) == [1]


def test_relay_stops_cleanly_and_resumes_after_mid_batch_timeout(
    spark, warehouse, tmp_path
):
    write_export(
        tmp_path / "a.csv", *[make_csv_line(transactionID=n) for n in range(100)]
    )
    producer_args = (
        Exports(spark, str(tmp_path / "a.csv")),
        warehouse_topic(warehouse),
        warehouse,
    )
    timeout_trigger = Pace(time_limit=5, grace_seconds=0)
    assert (
        relay(Producer(*producer_args, rows_per_second=1), timeout_trigger).count()
        < 100
    )
    assert not spark.streams.active
    assert collect_transaction_ids(relay(Producer(*producer_args))) == list(range(100))


def test_dead_letters_preserve_raw_payload(topic, warehouse, tmp_path):
    # Synthetic corrupt payload (invalid UTF-8).
    write_delivery_file(
        tmp_path / "topic", make_delivery(1) | {"payload": b"\xff{"}, make_delivery(2)
    )
    consumer = Ingest(topic, warehouse)
    consumer.run()
    assert collect_rows(consumer.dead_letters.read()) == [
        (1, timestamp_at(), b"\xff{", "bad_encoding", None)
    ]


def test_late_messages_are_routed_to_late_table(topic, warehouse, tmp_path):
    write_delivery_file(
        tmp_path / "topic",
        make_delivery(1, timestamp_at(minutes=40)),
        make_delivery(2, timestamp_at(minutes=40, seconds=1)),
    )
    assert collect_rows(windows.keep_closed_windows(topic, warehouse)) == [
        (timestamp_at(), 1, 1, 0, 10.0)
    ]
    late_df = warehouse.spark.table(warehouse.qualified(windows.LATE_TABLE))
    assert collect_rows(late_df.select("message_id")) == [(2,)]


def test_redelivery_window_drops_duplicates_but_keeps_late_messages(
    spark, warehouse, tmp_path
):
    topic = FolderTopic(
        spark, str(tmp_path / "topic"), redelivers_within=timedelta(hours=1)
    )
    write_delivery_file(tmp_path / "topic", make_delivery(1, timestamp_at(days=30)))
    tables.keep_messages(topic, warehouse)
    write_delivery_file(
        tmp_path / "topic",
        make_delivery(1, timestamp_at(days=30)),
        make_delivery(2, timestamp_at(), transactionID=2),
    )
    assert collect_transaction_ids(tables.keep_messages(topic, warehouse)) == [1, 2]


def test_late_rows_are_merged_into_compacted_partition(
    topic, warehouse, tmp_path, despite_stops
):
    def consume_and_compact():
        keep_deliveries(topic, warehouse, ONE_FILE_PER_BATCH)
        return compact(warehouse)

    write_delivery_file(
        tmp_path / "topic",
        make_delivery(1),
        make_delivery(2, transactionID=2, timestamp="noon"),
    )
    write_delivery_file(tmp_path / "topic", make_delivery(1))
    original_files = set(consume_and_compact().inputFiles())
    write_delivery_file(tmp_path / "topic", make_delivery(3, transactionID=3))
    keep_deliveries(topic, warehouse, Pace())
    compacted_df = despite_stops(warehouse, lambda: compact(warehouse))
    assert collect_transaction_ids(compacted_df) == [1, 1, 2, 3]
    assert (
        len(compacted_df.inputFiles()) == 2
        and len(original_files & set(compacted_df.inputFiles())) == 1
    )


def test_each_batch_is_merged_immediately_and_aggregates_only_changed_keys(
    spark, warehouse
):
    merged_keys = []

    def sum_by_id(df):
        merged_keys.append({row.id for row in df.collect()})
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    table = MergedTable("t", by_id_range("id", 100, 8), ["id"], sum_by_id)
    for batch_id in (0, 1, 1, 2):
        changes_df = spark.range(batch_id, batch_id + 2).selectExpr("id", "1L AS n")
        table.write(warehouse, changes_df, batch_id)
        stored_df = spark.table(warehouse.qualified("t"))
        totals_df = stored_df.agg(count("*"), F.sum("n"))
        assert collect_rows(totals_df) == [(batch_id + 2, 2 * batch_id + 2)]
    assert merged_keys == [{1, 2}, {2, 3}]


def test_consumer_resumes_after_interrupted_first_offset_write(
    topic, warehouse, tmp_path
):
    temp_offset_file = (
        tmp_path / "warehouse" / "checkpoints" / "ingest" / "offsets" / ".0.1234.tmp"
    )
    temp_offset_file.parent.mkdir(parents=True)
    temp_offset_file.touch()
    for n in (1, 2):
        write_delivery_file(tmp_path / "topic", make_delivery(n, transactionID=n))
        assert (
            collect_transaction_ids(keep_deliveries(topic, warehouse, Pace()))
            == [1, 2][:n]
        )


def test_message_ids_stay_distinct_after_a_trial(exports, topic, warehouse):
    producer = Producer(exports, topic, warehouse)
    producer.trial(rows_per_file=1)
    producer.run(ONE_FILE_PER_BATCH)
    assert collect_transaction_ids(tables.keep_messages(topic, warehouse)) == [
        1,
        1,
        2,
        3,
        4,
        4,
        4,
    ]


def test_cash_out_with_json_escaped_type_is_paired(topic, warehouse, tmp_path):
    cash_out = make_delivery(2, type="CASH_OUT", nameOrig="C2")
    cash_out["payload"] = cash_out["payload"].replace(b"CASH_OUT", rb"CASH\u005fOUT")
    write_delivery_file(tmp_path / "topic", make_delivery(1), cash_out)
    pairs_df = alerts.keep_cash_out_pairs(topic, warehouse)
    assert collect_rows(pairs_df.select("transfer_message", "cashout_message")) == [
        (1, 2)
    ]


def test_interrupted_online_training_uses_each_message_exactly_once(
    spark, tmp_path, despite_stops
):
    for hour in range(3):
        write_delivery_file(
            tmp_path / "topic",
            make_delivery(hour, timestamp_at(hours=hour), isFraud=1),
            make_delivery(9),
        )
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    baseline_warehouse, interrupted_warehouse = (
        create_warehouse(spark, tmp_path / name) for name in ("steady", "stopped")
    )
    for warehouse in (baseline_warehouse, interrupted_warehouse):
        train_fraud_model(frame(spark, []), warehouse)
    scores_df = despite_stops(
        interrupted_warehouse,
        lambda: scoring.keep_learning(topic, interrupted_warehouse, ONE_FILE_PER_BATCH),
    )
    assert_same_rows(
        scores_df.select("message_id", "n_learnt"), [(0, 0), (9, 0), (1, 2), (2, 3)]
    )
    assert_same_rows(
        scores_df, scoring.keep_learning(topic, baseline_warehouse, ONE_FILE_PER_BATCH)
    )
