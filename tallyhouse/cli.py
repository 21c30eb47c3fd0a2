"""The command line: one subcommand for each job that a scheduler starts."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import catalog
from tallyhouse.incremental.files import ingest_files
from tallyhouse.incremental.labels import LabelHistory
from tallyhouse.incremental.loads import apply_pending_loads
from tallyhouse.incremental.nightly import NightlyWarehouse
from tallyhouse.incremental.star import CurrentFact, CurrentNestedMart
from tallyhouse.incremental.transactions import CurrentTransactions
from tallyhouse.learning.fraud_model import train_fraud_model
from tallyhouse.patterns.cases import refresh_alerts_and_cases
from tallyhouse.plans.landing import RAW_TABLE
from tallyhouse.plans.models import LAYERS
from tallyhouse.plans.nested import BY_RECIPIENT, BY_SENDER
from tallyhouse.plans.refresh import refresh
from tallyhouse.plans.staging import create_staging_view
from tallyhouse.plans.star import read_dimensions
from tallyhouse.session import build_session
from tallyhouse.sketches.watchlist import build_watchlist
from tallyhouse.sources.datasets import LOAD_SCHEMA
from tallyhouse.sources.exports import Exports
from tallyhouse.sources.topics import FolderTopic, KafkaTopic, Topic
from tallyhouse.storage.scratch import materialize, scratch_scope
from tallyhouse.storage.warehouse import DEFAULT_NAMESPACE, Warehouse
from tallyhouse.streaming import alerts, health, scoring, senders, tables, windows
from tallyhouse.streaming.compaction import compact
from tallyhouse.streaming.ingest import Ingest, relay
from tallyhouse.streaming.producer import Producer, warehouse_topic
from tallyhouse.streaming.recovery import replay_dead_letters
from tallyhouse.streaming.runner import Pace

Options = argparse.Namespace


def _keep_deliveries(topic: Topic, warehouse: Warehouse, pace: Pace) -> None:
    Ingest(topic, warehouse).run(pace)


def _keep_facts(topic: Topic, warehouse: Warehouse, pace: Pace) -> None:
    tables.keep_facts(topic, warehouse, read_dimensions(warehouse), pace)


def _keep_alerts(topic: Topic, warehouse: Warehouse, pace: Pace) -> None:
    alerts.keep_alerts(
        topic, warehouse, materialize(build_watchlist(warehouse.read(RAW_TABLE))), pace
    )


CONSUMERS = {
    "deliveries": _keep_deliveries,
    "messages": tables.keep_messages,
    "latest": tables.keep_latest,
    "facts": _keep_facts,
    "hourly-totals": windows.keep_hourly_totals,
    "closed-windows": windows.keep_closed_windows,
    "bursts": windows.keep_recipient_bursts,
    "sessions": senders.keep_sessions,
    "sender-state": senders.keep_sender_state,
    "alerts": _keep_alerts,
    "cash-outs": alerts.keep_cash_out_pairs,
    "health": health.keep_health,
    "scores": scoring.keep_scores,
    "learning": scoring.keep_learning,
}
INCREMENTAL_MODELS = {
    "transactions": CurrentTransactions,
    "fact": CurrentFact,
    "nested-recipient": partial(CurrentNestedMart, mart=BY_RECIPIENT),
    "nested-sender": partial(CurrentNestedMart, mart=BY_SENDER),
    "labels": LabelHistory,
}


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one subcommand, on the given session or a new one, and remove its scratch files."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    if options.command == "list":
        for name, query in catalog.discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    with scratch_scope():
        options.run(spark or build_session(options.master, dict(options.conf)), options)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Rebuild the batch models from CSV exports."""
    exports = Exports(spark, options.exports) if options.exports else None
    layers = options.layer or LAYERS
    refresh(exports, _warehouse(spark, options), layers, options.strict).show(
        truncate=False
    )


def _load(spark: SparkSession, options: Options) -> None:
    """Merge the nightly loads that are not in yet."""
    warehouse = _warehouse(spark, options)
    changes = spark.read.schema(LOAD_SCHEMA).parquet(options.changes)
    for name in options.table or INCREMENTAL_MODELS:
        apply_pending_loads(
            INCREMENTAL_MODELS[name](warehouse), warehouse.read(RAW_TABLE), changes
        )
    warehouse.register_all()


def _nightly(spark: SparkSession, options: Options) -> None:
    """Carry the new loads through all models, and publish each run as a whole."""
    warehouse = _warehouse(spark, options)
    changes = spark.read.schema(LOAD_SCHEMA).parquet(options.changes)
    apply_pending_loads(NightlyWarehouse(warehouse), warehouse.read(RAW_TABLE), changes)


def _ingest(spark: SparkSession, options: Options) -> None:
    """Append the export files that the ledger does not list yet."""
    ingest_files(Exports(spark, options.exports), _warehouse(spark, options))


def _monitor(spark: SparkSession, options: Options) -> None:
    """Raise alerts by the fraud rules and rank the cases for investigators."""
    warehouse = _warehouse(spark, options)
    refresh_alerts_and_cases(warehouse.read(RAW_TABLE), warehouse)


def _train(spark: SparkSession, options: Options) -> None:
    """Fit and store the fraud model with which messages are scored."""
    warehouse = _warehouse(spark, options)
    train_fraud_model(warehouse.read(RAW_TABLE), warehouse).drop("curvature").show()


def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the rows of CSV exports as messages."""
    if options.first_rows:
        _build_producer(spark, options).trial(options.first_rows)
    else:
        _build_producer(spark, options).run(_build_trigger_config(options))


def _relay(spark: SparkSession, options: Options) -> None:
    """Publish CSV rows while a consumer appends them to the stream table."""
    relay(_build_producer(spark, options), _build_trigger_config(options))


def _consume(spark: SparkSession, options: Options) -> None:
    """Keep one live table current from the topic."""
    warehouse = _warehouse(spark, options)
    CONSUMERS[options.table](
        _topic(warehouse, options), warehouse, _build_trigger_config(options)
    )


def _compact(spark: SparkSession, options: Options) -> None:
    """Fold the stream table's appends into day partitions."""
    compact(_warehouse(spark, options), _build_trigger_config(options))


def _recover(spark: SparkSession, options: Options) -> None:
    """Mend the dead letters that can be mended and store their transactions."""
    replay_dead_letters(_warehouse(spark, options), _build_trigger_config(options))


def _superseded(spark: SparkSession, options: Options) -> None:
    """List the files and folders that tables no longer need, for a retention job."""
    warehouse = _warehouse(spark, options)
    for name in warehouse.table_names():
        table = warehouse.table(name)
        for path in table.superseded_folders() + table.superseded_commits():
            print(path)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a data folder."""
    _write_or_show(
        catalog.discover_queries()[options.name](spark, options.data), options
    )


def _sql(spark: SparkSession, options: Options) -> None:
    """Run a SQL statement on the warehouse's tables."""
    warehouse = _warehouse(spark, options)
    warehouse.register_all()
    if warehouse.table(RAW_TABLE).exists():
        create_staging_view(warehouse)
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _build_trigger_config(options: Options) -> Pace:
    return Pace(options.batch_size, options.poll_seconds, options.time_limit)


def _topic(warehouse: Warehouse, options: Options) -> Topic:
    if options.kafka:
        return KafkaTopic(warehouse.spark, *options.kafka)
    if options.topic_folder:
        horizon = options.redelivery_days and timedelta(days=options.redelivery_days)
        return FolderTopic(warehouse.spark, options.topic_folder, horizon)
    return warehouse_topic(warehouse)


def _build_producer(spark: SparkSession, options: Options) -> Producer:
    exports = Exports(spark, options.exports)
    warehouse = _warehouse(spark, options)
    topic = _topic(warehouse, options)
    return Producer(exports, topic, warehouse, options.rows_per_second, options.strict)


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    stored, paced, topic, producing, answering = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    stored.add_argument(
        "--warehouse", required=True, help="folder of tables and checkpoints"
    )
    stored.add_argument(
        "--namespace", default=DEFAULT_NAMESPACE, help="its name in the catalog"
    )
    paced.add_argument(
        "--batch-size", type=int, help="files or Kafka messages per micro-batch"
    )
    paced.add_argument(
        "--poll-seconds", type=float, help="keep running and look this often"
    )
    paced.add_argument("--time-limit", type=float, help="stop after this many seconds")
    place = topic.add_mutually_exclusive_group()
    place.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    place.add_argument(
        "--topic-folder", help="by default, the folder 'topic' in the warehouse"
    )
    topic.add_argument(
        "--redelivery-days", type=float, help="forget the folder's ids after this"
    )
    producing.add_argument("--exports", required=True, help="CSV file or folder")
    producing.add_argument(
        "--rows-per-second", type=int, help="limit the rate of publishing"
    )
    producing.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    answering.add_argument(
        "--output", help="new Parquet folder; by default, print the first rows"
    )

    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def add(run: Callable, *groups: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__.lstrip("_"), parents=groups, help=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    refreshing = add(_refresh, stored)
    refreshing.add_argument(
        "--exports", help="CSV file or folder; only the source layer reads it"
    )
    refreshing.add_argument(
        "--layer", choices=LAYERS, action="append", help="by default, all"
    )
    refreshing.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )
    loading = add(_load, stored)
    loading.add_argument("--changes", required=True, help="Parquet table of the loads")
    loading.add_argument(
        "--table", choices=INCREMENTAL_MODELS, action="append", help="by default, all"
    )
    add(_nightly, stored).add_argument(
        "--changes", required=True, help="Parquet table of loads"
    )
    add(_ingest, stored).add_argument(
        "--exports", required=True, help="folder of CSV files"
    )
    add(_monitor, stored)
    add(_train, stored)
    publishing = add(_publish, stored, producing, topic, paced)
    publishing.add_argument(
        "--first-rows", type=int, help="a trial: only so many rows per file"
    )
    add(_relay, stored, producing, topic, paced)
    add(_consume, stored, topic, paced).add_argument("table", choices=CONSUMERS)
    add(_compact, stored, paced)
    add(_recover, stored, paced)
    add(_superseded, stored)
    querying = add(_query, answering)
    querying.add_argument(
        "name", choices=catalog.discover_queries(), metavar="NAME", help="see 'list'"
    )
    querying.add_argument(
        "--data", required=True, help="folder of the four source tables"
    )
    add(_sql, stored, answering).add_argument(
        "statement", help="tables are NAMESPACE.NAME"
    )
    commands.add_parser("list", help="List the ready-made queries.")
    return parser
