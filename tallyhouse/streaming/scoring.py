"""Streaming fraud scoring with a static model or with online learning."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tallyhouse.functions.clock import EPOCH, HOUR, periods_since
from tallyhouse.learning.fraud_model import (
    FEATURES,
    MODEL_TABLE,
    build_labelled_examples,
    model_from_rows,
    model_to_rows,
    train_fraud_model,
    with_features,
    with_scores,
)
from tallyhouse.learning.logistic import LogisticModel, Loss, margin, probability
from tallyhouse.operators.joins import balanced_join
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import datasets
from tallyhouse.sources.topics import Topic
from tallyhouse.storage.scratch import materialize
from tallyhouse.storage.warehouse import Warehouse
from tallyhouse.streaming.consumer import read_transaction_stream
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, run
from tallyhouse.streaming.sinks import batch_label, stream_to_append_table

SCORES_TABLE = "stream_fraud_scores"
LEARNING_SCORES_TABLE = "stream_learning_scores"
LIVE_MODEL_TABLE = "fraud_model_live"

_LEARNING_SCORES_SCHEMA = (
    "message_id bigint, publish_time timestamp_ntz, transactionID bigint, isFraud bigint, "
    "score double, n_learnt bigint"
)
_HOURLY_MODEL_SCHEMA = "hour bigint, weights array<double>, n_learnt bigint"


def keep_scores(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Score the stream with the fraud model loaded at startup and return the scores table."""
    model = model_from_rows(warehouse.read(MODEL_TABLE))
    scored = with_scores(read_transaction_stream(topic, pace), model)
    scores = scored.select("message_id", "transactionID", "score")
    return stream_to_append_table(scores, warehouse, SCORES_TABLE, pace)


def score_then_train(
    transactions: DataFrame, model: LogisticModel
) -> tuple[DataFrame, LogisticModel]:
    """Score, then train on, each publish hour's messages; return the scores and updated model.

    Within ``transactions``, only labels from earlier hours affect a message's score. ``n_learnt``
    is the total number of labels the scoring model was trained on. The model's Hessian summarizes
    its previous training data, so each update is one Newton step over the old and new rows
    combined, and a single aggregation covers all hours.
    """
    with_hour = transactions.withColumn(
        "hour", periods_since(EPOCH, "publish_time", HOUR)
    )
    initial_weights = model.weights
    hourly_loss = (
        build_labelled_examples(with_hour, "hour")
        .withColumn("margin", margin(FEATURES, lit(initial_weights.tolist())))
        .groupBy("hour")
        .agg(*Loss.aggregates(FEATURES))
    )
    hourly_stats = with_hour.select("hour").distinct().join(hourly_loss, "hour", "left")
    gradient = np.zeros_like(initial_weights)
    model_rows = []
    for row in sorted(hourly_stats.collect(), key=lambda row: row.hour):
        model_rows.append((row.hour, model.weights.tolist(), model.n_rows))
        if row.n_rows:
            loss = Loss.from_row(row)
            gradient = gradient + loss.gradient
            hessian = model.curvature + loss.curvature
            weights = initial_weights - np.linalg.solve(hessian, gradient)
            model = LogisticModel(weights, hessian, model.n_rows + loss.n_rows)
    hourly_models = create_small_dataframe(
        with_hour.sparkSession, model_rows, _HOURLY_MODEL_SCHEMA
    )
    with_weights = with_features(balanced_join(with_hour, hourly_models, ["hour"]))
    score = probability(margin(FEATURES, col("weights"))).alias("score")
    return with_weights.select(*transactions.columns, score, "n_learnt"), model


def keep_learning(
    topic: Topic, warehouse: Warehouse, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Train an online model, warm-started from the stored model, and return its scores table."""
    model_table = warehouse.table(LIVE_MODEL_TABLE)
    schema = StructType.fromDDL(_LEARNING_SCORES_SCHEMA)
    scores_table = warehouse.append_table(LEARNING_SCORES_TABLE, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        transactions = materialize(batch_df)
        if model_table.exists() and model_table.current().progress == batch_id:
            return
        model = model_from_rows(
            model_table.read() if model_table.exists() else warehouse.read(MODEL_TABLE)
        )
        scored, model = score_then_train(transactions, model or _initial_model())
        # Write scores first, so a replayed batch is never scored by a model already trained on it.
        scores_table.append(scored, batch_label(batch_id))
        model_table.replace(model_to_rows(warehouse.spark, model), progress=batch_id)

    run(
        read_transaction_stream(topic, pace),
        process_batch,
        warehouse,
        LIVE_MODEL_TABLE,
        pace,
    )
    return scores_table.read()


def stream_fraud_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's fraud probability, using the model trained on the batch table."""
    return keep_scores(
        datasets.topic_messages(spark, data_dir), _warehouse_with_model(spark, data_dir)
    )


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's label and the score it received before the model trained on it."""
    return keep_learning(
        datasets.topic_messages(spark, data_dir), _warehouse_with_model(spark, data_dir)
    )


def _warehouse_with_model(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.temporary(spark)
    train_fraud_model(datasets.raw_transactions(spark, data_dir), warehouse)
    return warehouse


def _initial_model() -> LogisticModel:
    """Return a model that always predicts 0.5, as a weak prior that the first labels outweigh."""
    n_terms = len(FEATURES) + 1
    return LogisticModel(np.zeros(n_terms), np.eye(n_terms), 0)
