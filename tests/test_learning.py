"""Model tests: agreement with a NumPy reference, held-out accuracy and data leakage."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tallyhouse.learning import (
    anomalies,
    backtest,
    classifier,
    forecast,
    fraud_model,
    segments,
)
from tallyhouse.sources import datasets
from tallyhouse.sources.messages import decode_payloads, message_transactions
from tallyhouse.streaming import scoring
from tests.support import (
    INF,
    assert_same_rows,
    timestamp_at,
    frame,
    read_table,
    collect_rows,
    make_transaction,
    write_data_dir,
)


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def extract_features(row):
    txn_type = row["type"]
    timestamp = row["timestamp"]
    amount = row["amount"]
    balance = row["oldbalanceOrg"]
    if None in (txn_type, timestamp, amount, balance) or not (
        0 <= amount < INF and 0 <= balance < INF
    ):
        return None
    log_features = np.log1p([amount, balance])
    return [
        txn_type == "TRANSFER",
        txn_type == "CASH_OUT",
        *log_features,
        amount == balance,
        timestamp.hour < 6,
        1,
    ]


def build_training_data(rows):
    valid_rows = [
        row for row in rows if row["isFraud"] in (0, 1) and extract_features(row)
    ]
    return np.array([extract_features(row) for row in valid_rows]), np.array(
        [row["isFraud"] for row in valid_rows]
    )


def predict_probabilities(features, weights):
    return 1 / (1 + np.exp(-(np.array(features) * weights).sum(axis=-1)))


def fit_reference_model(features, labels, penalty=0.0005):
    weights = np.zeros(7)
    ridge = np.diag([2 * penalty * len(labels)] * 6 + [0])
    for _ in range(100):
        p = predict_probabilities(features, weights)
        gradient = features.T @ (p - labels) + ridge @ weights
        weights -= (
            np.linalg.solve((features.T * p * (1 - p)) @ features + ridge, gradient) / 2
        )
    return weights


def auc(labels, scores):
    labelled = pd.DataFrame({"label": labels, "score": scores}).query("label in (0, 1)")
    fraud_ranks = labelled.score.rank()[labelled.label == 1]
    return (fraud_ranks.mean() - (len(fraud_ranks) + 1) / 2) / (
        len(labelled) - len(fraud_ranks)
    )


def test_fraud_model_matches_regularised_reference_fit(spark, data_dir):
    features, labels = build_training_data(read_table(data_dir, "raw_transactions"))
    actual = collect_rows(fraud_model.fraud_logistic_model(spark, data_dir))
    expected = dict(zip(fraud_model.TERMS, fit_reference_model(features, labels)))
    assert {term: weight for term, weight, _ in actual} == pytest.approx(
        expected, abs=1e-7
    )
    assert [n_rows for *_, n_rows in actual] == [len(labels)] * 7


def test_backtest_matches_reference_fit_per_week_and_penalty(spark, data_dir):
    rows_by_week = defaultdict(list)
    for row in read_table(data_dir, "raw_transactions"):
        if row["step"] in range(1, 745):
            rows_by_week[(row["step"] + 167) // 168].append(row)
    expected = {}
    for week in range(2, 6):
        train_features, train_labels = build_training_data(
            row for train_week in range(1, week) for row in rows_by_week[train_week]
        )
        test_features, test_labels = build_training_data(rows_by_week[week])
        if set(train_labels) == set(test_labels) == {0, 1}:
            for name, penalty in {
                "weak": 0.00005,
                "medium": 0.0005,
                "strong": 0.005,
            }.items():
                p = predict_probabilities(
                    test_features,
                    fit_reference_model(train_features, train_labels, penalty),
                )
                log_loss = -np.log(np.where(test_labels, p, 1 - p)).mean()
                expected[week, name] = pytest.approx(
                    (len(train_labels), len(test_labels), log_loss, auc(test_labels, p))
                )
    actual = collect_rows(backtest.fraud_model_backtest(spark, data_dir))
    assert expected and {row[:2]: row[2:] for row in actual} == expected


def test_streaming_scores_match_batch_model(spark, awkward_dir):
    weights = fit_reference_model(
        *build_training_data(read_table(awkward_dir, "raw_transactions"))
    )
    messages_df = datasets.topic_messages(spark, awkward_dir).read()
    expected = {
        row.message_id: extract_features(row)
        and pytest.approx(predict_probabilities(extract_features(row), weights))
        for row in message_transactions(decode_payloads(messages_df)).collect()
    }
    actual = scoring.stream_fraud_scoring(spark, awkward_dir).collect()
    assert len(actual) == len(expected)
    assert {row.message_id: row.score for row in actual} == expected


def test_online_model_scores_before_training_and_adapts_to_new_pattern(spark):
    train_rows = [
        make_transaction(isFraud=int(n % 10 == 0), amount=n + 1.0) for n in range(50)
    ]
    initial_model = fraud_model.fit_fraud_model(frame(spark, train_rows))
    new_fraud_rows = [
        make_transaction(
            transactionID=hour,
            type="CASH_OUT",
            isFraud=1,
            timestamp=timestamp_at(hours=hour),
        )
        for hour in range(3)
    ]
    messages_df = frame(spark, new_fraud_rows * 10).withColumn(
        "publish_time", col("timestamp")
    )
    scored_df, updated_model = scoring.score_then_train(messages_df, initial_model)
    first, second, third = sorted(
        scored_df.select("n_learnt", "score").distinct().collect()
    )
    assert [first.n_learnt, second.n_learnt, third.n_learnt, updated_model.n_rows] == [
        50,
        60,
        70,
        80,
    ]
    assert first.score == pytest.approx(
        predict_probabilities(
            extract_features(new_fraud_rows[0]), initial_model.weights
        )
    )
    assert first.score < 0.5 < second.score <= third.score


def test_online_model_meets_auc_threshold(spark, medium_dir):
    scores = scoring.stream_model_update(spark, medium_dir).toPandas()
    assert scores.message_id.is_unique
    scores = scores.dropna(subset="score")
    assert auc(scores.isFraud, scores.score) >= 0.85


def test_classifier_meets_auc_threshold_on_holdout(spark, medium_dir):
    scores = classifier.fraud_classifier(spark, medium_dir).toPandas()
    holdout_rows = [
        row
        for row in read_table(medium_dir, "raw_transactions")
        if (row["step"] or 0) > 504
    ]
    assert len(scores) == len(holdout_rows)
    assert auc(scores.isFraud, scores.score) >= 0.91


def test_classifier_scores_every_row_without_id_or_label(spark, warehouse, awkward_dir):
    raw_df = datasets.raw_transactions(spark, awkward_dir)
    model = classifier.train_classifier(raw_df, warehouse)
    scores = (
        classifier.classify(raw_df.drop("transactionID", "isFraud"), model)
        .toPandas()
        .score
    )
    assert len(scores) == raw_df.count() and scores.between(0, 1).all()


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.0), ([0, 2], 0.0), ([1, None], 1.0)]
)
def test_classifier_falls_back_to_base_rate_without_both_classes(
    spark, warehouse, labels, score
):
    train_df = frame(spark, [make_transaction(isFraud=label) for label in labels])
    model = classifier.train_classifier(train_df, warehouse)
    test_df = frame(spark, [make_transaction()])
    assert classifier.classify(test_df, model).first().score == score
    assert classifier.explain_scores(test_df, model).isEmpty()


def test_top_reason_is_the_discriminating_feature(spark, warehouse):
    daytime_rows = [make_transaction(timestamp=timestamp_at(hours=12))] * 9
    raw_df = frame(
        spark,
        [make_transaction(isFraud=1, timestamp=timestamp_at(hours=3)), *daytime_rows],
    )
    (explanation,) = classifier.explain_scores(
        raw_df, classifier.train_classifier(raw_df, warehouse)
    ).collect()
    assert (explanation.place, explanation.reason, explanation.value) == (
        1,
        "at_night",
        1.0,
    )
    assert (
        explanation.usual_value == pytest.approx(0.1) and explanation.log_odds_added > 1
    )


def test_anomaly_scores_meet_auc_threshold(spark, medium_dir):
    scores = anomalies.anomaly_scores(spark, medium_dir).toPandas()
    assert auc(scores.isFraud, scores.score) >= 0.75


def test_anomaly_scores_are_finite_and_need_no_id_or_label(spark, awkward_dir):
    raw_df = datasets.raw_transactions(spark, awkward_dir)
    unlabelled_df = raw_df.drop("transactionID", "isFraud", "isFlaggedFraud")
    scores = anomalies.with_anomaly_scores(unlabelled_df).toPandas().score
    assert len(scores) == raw_df.count() and np.isfinite(scores).all()


def test_sender_clusters_are_compact_and_converged(spark, data_dir):
    raw = pd.read_parquet(f"{data_dir}/raw_transactions.parquet").query(
        "0 < amount < inf"
    )
    expected_features = raw.groupby("nameOrig").agg(
        {"step": "size", "amount": "sum", "nameDest": "nunique"}
    )
    actual = segments.sender_segments(spark, data_dir).toPandas()
    actual = actual.set_index("name_sender").sort_index()
    segment_ids = actual.pop("segment")
    assert list(actual.index) == list(expected_features.index) and np.allclose(
        actual, expected_features
    )
    assert set(segment_ids) == set(range(1, 7))
    log_features = np.log1p(actual)
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segment_ids).mean().to_numpy()
    sq_distances = ((points.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), segment_ids - 1]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1)) >= 0.98
    assert assigned_sq_distances.sum() <= 0.22 * (points.to_numpy() ** 2).sum()


def test_senders_with_identical_features_share_one_segment(spark):
    raw_df = frame(
        spark, [make_transaction(nameOrig=f"C{n}", amount=0.1) for n in range(7)]
    )
    assert [row.segment for row in segments.segment_senders(raw_df).collect()] == [
        1
    ] * 7


def test_forecast_outperforms_previous_week_baseline(spark, medium_dir):
    forecasts = forecast.hourly_volume_forecast(spark, medium_dir).toPandas()
    squared_errors = (
        forecasts[["forecast", "n_week_before"]]
        .sub(forecasts.n_actual, axis=0)
        .pow(2)
        .sum()
    )
    assert squared_errors.forecast <= 0.9 * squared_errors.n_week_before


def test_forecast_has_exact_counts_and_no_target_week_leakage(spark, data_dir):
    counts = Counter(
        (row["step"], row["type"]) for row in read_table(data_dir, "raw_transactions")
    )
    raw_df = datasets.raw_transactions(spark, data_dir)
    forecasts = collect_rows(forecast.forecast_week(raw_df))
    assert len(forecasts) == 840
    for step, txn_type, n_actual, n_week_before, predicted in forecasts:
        assert (n_actual, n_week_before) == (
            counts[step, txn_type],
            counts[step - 168, txn_type],
        )
        assert 0 <= predicted < INF
    train_only_forecast_df = forecast.forecast_week(raw_df.where("step <= 504")).drop(
        "n_actual"
    )
    assert_same_rows(
        train_only_forecast_df, [(*row[:2], *row[3:]) for row in forecasts]
    )


def test_single_class_training_data_yields_no_model_and_null_scores(
    spark, tmp_path, awkward_dir
):
    messages = read_table(awkward_dir, "topic_messages")
    data_dir = write_data_dir(
        tmp_path, raw_transactions=[make_transaction()], topic_messages=messages
    )
    assert fraud_model.fraud_logistic_model(spark, data_dir).isEmpty()
    assert {
        row.score for row in scoring.stream_fraud_scoring(spark, data_dir).collect()
    } == {None}


@pytest.mark.parametrize(
    "query",
    [
        anomalies.anomaly_scores,
        backtest.fraud_model_backtest,
        classifier.fraud_score_reasons,
        scoring.stream_model_update,
        segments.sender_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_high_scores_have_reasons_ranked_by_contribution(spark, medium_dir):
    reasons_by_transaction = defaultdict(set)
    for row in classifier.fraud_score_reasons(spark, medium_dir).collect():
        assert (
            row.score >= 0.5 and row.log_odds_added > 0 and row.value != row.usual_value
        )
        reasons_by_transaction[row[:7]].add((row.place, row.log_odds_added))
    for ranked_reasons in map(sorted, reasons_by_transaction.values()):
        assert [rank for rank, _ in ranked_reasons] == [1, 2, 3][: len(ranked_reasons)]
        assert ranked_reasons == sorted(ranked_reasons, key=lambda reason: -reason[1])
    high_score_rows = (
        classifier.fraud_classifier(spark, medium_dir).where("score >= 0.501").collect()
    )
    assert high_score_rows and {row.transactionID for row in high_score_rows} <= {
        key[0] for key in reasons_by_transaction
    }
