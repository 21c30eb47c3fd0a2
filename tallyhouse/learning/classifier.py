"""Fraud classifier with feature attributions for high scores.

The model is a logistic regression on named features, so the log odds are exactly the sum of the
per-term contributions and no separate explainer model is needed.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    lit,
    log1p,
    posexplode,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.functions.values import positive_or_null, is_cash_out, is_transfer
from tallyhouse.learning.logistic import probability
from tallyhouse.schema import STEPS_PER_WEEK
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import datasets
from tallyhouse.storage.warehouse import Warehouse

CLASSIFIER_TABLE = "fraud_classifier"
LAST_LEARNING_STEP = 3 * STEPS_PER_WEEK

_SCHEMA = "sign string, weight double, usual double"
_INTERCEPT_TERM = "intercept"
_L2_PENALTY = 1e-4


def build_features() -> dict[str, Column]:
    """Return feature expressions by name. Each is finite, and 0 for missing or invalid inputs."""
    amount = positive_or_null("amount")
    balance = positive_or_null("oldbalanceOrg")
    hour = F.hour("timestamp")
    feature_exprs = {
        "is_transfer": is_transfer(),
        "is_cash_out": is_cash_out(),
        "size_of_amount": log1p(amount),
        "uneven_amount": amount % 100 != 0,
        "share_of_balance": when(amount <= balance, amount / balance),
        "empties_account": amount == balance,
        "empties_account_by_transfer": is_transfer() & (amount == balance),
        "exceeds_balance": amount > balance,
        "recipient_balance": log1p(positive_or_null("oldbalanceDest")),
        "at_night": hour < 6,
        "early_or_late": hour.between(6, 7) | (hour >= 22),
        "flagged_by_source": col("isFlaggedFraud") == 1,
    }
    return {
        name: zeroifnull(expr.cast("double")) for name, expr in feature_exprs.items()
    }


def train_classifier(transactions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on the rows labelled 0 or 1, store the model and return its table.

    The table holds each feature's ``weight`` and mean (``usual``). If either class is absent from
    the training data, the intercept is infinite and every score equals the training fraud rate.
    """
    features = build_features()
    examples = transactions.filter(col("isFraud").isin(0, 1)).select(
        col("isFraud").cast("double").alias("label"),
        *[expr.alias(name) for name, expr in features.items()],
    )
    fraud_rate, *feature_means = examples.agg(
        *[avg(name) for name in examples.columns]
    ).first()
    if fraud_rate in (None, 0, 1):
        terms = [(_INTERCEPT_TERM, float("inf" if fraud_rate else "-inf"), 1.0)]
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        estimator = LogisticRegression(
            regParam=_L2_PENALTY, tol=1e-5, family="binomial"
        )
        model = estimator.fit(assembler.transform(examples))
        terms = [*zip(features, model.coefficients.toArray().tolist(), feature_means)]
        terms.append((_INTERCEPT_TERM, model.intercept, 1.0))
    return warehouse.store(
        CLASSIFIER_TABLE, create_small_dataframe(warehouse.spark, terms, _SCHEMA)
    )


def classify(transactions: DataFrame, classifier: DataFrame) -> DataFrame:
    """Add a ``score`` column with the fraud probability predicted by a stored classifier."""
    features = build_features() | {_INTERCEPT_TERM: lit(1.0)}
    terms = sorted(classifier.collect())
    log_odds = sum(features[term.sign] * term.weight for term in terms)
    return transactions.withColumn("score", probability(log_odds))


def explain_scores(
    transactions: DataFrame,
    classifier: DataFrame,
    min_score: float = 0.5,
    n_reasons: int = 3,
) -> DataFrame:
    """Return the top positive feature contributions for each high-scoring transaction.

    Each contribution is one row, ranked by ``place`` (1 is the largest). ``log_odds_added`` is the
    increase in log odds from the feature's ``value`` relative to its training mean.
    """
    features = build_features()
    contributions = [
        struct(
            ((features[term.sign] - term.usual) * term.weight).alias("log_odds_added"),
            lit(term.sign).alias("reason"),
            features[term.sign].alias("value"),
            lit(term.usual).alias("usual_value"),
        )
        for term in classifier.filter(col("sign") != _INTERCEPT_TERM).collect()
    ]
    contribution_array = array(*contributions).cast(
        "array<struct<log_odds_added: double, reason: string, value: double, usual_value: double>>"
    )
    top_contributions = F.slice(sort_array(contribution_array, asc=False), 1, n_reasons)
    high_risk = classify(transactions, classifier).filter(col("score") >= min_score)
    return (
        high_risk.select("*", posexplode(top_contributions).alias("position", "effect"))
        .filter(col("effect.log_odds_added") > 0)
        .select(
            *high_risk.columns,
            (col("position").cast("long") + 1).alias("place"),
            *[
                f"effect.{name}"
                for name in ("reason", "value", "usual_value", "log_odds_added")
            ],
        )
    )


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fraud classifier on the first three weeks and score every later transaction."""
    holdout, classifier = _split_and_train(spark, data_dir)
    return classify(holdout, classifier).select(
        "transactionID", "step", "amount", "isFraud", "score"
    )


def fraud_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three contributing features for each score >= 0.5 after the third week."""
    explanations = explain_scores(*_split_and_train(spark, data_dir))
    transaction_cols = (
        "transactionID",
        "step",
        "type",
        "amount",
        "nameOrig",
        "nameDest",
        "score",
    )
    return explanations.select(
        *transaction_cols, "place", "reason", "value", "usual_value", "log_odds_added"
    )


def _split_and_train(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    raw = datasets.raw_transactions(spark, data_dir)
    is_train = col("step") <= LAST_LEARNING_STEP
    return raw.filter(~is_train), train_classifier(
        raw.filter(is_train), Warehouse.temporary(spark)
    )
