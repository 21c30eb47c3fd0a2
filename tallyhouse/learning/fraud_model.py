"""An interpretable logistic regression fraud model with seven weights that analysts can audit."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, hour, isnotnull, lit, log1p, when

from tallyhouse.functions.values import is_cash_out, is_finite, is_transfer
from tallyhouse.learning.logistic import LogisticModel, fit_models, margin, probability
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import datasets
from tallyhouse.storage.warehouse import Warehouse

MODEL_TABLE = "fraud_model"
MODEL_SCHEMA = "feature string, weight double, n_rows bigint, curvature array<double>"
FEATURES = (
    "is_transfer",
    "is_cash_out",
    "log_amount",
    "log_balance",
    "whole_balance",
    "night",
)
TERMS = (*FEATURES, "intercept")
PENALTY = 0.0005

_NIGHT_END_HOUR = 6


def with_features(transactions: DataFrame) -> DataFrame:
    """Add feature columns, null unless type, timestamp, amount and opening balance are valid."""
    amount = col("amount")
    balance = col("oldbalanceOrg")
    is_valid = isnotnull("type") & isnotnull("timestamp")
    for monetary_col in (amount, balance):
        is_valid &= is_finite(monetary_col) & (monetary_col >= 0)
    feature_exprs = {
        "is_transfer": is_transfer(),
        "is_cash_out": is_cash_out(),
        "log_amount": log1p(amount),
        "log_balance": log1p(balance),
        "whole_balance": amount == balance,
        "night": hour("timestamp") < _NIGHT_END_HOUR,
    }
    return transactions.withColumns(
        {name: when(is_valid, feature_exprs[name].cast("double")) for name in FEATURES}
    )


def build_labelled_examples(transactions: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the features and 0/1 ``label`` of the valid, labelled transactions."""
    labelled = with_features(transactions.filter(col("isFraud").isin(0, 1)))
    valid_rows = labelled.filter(isnotnull(FEATURES[0]))
    return valid_rows.select(*FEATURES, col("isFraud").alias("label"), *extra_cols)


def fit_fraud_model(raw: DataFrame, penalty: float = PENALTY) -> LogisticModel | None:
    """Fit the model on all valid, labelled rows. Return None unless both classes are present."""
    return fit_models(build_labelled_examples(raw), FEATURES, [(lit(True), penalty)])[0]


def model_to_rows(spark: SparkSession, model: LogisticModel | None) -> DataFrame:
    """Serialise the model to a DataFrame with one row per term, or no rows if it is None."""
    if model is None:
        return create_small_dataframe(spark, [], MODEL_SCHEMA)
    terms = zip(TERMS, model.weights.tolist(), model.curvature.tolist())
    rows = [
        (term, weight, model.n_rows, hessian_row) for term, weight, hessian_row in terms
    ]
    return create_small_dataframe(spark, rows, MODEL_SCHEMA)


def model_from_rows(model_df: DataFrame) -> LogisticModel | None:
    """Deserialise a model from the output of ``model_to_rows``."""
    rows_by_term = {row.feature: row for row in model_df.collect()}
    if not rows_by_term:
        return None
    rows = [rows_by_term[term] for term in TERMS]
    weights = [row.weight for row in rows]
    hessian = [row.curvature for row in rows]
    return LogisticModel(np.array(weights), np.array(hessian), rows[0].n_rows)


def train_fraud_model(raw: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit the model, store it in the warehouse and return its table."""
    return warehouse.store(
        MODEL_TABLE, model_to_rows(warehouse.spark, fit_fraud_model(raw))
    )


def with_scores(transactions: DataFrame, model: LogisticModel | None) -> DataFrame:
    """Add the fraud probability as ``score``; null for invalid rows or if ``model`` is None."""
    weights = lit(model.weights.tolist() if model else None).cast("array<double>")
    score = probability(margin(FEATURES, weights)).alias("score")
    return with_features(transactions).select(*transactions.columns, score)


def fraud_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store the interpretable fraud model, and return its weights."""
    raw = datasets.raw_transactions(spark, data_dir)
    return train_fraud_model(raw, Warehouse.temporary(spark)).drop("curvature")
