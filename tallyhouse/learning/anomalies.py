"""Unsupervised anomaly detection for transactions.

Uses HBOS (Goldstein and Dengel, "Histogram-based outlier score", KI 2012). Each feature is
discretised into a fixed number of bins. A transaction's score is the sum of its bins' negative log
relative frequencies among transactions of the same type.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    floor,
    hour,
    least,
    lit,
    log10,
    posexplode,
    when,
    zeroifnull,
)

from tallyhouse.functions.values import positive_or_null, is_finite, is_merchant
from tallyhouse.learning.logistic import weights_literal
from tallyhouse.schema import HALF_CENT, PAYMENT_TYPES
from tallyhouse.sources import datasets

# Bins per feature; the last bin is reserved for missing or invalid values.
_N_BINS = 32


def with_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Add a finite ``score``, where higher is more anomalous. Ids and flags are not used."""
    type_index = zeroifnull(array_position(lit(list(PAYMENT_TYPES)), col("type")))
    bin_ids = [
        (type_index * _N_BINS + feature_bin).cast("int")
        for feature_bin in _bin_features()
    ]
    counts = np.zeros((len(bin_ids), len(PAYMENT_TYPES) + 1, _N_BINS))
    histogram = (
        transactions.select(posexplode(array(*bin_ids))).groupBy("pos", "col").count()
    )
    for feature_index, bin_id, count in histogram.collect():
        counts[feature_index, bin_id // _N_BINS, bin_id % _N_BINS] = count
    bin_scores = np.log((counts.max(axis=2, keepdims=True) + 1) / (counts + 1))
    score_lookup = weights_literal(bin_scores.reshape(len(bin_ids), -1).tolist())
    return transactions.withColumn(
        "score", sum(score_lookup[i][bin_id] for i, bin_id in enumerate(bin_ids))
    )


def anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for every transaction, to help detect unlabelled fraud."""
    scored = with_anomaly_scores(datasets.raw_transactions(spark, data_dir))
    return scored.select("transactionID", "type", "amount", "isFraud", "score")


def _bin_features() -> list[Column]:
    amount = positive_or_null("amount")
    balance = positive_or_null("oldbalanceOrg")

    def balance_reconciles(old_col: str, new_col: str) -> Column:
        return F.abs(F.abs(col(new_col) - col(old_col)) - amount) <= HALF_CENT

    features = [
        2 * log10(amount + 1),
        when(amount > balance, 6).otherwise(5 * amount / balance),
        hour("timestamp"),
        balance_reconciles("oldbalanceOrg", "newbalanceOrig"),
        is_merchant("nameDest")
        | balance_reconciles("oldbalanceDest", "newbalanceDest"),
    ]
    return [_bin_index(feature.cast("double")) for feature in features]


def _bin_index(value: Column) -> Column:
    capped_index = floor(least(value, lit(_N_BINS - 2)))
    return when(is_finite(value), capped_index).otherwise(_N_BINS - 1)
