"""Weekly walk-forward backtesting of the fraud model on held-out data."""

from collections.abc import Mapping, Sequence
from itertools import product
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, try_divide

from tallyhouse.learning.fraud_model import FEATURES, PENALTY, build_labelled_examples
from tallyhouse.learning.logistic import fit_models, log_loss, margin
from tallyhouse.operators.running import with_running_aggregates
from tallyhouse.schema import LAST_STEP, STEPS_PER_WEEK
from tallyhouse.session import create_small_dataframe
from tallyhouse.sources import datasets
from tallyhouse.storage.scratch import materialize

PENALTIES = {"weak": PENALTY / 10, "medium": PENALTY, "strong": PENALTY * 10}


def evaluate(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_test``, ``log_loss`` and exact ``auc`` for each group containing both classes.

    ``scored`` has a 0/1 ``label`` and the log odds in ``margin``. Ties count as 0.5 in the AUC.
    """
    stats_by_margin = materialize(
        scored.groupBy(*group_cols, "margin").agg(
            count_if(col("label") == 1).alias("n_fraud"),
            count_if(col("label") == 0).alias("n_other"),
            F.sum(log_loss(col("margin"), col("label"))).alias("loss"),
        )
    )
    n_fraud = F.sum("n_fraud")
    n_other = F.sum("n_other")
    concordant_pairs = F.sum(
        col("n_fraud") * (col("n_other_below") + col("n_other") / 2)
    )
    return (
        with_running_aggregates(
            stats_by_margin, group_cols, ["margin"], sums={"n_other_below": "n_other"}
        )
        .groupBy(*group_cols)
        .agg(
            (n_fraud + n_other).alias("n_test"),
            (F.sum("loss") / (n_fraud + n_other)).alias("log_loss"),
            try_divide(concordant_pairs, n_fraud.cast("double") * n_other).alias("auc"),
        )
        .filter(col("auc").isNotNull())
    )


def backtest(raw: DataFrame, penalties: Mapping[str, float] = PENALTIES) -> DataFrame:
    """Evaluate each penalty on each week after the first, training on all preceding weeks."""
    week = F.ceil(col("step") / STEPS_PER_WEEK)
    month_transactions = raw.filter(col("step").between(1, LAST_STEP)).withColumn(
        "week", week
    )
    examples = build_labelled_examples(month_transactions, "week")
    trials = list(product(range(2, ceil(LAST_STEP / STEPS_PER_WEEK) + 1), penalties))
    model_specs = [
        (col("week") < test_week, penalties[name]) for test_week, name in trials
    ]
    fitted_models = create_small_dataframe(
        raw.sparkSession,
        [
            (*trial, model.n_rows, model.weights.tolist())
            for trial, model in zip(trials, fit_models(examples, FEATURES, model_specs))
            if model
        ],
        "test_week bigint, penalty string, n_train bigint, weights array<double>",
    )
    test_examples = examples.join(
        broadcast(fitted_models), col("week") == col("test_week")
    )
    scored = test_examples.withColumn("margin", margin(FEATURES, col("weights")))
    return evaluate(scored, ["test_week", "penalty", "n_train"])


def fraud_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud model's log loss and AUC on held-out weeks for three L2 penalties."""
    return backtest(datasets.raw_transactions(spark, data_dir))
