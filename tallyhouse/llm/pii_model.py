"""Classify candidate PII spans with gradient-boosted trees and a calibrated threshold per kind.

The trees are trained with MLlib and compiled into a single SQL expression, so each document's
candidates are scored within its row, without a shuffle or join.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    xxhash64,
)

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.pii_candidates import generate_candidates
from tallyhouse.storage.scratch import materialize

_TREE_LINE = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_MIN_OVERLAP = 0.8
_CALIBRATION_DIVISOR = 4
_MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Trees as SQL expressions over a candidate ``c``, with the score threshold for each kind."""

    trees: tuple[str, ...]
    thresholds: Mapping[str, float]

    def accepted(self, candidates_column: str) -> Column:
        """Keep candidates that score above their kind's threshold. Kinds without one are rejected."""
        score = f"1 / (1 + exp(-2 * ({' + '.join(self.trees) or '0D'})))"
        when_clauses = " ".join(
            f"WHEN '{kind}' THEN {threshold}D"
            for kind, threshold in self.thresholds.items()
        )
        threshold = f"CASE c.kind {when_clauses} ELSE 1D END" if when_clauses else "1D"
        return expr(f"filter(`{candidates_column}`, c -> {score} > {threshold})")


def label_candidates(examples: DataFrame) -> DataFrame:
    """Return the candidates in each ``text``, with ``label`` 1 if they match any ground-truth ``spans``."""
    candidate = col("proposal")

    def matches_candidate(span: Column) -> Column:
        starts, ends = ([span[field], candidate[field]] for field in ("start", "end"))
        intersection = least(*ends) - greatest(*starts)
        union = greatest(*ends) - least(*starts)
        return (span["kind"] == candidate["kind"]) & (
            intersection >= _MIN_OVERLAP * union
        )

    candidates = examples.select(
        xxhash64("text").alias("draw"),
        "spans",
        explode(generate_candidates(text_or_empty())).alias("proposal"),
    )
    label = coalesce(exists("spans", matches_candidate), lit(False)).cast("double")
    return candidates.select("draw", "proposal.*", label.alias("label"))


def fit_span_model(
    examples: DataFrame,
    precision: float = 0.98,
    sample_rows: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 5,
) -> SpanModel:
    """Train on at most ``sample_rows`` candidates from annotated rows of ``text`` and ``spans``.

    A quarter of the texts are held out to find the lowest threshold that reaches ``precision`` for
    each kind. If the examples contain no candidates, the model accepts nothing.
    """
    candidates = (
        label_candidates(examples).orderBy("draw", "kind", "start").limit(sample_rows)
    )
    sample = materialize(candidates).withColumn("features", array_to_vector("features"))
    is_holdout = col("draw") % _CALIBRATION_DIVISOR == 0
    training = sample.filter(~is_holdout)
    if training.isEmpty():
        return SpanModel((), {})
    booster = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.4, seed=0
    ).fit(training)
    score = vector_to_array(col("probability"))[1].alias("score")
    scored = booster.transform(sample.filter(is_holdout)).select("kind", "label", score)
    trees = [
        _tree_to_sql(_TREE_LINE.finditer(tree.toDebugString), weight)
        for tree, weight in zip(booster.trees, booster.treeWeights)
    ]
    return SpanModel(tuple(trees), calibrate(scored, precision))


def calibrate(scored: DataFrame, precision: float) -> dict[str, float]:
    """Return the lowest ``score`` threshold that reaches ``precision`` for each ``kind``.

    Thresholds are midpoints between consecutive observed scores, with a minimum of 0.5.
    """
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    count_exprs = F.sum("label").alias("hits"), count("*").alias("n")
    score_counts = scored.groupBy("kind", "score").agg(*count_exprs)
    curve = score_counts.select(
        "kind",
        (F.sum("hits").over(score_window) / F.sum("n").over(score_window)).alias(
            "precision"
        ),
        ((col("score") + lead("score", 1, 0.0).over(score_window)) / 2).alias(
            "threshold"
        ),
    )
    thresholds = (
        curve.filter(col("precision") >= precision)
        .groupBy("kind")
        .agg(F.min("threshold"))
    )
    return {
        kind: max(threshold, _MIN_THRESHOLD)
        for kind, threshold in sorted(thresholds.collect())
    }


def _tree_to_sql(nodes: Iterator[re.Match], weight: float) -> str:
    """Convert the next subtree in the preorder ``nodes`` iterator to a SQL expression."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction is not None:
        return f"{weight * float(prediction)}D"
    left = _tree_to_sql(nodes, weight)
    right = _tree_to_sql(nodes, weight)
    return (
        f"CASE WHEN c.features[{feature}] <= {threshold}D THEN {left} ELSE {right} END"
    )
