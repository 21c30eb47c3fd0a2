"""L2-regularised logistic regression for small feature sets, fitted with Newton's method.

Each pass is one Spark aggregation shared by any number of models, and collects only the loss,
gradient and a small Hessian per model. Warm-started from a fit to a coarse histogram of the data,
it reaches the exact optimum in about three passes, where MLlib's L-BFGS takes dozens. It also
returns the Hessian needed for incremental training.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log1p,
    when,
)

_MAX_PASSES = 100
# Convergence threshold on the decrease in mean loss predicted by the Newton step.
_TOLERANCE = 1e-11
# Number of most populated histogram cells used for the warm start. Does not affect the optimum.
_MAX_CELLS = 20_000

# Maps candidate weights to losses, keyed by model index. Models without rows are omitted.
_LossFunction = Callable[[Mapping[int, np.ndarray]], dict[int, "Loss"]]


@dataclass(frozen=True, eq=False)
class LogisticModel:
    """Fitted weights (intercept last), the total loss Hessian at those weights, and row count."""

    weights: np.ndarray
    curvature: np.ndarray
    n_rows: int


@dataclass(frozen=True, eq=False)
class Loss:
    """The total log loss over a set of rows at given weights, with its gradient and Hessian."""

    n_rows: int
    n_positive: int
    value: float
    gradient: np.ndarray
    curvature: np.ndarray

    @staticmethod
    def aggregates(features: Sequence[str]) -> list[Column]:
        """Build the loss aggregates for rows with the features, a 0/1 ``label`` and ``margin``."""
        terms = [*[f"`{name}`" for name in features], "1"]
        prob_sql = "1 / (1 + exp(-margin))"
        gradient = [f"sum(({prob_sql} - label) * {x})" for x in terms]
        hessian = [
            f"sum({prob_sql} * (1 - {prob_sql}) * {x} * {y})"
            for i, x in enumerate(terms)
            for y in terms[i:]
        ]
        return [
            count("*").alias("n_rows"),
            F.sum("label").alias("n_positive"),
            F.sum(log_loss(col("margin"), col("label"))).alias("value"),
            expr(f"array({', '.join(gradient)})").alias("gradient"),
            expr(f"array({', '.join(hessian)})").alias("curvature"),
        ]

    @classmethod
    def from_row(cls, row: Row) -> "Loss":
        """Build a ``Loss`` from a row of ``aggregates`` results."""
        n_terms = len(row.gradient)
        upper = np.zeros((n_terms, n_terms))
        upper[np.triu_indices(n_terms)] = row.curvature
        hessian = upper + np.triu(upper, 1).T
        return cls(
            row.n_rows, row.n_positive, row.value, np.array(row.gradient), hessian
        )

    @classmethod
    def of_points(cls, points: np.ndarray, weights: np.ndarray) -> "Loss":
        """Compute the loss over weighted points, each given as ``[count, label, *terms]``."""
        counts = points[:, 0]
        labels = points[:, 1]
        terms = points[:, 2:]
        margins = terms @ weights
        probs = np.exp(-np.logaddexp(0, -margins))
        total_loss = counts @ (np.logaddexp(0, margins) - labels * margins)
        gradient = terms.T @ (counts * (probs - labels))
        hessian = (terms.T * (counts * probs * (1 - probs))) @ terms
        return cls(
            int(counts.sum()), int(counts @ labels), total_loss, gradient, hessian
        )


def margin(features: Sequence[str], weights: Column) -> Column:
    """Compute a row's log odds from an array of weights (intercept last)."""
    intercept = weights[len(features)]
    return sum((weights[i] * col(name) for i, name in enumerate(features)), intercept)


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the sigmoid function."""
    return 1 / (1 + exp(-log_odds))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true label, avoiding overflow."""
    return (
        log1p(exp(-F.abs(log_odds))) + greatest(log_odds, lit(0.0)) - label * log_odds
    )


def fit_models(
    examples: DataFrame,
    features: Sequence[str],
    model_specs: Sequence[tuple[Column, float]],
) -> list[LogisticModel | None]:
    """Fit one model per (row filter, penalty) pair, sharing passes over the data.

    Each model minimises the mean log loss plus the penalty times the sum of its squared weights,
    excluding the intercept. A model is None unless its training rows contain both classes.
    """
    model_indices = array(
        *[when(condition, i) for i, (condition, _) in enumerate(model_specs)]
    )
    tagged_examples = examples.withColumn("problems", model_indices)
    models: list[LogisticModel | None] = [None] * len(model_specs)
    for loss_fn in (
        _build_approx_loss_fn(tagged_examples, features),
        _build_exact_loss_fn(tagged_examples, features),
    ):
        solvers = [
            _NewtonSolver(
                model.weights if model else np.zeros(len(features) + 1), penalty
            )
            for model, (_, penalty) in zip(models, model_specs)
        ]
        models = _run_until_converged(solvers, loss_fn)
    return models


def weights_literal(weights: Sequence[Sequence[float] | None]) -> Column:
    """Encode weight arrays as a single literal to avoid new code generation on each pass."""
    return from_json(lit(json.dumps(weights)), "array<array<double>>")


class _NewtonSolver:
    """Newton solver for one model. Backtracks by halving any step that increases the objective."""

    def __init__(self, start: np.ndarray, penalty: float):
        self.weights = start
        self.finished = False
        self.model: LogisticModel | None = None
        self._ridge = np.diag([2 * penalty] * (len(start) - 1) + [0.0])
        self._best_weights = self.weights
        self._best_objective = np.inf

    def advance(self, loss: Loss | None) -> None:
        if loss is None or loss.n_positive in (0, loss.n_rows):
            self.finished = True
            return
        penalty_gradient = self._ridge @ self.weights
        objective = loss.value / loss.n_rows + self.weights @ penalty_gradient / 2
        if objective > self._best_objective + _TOLERANCE:
            self.weights = (self.weights + self._best_weights) / 2
            return
        gradient = loss.gradient / loss.n_rows + penalty_gradient
        hessian = loss.curvature / loss.n_rows + self._ridge
        step = np.linalg.solve(hessian, gradient)
        self._best_weights, self._best_objective = self.weights, objective
        self.weights = self.weights - step
        if gradient @ step < _TOLERANCE:
            self.finished = True
            self.model = LogisticModel(self.weights, hessian * loss.n_rows, loss.n_rows)


def _run_until_converged(
    solvers: Sequence[_NewtonSolver], loss_fn: _LossFunction
) -> list[LogisticModel | None]:
    for _ in range(_MAX_PASSES):
        weights_by_model = {
            i: solver.weights for i, solver in enumerate(solvers) if not solver.finished
        }
        if not weights_by_model:
            return [solver.model for solver in solvers]
        losses = loss_fn(weights_by_model)
        for i in weights_by_model:
            solvers[i].advance(losses.get(i))
    raise ArithmeticError(
        f"logistic regression did not converge in {_MAX_PASSES} passes"
    )


def _build_exact_loss_fn(
    tagged_examples: DataFrame, features: Sequence[str]
) -> _LossFunction:
    """Build a loss function over all rows that runs one Spark aggregation per call."""
    exploded = tagged_examples.withColumn("problem", explode("problems"))
    aggregates = Loss.aggregates(features)
    row_margin = margin(features, col("weights"))

    def compute_losses(weights: Mapping[int, np.ndarray]) -> dict[int, Loss]:
        weights_lookup = [
            weights[i].tolist() if i in weights else None
            for i in range(max(weights) + 1)
        ]
        losses = (
            exploded.withColumn(
                "weights", get(weights_literal(weights_lookup), "problem")
            )
            .filter(col("weights").isNotNull())
            .withColumn("margin", row_margin)
            .groupBy("problem")
            .agg(*aggregates)
        )
        return {row.problem: Loss.from_row(row) for row in losses.collect()}

    return compute_losses


def _build_approx_loss_fn(
    tagged_examples: DataFrame, features: Sequence[str]
) -> _LossFunction:
    """Build a loss function that approximates the rows in each unit grid cell by their mean."""
    mean_terms = array(*map(avg, features), lit(1.0))
    cells = (
        tagged_examples.groupBy(
            "problems", "label", *[floor(name) for name in features]
        )
        .agg(count("*").alias("n_rows"), mean_terms.alias("terms"))
        .orderBy(desc("n_rows"))
        .take(_MAX_CELLS)
    )
    points_by_model = defaultdict(list)
    for cell in cells:
        for model_index in cell.problems:
            points_by_model[model_index].append([cell.n_rows, cell.label, *cell.terms])
    point_arrays = {
        model_index: np.array(points) for model_index, points in points_by_model.items()
    }

    def compute_losses(weights: Mapping[int, np.ndarray]) -> dict[int, Loss]:
        return {
            i: Loss.of_points(point_arrays[i], weights[i])
            for i in weights
            if i in point_arrays
        }

    return compute_losses
