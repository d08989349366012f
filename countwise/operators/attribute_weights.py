"""Attribute weighting for naive Bayes (Zaidi, Cerquides, Carman and Webb, 2013).

Each smoothed factor is raised to its position's weight. The log loss is convex in the weights, so
a projected quasi-Newton method (L-BFGS) finds the optimum. Duplicate records are merged, and each
pass aggregates three values per position, so its cost scales with the number of cells. Only the
optimizer step is computed in Python.
"""

from collections import deque
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.operators.count_model import CountModel
from countwise.operators.counting import deduplicate_with_weights
from countwise.operators.smoothed_rule import (
    SmoothedClassifier,
    predict_from_scores,
    with_posteriors,
)
from countwise.sources.scratch import cached
from countwise.sources.tables import collect_bounded

LEAST_WEIGHT, MOST_WEIGHT = 0.0, 2.0
LBFGS_HISTORY_SIZE = 20
# Smaller steps change the loss by no more than rounding error.
MIN_STEP_SIZE = 1e-9


class _LossPoint(NamedTuple):
    """A weight vector with its total log loss, gradient and Hessian diagonal."""

    weights: np.ndarray
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    @property
    def room(self) -> np.ndarray:
        """Distance from each weight to its bound in the descent direction."""
        return np.where(
            self.gradient > 0, self.weights - LEAST_WEIGHT, MOST_WEIGHT - self.weights
        )

    @property
    def excess(self) -> float:
        """Upper bound on the optimality gap, which holds because the loss is convex."""
        return float(np.abs(self.gradient) @ self.room)


def learn_weights(
    classifier: SmoothedClassifier, records: DataFrame, tolerance: float = 0.01
) -> dict[int, float]:
    """Learn per-position weights that approximately minimize the log loss on ``records``.

    Weights start at one, and only steps that reduce the loss are accepted. Optimization stops when
    the loss is provably within relative ``tolerance`` of the minimum, or cannot be reduced further
    at double precision.
    """
    model = classifier.model
    labeled_records = records.select(
        "features", model.classes.place_of().alias("own")
    ).dropna(subset="own")
    deduped = deduplicate_with_weights(labeled_records, "features", "own")
    with cached(classifier.evidence(deduped).drop("features")) as evidence:
        loss_fn = partial(_evaluate_loss, model, evidence)
        best, history = loss_fn(np.ones(model.width)), deque(maxlen=LBFGS_HISTORY_SIZE)
        while best.excess > tolerance * (best.loss - best.excess):
            if improved := _backtracking_line_search(
                loss_fn, best, _lbfgs_direction(best, history)
            ):
                history.append(
                    (improved.weights - best.weights, improved.gradient - best.gradient)
                )
                best = improved
            elif history:
                history.clear()
            else:
                break
    return {pos: float(best.weights[pos]) for pos in model.positions}


def predict_weighted(
    classifier: SmoothedClassifier, weights: Mapping[int, float], records: DataFrame
) -> DataFrame:
    """Add ``prediction`` and its ``posterior`` using the given attribute weights."""
    model = classifier.model
    weight_vector = [weights.get(pos, 1.0) for pos in range(model.width)]
    scored = _with_weighted_scores(model, classifier.evidence(records), weight_vector)
    return predict_from_scores(scored.drop("_entries", "_priors"), model.classes)


def _with_weighted_scores(
    model: CountModel, evidence: DataFrame, weights: Iterable[float]
) -> DataFrame:
    """Add ``log_scores``, multiplying each attribute's log factor by its weight."""
    return (
        evidence.withColumn(
            "_weights",
            constants.parameter_array(constants.double_array(weights), "_entries"),
        )
        .withColumn(
            "log_scores", model.add_up("_priors[k]", "entry[k] * get(_weights, i)")
        )
        .drop("_weights")
    )


def _evaluate_loss(
    model: CountModel, evidence: DataFrame, weights: np.ndarray
) -> _LossPoint:
    """Compute the loss and its derivatives in a single pass.

    The derivatives come from the means and variances of the log factors under the posteriors.
    """
    classes = model.classes
    loss_per_cell = (
        "try_divide(log_total - log_scores[own], size(array_compact(_entries)))"
    )
    sums = (
        with_posteriors(_with_weighted_scores(model, evidence, weights), classes)
        .withColumn("loss_per_cell", F.expr(loss_per_cell))
        .select("*", F.posexplode_outer("_entries").alias("pos", "logs"))
        .filter("logs IS NOT NULL")
        .withColumn("mean", classes.total("posteriors[k] * logs[k]"))
        .withColumn("variance", classes.total("posteriors[k] * pow(logs[k] - mean, 2)"))
        .groupBy("pos")
        .agg(
            F.expr("sum(weight * loss_per_cell)"),
            F.expr("sum(weight * (mean - logs[own]))"),
            F.expr("sum(weight * variance)"),
        )
    )
    totals = np.zeros((3, len(weights)))
    for pos, *position_sums in collect_bounded(sums, len(weights), "positions"):
        totals[:, pos] = position_sums
    return _LossPoint(weights, totals[0].sum(), totals[1], totals[2])


def _lbfgs_direction(
    point: _LossPoint, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Compute the L-BFGS search direction for the free weights using the two-loop recursion."""
    is_free = point.room > 0
    pairs = [
        (step * is_free, grad_diff * is_free)
        for step, grad_diff in history
        if step * is_free @ grad_diff > 0
    ]
    direction, alphas = -point.gradient * is_free, []
    for step, grad_diff in reversed(pairs):
        alphas.insert(0, step @ direction / (step @ grad_diff))
        direction = direction - alphas[0] * grad_diff
    # Floor the curvature so the initial step cannot exceed the weight range on a nearly flat loss.
    min_curvature = (
        np.abs(point.gradient) / (MOST_WEIGHT - LEAST_WEIGHT) + np.finfo(float).eps
    )
    direction = direction / np.maximum(point.curvature, min_curvature)
    for (step, grad_diff), alpha in zip(pairs, alphas, strict=True):
        direction = direction + step * (
            alpha - grad_diff @ direction / (step @ grad_diff)
        )
    return direction


def _backtracking_line_search(
    loss_fn: Callable[[np.ndarray], _LossPoint], point: _LossPoint, step: np.ndarray
) -> _LossPoint | None:
    """Halve the step until the clipped weights reduce the loss. Return that point, or ``None``."""
    while np.abs(step).max(initial=0) > MIN_STEP_SIZE:
        weights = np.clip(point.weights + step, LEAST_WEIGHT, MOST_WEIGHT)
        is_descent = point.gradient @ (weights - point.weights) < 0
        if is_descent and (trial := loss_fn(weights)).loss < point.loss:
            return trial
        step = step / 2
    return None
