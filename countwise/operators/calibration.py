"""Posterior quality metrics, prior adjustment and temperature scaling for the smoothed model."""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import ClassLabels
from countwise.operators.counting import labeled
from countwise.operators.evaluation import is_correct
from countwise.operators.smoothed_rule import (
    SmoothedClassifier,
    predict_from_scores,
    with_posteriors,
)
from countwise.sources.scratch import materialize
from countwise.sources.tables import create_literal_df

# Posteriors are rounded to this many decimals so that floating-point noise does not break ties.
POSTERIOR_DECIMALS = 9
# Roughly the square root of the number of rounded posteriors: ranking uses two stages of this size.
RANK_BUCKETS = 2**15

COLDEST, HOTTEST = 0.1, 10.0
TEMPERATURE_PRECISION = 1e-10


def roc_auc(classifier: SmoothedClassifier, test_df: DataFrame) -> DataFrame:
    """Compute the one-vs-rest ROC AUC for each class.

    The result is exact, with ties counted as half. Pairwise wins are aggregated within posterior
    buckets and then across buckets, so no single task has to rank an entire class.
    """
    classes = classifier.classes
    scored_df = with_posteriors(classifier.log_scores(labeled(test_df)), classes)
    is_positive = F.col("candidate") == F.col("label")
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    levels_df = (
        classes.unpack(scored_df, "posteriors", "posterior")
        .groupBy("candidate", F.round("posterior", POSTERIOR_DECIMALS).alias("level"))
        .agg(
            F.count_if(is_positive).alias("n_positive"),
            F.count_if(~is_positive).alias("n_negative"),
        )
        .withColumns(
            {"wins": n_pairs / 2, "bucket": F.floor(F.col("level") * RANK_BUCKETS)}
        )
    )
    zero_counts_df = create_literal_df(
        test_df.sparkSession,
        [(label, -1, 0, 0, 0.0) for label in classes.labels],
        "candidate string, bucket bigint, n_positive bigint, n_negative bigint, wins double",
    )
    buckets_df = _aggregate_pairwise_wins(
        levels_df, ["candidate", "bucket"], "level"
    ).unionByName(zero_counts_df)
    return _aggregate_pairwise_wins(buckets_df, ["candidate"], "bucket").select(
        F.col("candidate").alias("label"),
        "n_positive",
        "n_negative",
        F.try_divide("wins", n_pairs).alias("auc"),
    )


def _aggregate_pairwise_wins(
    groups_df: DataFrame, partition_cols: list[str], order_col: str
) -> DataFrame:
    """Aggregate ordered groups, adding each group's wins over the negatives in lower groups."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = F.coalesce(F.sum("n_negative").over(window), F.lit(0)).cast(
        "double"
    )
    ranked_df = groups_df.withColumn(
        "wins", F.col("wins") + F.col("n_positive") * negatives_below
    )
    sums = [F.sum(name).alias(name) for name in ("n_positive", "n_negative", "wins")]
    return ranked_df.groupBy(*partition_cols).agg(*sums)


def calibration_table(predicted_df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare confidence with accuracy in equal-width bins of the prediction's ``posterior``.

    ``coverage`` and ``covered_accuracy`` describe the predictions in that bin and all higher bins.
    """
    confidence = F.round("posterior", POSTERIOR_DECIMALS).alias("confidence")
    bin_index = F.least(F.floor(F.col("confidence") * n_bins), F.lit(n_bins - 1))
    bins_df = (
        labeled(predicted_df)
        .select(confidence, is_correct().alias("correct"))
        .groupBy(bin_index.alias("own_bin"))
        .agg(
            F.count("*").alias("records"),
            F.count_if("correct").alias("right"),
            F.sum("confidence").alias("confidence"),
        )
    )

    def sum_in_bin(column: str) -> Column:
        return F.sum(F.when(F.col("own_bin") == F.col("bin"), F.col(column)))

    def sum_at_or_above(column: str) -> Column:
        return F.sum(F.when(F.col("own_bin") >= F.col("bin"), F.col(column)))

    metrics_df = (
        bins_df.select(
            "*", F.explode(constants.integer_array(range(n_bins))).alias("bin")
        )
        .groupBy("bin")
        .agg(
            sum_in_bin("records").alias("n"),
            (sum_in_bin("confidence") / sum_in_bin("records")).alias("mean_confidence"),
            (sum_in_bin("right") / sum_in_bin("records")).alias("accuracy"),
            (sum_at_or_above("records") / F.sum("records")).alias("coverage"),
            (sum_at_or_above("right") / sum_at_or_above("records")).alias(
                "covered_accuracy"
            ),
        )
    )
    return metrics_df.filter(F.col("mean_confidence").isNotNull())


def estimate_priors(
    classifier: SmoothedClassifier, records: DataFrame, iterations: int
) -> list[float]:
    """Estimate the class priors of unlabeled records by expectation maximization.

    Each iteration rescores the records with the current priors and uses the mean posteriors as
    the next estimate (Saerens, Latinne and Decaestecker, 2002). Only the priors change, so the
    attributes are looked up once and each iteration is a single aggregation.
    """
    classes = classifier.classes
    train_priors = classifier.model.priors
    scored_df = with_posteriors(classifier.log_scores(records), classes)
    posteriors_df, priors = materialize(scored_df.select("posteriors")), train_priors
    for _ in range(iterations):
        prior_ratios = constants.double_array(
            prior / train_prior for prior, train_prior in zip(priors, train_priors)
        )
        (posterior_sums,) = (
            posteriors_df.withColumn(
                "shift", constants.parameter_array(prior_ratios, "posteriors")
            )
            .withColumn("overall", classes.total("posteriors[k] * shift[k]"))
            .agg(classes.sums("posteriors[k] * shift[k] / overall"))
            .first()
        )
        if not any(posterior_sums):
            break
        priors = [class_sum / sum(posterior_sums) for class_sum in posterior_sums]
    return priors


def estimate_label_shift(
    classifier: SmoothedClassifier, records: DataFrame, iterations: int
) -> DataFrame:
    """Return each class's training prior and its estimated prior in ``records``."""
    estimated_priors = estimate_priors(classifier, records, iterations)
    return create_literal_df(
        records.sparkSession,
        zip(classifier.classes.labels, classifier.model.priors, estimated_priors),
        "label string, train_share double, estimated_share double",
    )


def predict_with_priors(
    classifier: SmoothedClassifier, priors: Sequence[float], records: DataFrame
) -> DataFrame:
    """Add ``prediction`` and its ``posterior``, using ``priors`` instead of the training priors."""
    log_priors = constants.double_array(
        math.log(prior) if prior else -math.inf for prior in priors
    )
    scored_df = (
        classifier.evidence(records)
        .withColumn("_priors", log_priors)
        .withColumn("log_scores", classifier.model.add_up("_priors[k]"))
    )
    return predict_from_scores(
        scored_df.drop("_entries", "_priors"), classifier.classes
    )


class _LossPoint(NamedTuple):
    """The mean log loss and its derivatives at one inverse temperature (``sharpness``)."""

    sharpness: float
    n: int
    loss: float
    slope: float
    curvature: float


def fit_temperature(classifier: SmoothedClassifier, holdout_df: DataFrame) -> DataFrame:
    """Return one row with the optimal ``temperature`` and the log loss before and after scaling.

    The loss is convex in the inverse temperature, so a bracketed Newton's method converges in a
    few passes. Records whose label is not a known class are excluded.
    """
    classes = classifier.classes
    known_df = holdout_df.select("features", classes.place_of().alias("own")).filter(
        "own IS NOT NULL"
    )
    margins = classes.each("log_scores[k] - log_scores[own]").alias("leads")
    loss_fn = partial(
        _evaluate_losses,
        materialize(classifier.log_scores(known_df).select(margins)),
        classes,
    )
    schema = "n bigint, temperature double, loss_before double, loss_after double"
    initial_points = loss_fn([1 / HOTTEST, 1.0, 1 / COLDEST])
    if not initial_points:
        return create_literal_df(
            holdout_df.sparkSession, [(0, None, None, None)], schema
        )
    lower_bound, baseline, upper_bound = initial_points
    if upper_bound.slope <= 0:
        best = upper_bound
    elif lower_bound.slope >= 0:
        best = lower_bound
    else:
        best = _minimize_loss(
            loss_fn, baseline, lower_bound.sharpness, upper_bound.sharpness
        )
    result = (best.n, 1 / best.sharpness, baseline.loss, best.loss)
    return create_literal_df(holdout_df.sparkSession, [result], schema)


def _minimize_loss(
    loss_fn: Callable[[list[float]], list[_LossPoint]],
    point: _LossPoint,
    low: float,
    high: float,
) -> _LossPoint:
    """Minimize the loss between ``low`` and ``high`` by Newton's method with bisection fallback."""
    while True:
        low, high = (
            (point.sharpness, high) if point.slope <= 0 else (low, point.sharpness)
        )
        step = -point.slope / point.curvature if point.curvature > 0 else high - low
        if min(abs(step), high - low) <= TEMPERATURE_PRECISION * point.sharpness:
            return point
        candidate = point.sharpness + step
        (point,) = loss_fn([candidate if low < candidate < high else (low + high) / 2])


def _evaluate_losses(
    rivals: DataFrame, classes: ClassLabels, sharpnesses: list[float]
) -> list[_LossPoint]:
    """Evaluate the loss at each inverse temperature, in ascending order of inverse temperature.

    ``rivals`` holds each class's log-score margin over the true class.
    """
    exploded_df = rivals.select(
        "leads", F.explode(constants.double_array(sharpnesses)).alias("sharpness")
    )
    scored_df = exploded_df.withColumn(
        "log_scores", classes.each("leads[k] * sharpness")
    )
    variance = classes.total("posteriors[k] * (leads[k] - mean) * (leads[k] - mean)")
    losses_df = (
        with_posteriors(scored_df, classes)
        .withColumn("mean", classes.total("posteriors[k] * leads[k]"))
        .groupBy("sharpness")
        .agg(F.count("*"), F.avg("log_total"), F.avg("mean"), F.avg(variance))
    )
    return sorted(_LossPoint(*row) for row in losses_df.collect())
