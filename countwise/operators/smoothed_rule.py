"""Standard naive Bayes with additive smoothing, scored in log space.

A class's likelihood for a value is ``(count + alpha) / (records + alpha * distinct values)``, so an
unseen value penalizes that class. Values unseen in every class are skipped for all classes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import TIE_TOLERANCE, ClassLabels
from countwise.layout import is_class_row
from countwise.operators.count_model import MOST_SIDE_BY_SIDE, CountModel, find_classes
from countwise.operators.counting import build_count_table
from countwise.operators.long_smoothed import LongFormSmoothedClassifier
from countwise.sources.scratch import materialize
from countwise.sources.tables import TooManyRowsError


def winner(classes: ClassLabels, log_scores: str = "log_scores") -> Column:
    """Return the highest-scoring label. Ties within rounding error go to the smallest label."""
    return classes.label_at(classes.best(log_scores))


def with_posteriors(scored: DataFrame, classes: ClassLabels) -> DataFrame:
    """Add ``posteriors``, the softmax of ``log_scores``, and ``log_total``, their log-sum-exp.

    The maximum log score is subtracted before exponentiating to prevent underflow.
    """
    output_cols = {
        "posteriors": classes.each("_odds[k] / _all_odds"),
        "log_total": F.expr("_top + ln(_all_odds)"),
    }
    return (
        scored.withColumn("_top", F.array_max("log_scores"))
        .withColumn("_odds", classes.each("exp(log_scores[k] - _top)"))
        .withColumn("_all_odds", classes.total("_odds[k]"))
        .withColumns(output_cols)
        .drop("_top", "_odds", "_all_odds")
    )


def predict_from_scores(scored: DataFrame, classes: ClassLabels) -> DataFrame:
    """Replace ``log_scores`` with the ``prediction`` and its ``posterior`` probability."""
    output_cols = {
        "prediction": classes.label_at("_best"),
        "posterior": F.get("posteriors", "_best"),
    }
    return (
        with_posteriors(scored, classes)
        .withColumn("_best", classes.best("log_scores"))
        .withColumns(output_cols)
        .drop("_best", "log_scores", "posteriors", "log_total")
    )


@dataclass(frozen=True)
class SmoothedClassifier:
    """Naive Bayes classifier that adds the smoothing strength ``alpha`` to every count."""

    model: CountModel
    alpha: float = 1.0

    def __post_init__(self) -> None:
        _validate_alpha(self.alpha)

    @classmethod
    def fit(cls, records: DataFrame, alpha: float = 1.0) -> "SmoothedClassifier":
        """Train on labeled records. For any number of classes, see :func:`fit_smoothed`."""
        return cls(CountModel.fit(records), alpha)

    @property
    def classes(self) -> ClassLabels:
        """The candidate class labels."""
        return self.model.classes

    @property
    def factors(self) -> Column:
        """Each class's likelihood, as an expression over the model's rows."""
        smoothing = self.model.n_values[F.col("pos")] * self.alpha
        class_sizes = constants.double_array(self.model.records)
        return F.zip_with(
            "counts", class_sizes, lambda n, size: (n + self.alpha) / (size + smoothing)
        )

    @property
    def log_factors(self) -> Column:
        """The natural logarithms of the factors."""
        return F.transform(self.factors, lambda factor: F.log(factor))

    def evidence(self, records: DataFrame) -> DataFrame:
        """Add the log priors as ``_priors`` and per-attribute log likelihoods as ``_entries``."""
        log_priors = constants.parameter_array(
            constants.double_array(self.model.log_priors), "_entries"
        )
        return (
            self.model.lookup(self.log_factors)
            .gather(records)
            .withColumn("_priors", log_priors)
        )

    def log_scores(self, records: DataFrame) -> DataFrame:
        """Add ``log_scores``, an array with one log score per class."""
        scored = self.evidence(records).withColumn(
            "log_scores", self.model.add_up("_priors[k]")
        )
        return scored.drop("_entries", "_priors")

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``posterior``."""
        return predict_from_scores(self.log_scores(records), self.classes)

    def posteriors(self, records: DataFrame) -> DataFrame:
        """Return one row per record and ``candidate``, with ``posterior`` and a ``chosen`` flag."""
        scored = with_posteriors(self.log_scores(records), self.classes)
        with_best_class = scored.withColumn("_best", self.classes.best("log_scores"))
        return self.classes.unpack(with_best_class, "posteriors", "posterior").select(
            *records.columns,
            "candidate",
            "posterior",
            F.expr("_place = _best AS chosen"),
        )

    def probability_table(self) -> DataFrame:
        """Return priors, and likelihoods for every class and known value, including zero counts."""
        priors = constants.double_array(self.model.priors)
        by_class = F.arrays_zip(
            constants.string_array(self.classes.labels).alias("label"),
            F.col("counts").cast("array<bigint>").alias("n"),
            F.when(is_class_row(), priors).otherwise(self.factors).alias("p"),
        )
        return self.model.rows.select("pos", "value", F.inline(by_class))

    def explain(self, records: DataFrame) -> DataFrame:
        """Add ``prediction``, ``runner_up`` and columns that explain the margin between them.

        ``odds`` is the ratio of their scores. ``top_pos`` and ``top_value`` identify the attribute
        that most favours the prediction, and ``top_ratio`` is that attribute's likelihood ratio.
        """
        classes = self.classes
        log_ratios = "transform(_entries, logs -> logs[_first] - logs[_second])"
        max_mask = f"transform(_leads, lead -> lead >= _top_lead - {TIE_TOLERANCE}D)"
        return (
            self.evidence(records)
            .withColumn("_scores", self.model.add_up("_priors[k]"))
            .withColumn("_first", classes.best("_scores"))
            .withColumn("_others", classes.each("if(_first = k, NULL, _scores[k])"))
            .withColumn("_second", classes.best("_others"))
            .withColumn("_leads", F.expr(log_ratios))
            .withColumn("_top_lead", F.array_max("_leads"))
            .withColumn(
                "top_pos",
                F.expr(f"int(nullif(array_position({max_mask}, true), 0) - 1)"),
            )
            .select(
                *records.columns,
                classes.label_at("_first").alias("prediction"),
                classes.label_at("_second").alias("runner_up"),
                F.expr("exp(_scores[_first] - _scores[_second]) AS odds"),
                "top_pos",
                F.get("features", "top_pos").alias("top_value"),
                F.exp("_top_lead").alias("top_ratio"),
            )
        )


AnySmoothedClassifier = SmoothedClassifier | LongFormSmoothedClassifier


def fit_smoothed(records: DataFrame, alpha: float = 1.0) -> AnySmoothedClassifier:
    """Train on labeled records, with any number of classes and positions."""
    return smoothed_from_counts(materialize(build_count_table(records)), alpha)


def smoothed_from_counts(
    counts: DataFrame, alpha: float = 1.0
) -> AnySmoothedClassifier:
    """Build a classifier from stored or materialized counts, using long form if it is too wide."""
    _validate_alpha(alpha)
    try:
        classes = find_classes(counts.filter(is_class_row()), MOST_SIDE_BY_SIDE)
        model = CountModel.from_parts(classes.with_counts(counts, "n"), classes)
    except TooManyRowsError:
        return LongFormSmoothedClassifier.from_counts(counts, alpha)
    return SmoothedClassifier(model, alpha)


def _validate_alpha(alpha: float) -> None:
    if not alpha > 0:
        raise ValueError(f"the smoothing strength must be above zero, not {alpha}")
