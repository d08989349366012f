"""Unsmoothed naive Bayes: a class's prior times its likelihoods for a record's values.

A value unseen in a class is skipped, which *favours* that class, since every likelihood is at most
one. Factors are multiplied as doubles in position order, so results are bitwise identical
regardless of partitioning. A record with hundreds of attributes can underflow to zero for every
class, in which case it has no prediction.
:mod:`countwise.operators.smoothed_rule` avoids both the unseen-value bias and the underflow.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import ClassLabels
from countwise.layout import ENTRY_KEY, is_class_row
from countwise.operators.count_model import MOST_SIDE_BY_SIDE, CountModel
from countwise.operators.counting import build_count_table
from countwise.operators.long_form import LongFormClassifier
from countwise.operators.probabilities import probability_table
from countwise.operators.records import count_cells
from countwise.sources.scratch import materialize
from countwise.sources.tables import TooManyRowsError, collect_bounded


def argmax_label(classes: ClassLabels, scores: str = "scores") -> Column:
    """Return the label with the highest positive score, or null. Ties go to the first class."""
    max_score = f"array_max({scores})"
    index = F.expr(
        f"if({max_score} > 0, int(array_position({scores}, {max_score})) - 1, NULL)"
    )
    return classes.label_at(index)


def likelihoods(counts: Column, cell_totals: Column) -> Column:
    """Divide each class's count by its total cell count, returning null for zero counts."""
    return F.zip_with(counts, cell_totals, lambda n, total: F.when(n > 0, n / total))


@dataclass(frozen=True)
class ProductClassifier:
    """Multiplies ``priors`` by ``factors``, a likelihood expression over the model's rows."""

    model: CountModel
    priors: list[float]
    factors: Column

    @classmethod
    def fit(cls, records: DataFrame) -> "ProductClassifier | LongFormClassifier":
        """Train on labeled records, with any number of classes and positions."""
        counts = materialize(build_count_table(records))
        try:
            return cls.from_model(
                _pivot_to_count_model(counts, "n", _candidates(counts))
            )
        except TooManyRowsError:
            table = materialize(probability_table(counts))
            return LongFormClassifier.from_probabilities(table, _candidates(table))

    @classmethod
    def from_model(cls, model: CountModel) -> "ProductClassifier":
        """Build a classifier from an existing count model."""
        factors = likelihoods(F.col("counts"), constants.double_array(model.cells))
        return cls(model, model.priors, factors)

    @classmethod
    def from_probabilities(
        cls, table: DataFrame, class_list: DataFrame | None = None
    ) -> "ProductClassifier | LongFormClassifier":
        """Build a classifier from a probability table as is, excluding labels without a prior.

        If a ``class_list`` of ``label`` and ``tie_order`` is given, only its classes are
        candidates, and ties are broken by ``tie_order`` instead of by the smallest label.
        """
        table = materialize(table.select(*ENTRY_KEY, "p"))
        candidates = _candidates(table, class_list)
        try:
            # Each key has one probability, so pivoting them like counts leaves them unchanged.
            model = _pivot_to_count_model(table, "p", candidates)
        except TooManyRowsError:
            return LongFormClassifier.from_probabilities(table, candidates)
        return cls(model, model.records, model.classes.each("nullif(counts[k], 0D)"))

    @property
    def classes(self) -> ClassLabels:
        """The candidate class labels."""
        return self.model.classes

    def scores(self, records: DataFrame) -> DataFrame:
        """Add ``scores``, an array with one score per class."""
        return self._scored(records).drop("_entries", "_priors")

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``score``; both are null if every class scores zero."""
        score = F.expr("nullif(array_max(scores), 0D)")
        output_cols = {"prediction": argmax_label(self.classes), "score": score}
        return self.scores(records).withColumns(output_cols).drop("scores")

    def class_scores(self, records: DataFrame) -> DataFrame:
        """Return one row per record and ``candidate`` class, with its ``score`` and ``n_skipped``.

        ``n_skipped`` counts the record's attributes for which the class has no likelihood.
        """
        count_cols = {
            "_cells": count_cells(),
            "_used": self.model.add_up("0D", "sign(entry[k])"),
        }
        scored = self._scored(records).withColumns(count_cols)
        return self.classes.unpack(scored, "scores", "score").select(
            *records.columns,
            "candidate",
            "score",
            F.expr("int(_cells - _used[_place]) n_skipped"),
        )

    def predict_wide(self, records: DataFrame, record_id: str) -> DataFrame:
        """Return the ``prediction`` and ``stable_prediction`` for each unique ``record_id``.

        The latter is computed in log space to avoid underflow. ``log_score`` is the logarithm of
        the highest product.
        """
        log_scores = self.model.add_up("ln(_priors[k])", "ln(entry[k])")
        with_factors = self.model.lookup(self.factors).gather_by_id(records, record_id)
        scored = self._multiplied(with_factors).withColumn("_logs", log_scores)
        return scored.select(
            record_id,
            argmax_label(self.classes).alias("prediction"),
            self.classes.label_at(self.classes.best("_logs")).alias(
                "stable_prediction"
            ),
            F.array_max("_logs").alias("log_score"),
        )

    def _scored(self, records: DataFrame) -> DataFrame:
        return self._multiplied(self.model.lookup(self.factors).gather(records))

    def _multiplied(self, with_factors: DataFrame) -> DataFrame:
        with_priors = with_factors.withColumn(
            "_priors", constants.double_array(self.priors)
        )
        return with_priors.withColumn("scores", self.model.multiply("_priors[k]"))


def _candidates(table: DataFrame, class_list: DataFrame | None = None) -> DataFrame:
    """Return the class rows eligible for prediction, each with its ``tie_order``."""
    if class_list is None:
        return table.filter(is_class_row()).withColumn("tie_order", F.col("label"))
    return table.filter(is_class_row()).join(class_list, "label")


def _pivot_to_count_model(
    table: DataFrame, number: str, candidates: DataFrame
) -> CountModel:
    class_rows = collect_bounded(
        candidates.select("tie_order", "label"), MOST_SIDE_BY_SIDE, "labels"
    )
    classes = ClassLabels([row.label for row in sorted(class_rows)])
    return CountModel.from_parts(classes.with_counts(table, number), classes)
