"""Boosting smoothed count models with SAMME (Zhu, Zou, Rosset and Hastie, 2009).

The deduplicated records are materialized once. Their boosting weights are never persisted: each
iteration derives them from the current ensemble members, which are scored in a single lookup. An
iteration recounts cells only for the records that the latest member misclassified, since all other
weights change by a common factor.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import TIE_TOLERANCE, ClassLabels
from countwise.layout import is_class_row
from countwise.operators import smoothed_rule
from countwise.operators.count_model import CountModel, find_classes
from countwise.operators.counting import (
    explode_cells_with_class_rows,
    deduplicate_with_weights,
    labeled,
)
from countwise.operators.smoothed_rule import SmoothedClassifier
from countwise.sources.scratch import ScratchTables, materialize


@dataclass(frozen=True)
class BoostedClassifier:
    """An ensemble of models that share values and classes, with their vote weights in ``votes``.

    The ``logs`` column of the model's rows holds the log factors, concatenated in member order.
    """

    model: CountModel
    log_priors: list[float]
    votes: list[float]

    @classmethod
    def fit(cls, records: DataFrame, n_models: int) -> "BoostedClassifier":
        """Train up to ``n_models`` members, upweighting misclassified records after each one.

        Training stops early if a model has zero error or is no better than random guessing. That
        model is excluded from voting, unless it is the first.
        """
        weighted_df = materialize(
            deduplicate_with_weights(labeled(records), "features", "label")
        )
        classes = find_classes(weighted_df)
        scratch = ScratchTables()
        member = CountModel.fit_weighted(
            classes.with_counts(weighted_df, "weight"), classes, scratch
        )
        empty_model = replace(
            member, rows=member.values.withColumn("logs", constants.double_array([]))
        )
        ensemble = cls(empty_model, [], [])
        weight = F.col("weight")
        for m in range(n_models):
            ensemble = ensemble._joined_by(member, scratch)
            is_correct = F.col(_choice_column_name(m)) == classes.place_of()
            predicted_df = ensemble._choices(weighted_df, m + 1)
            evaluated_df = predicted_df.withColumns(
                {"correct": is_correct, "weight": weight}
            )
            is_last = m + 1 == n_models
            # A record without cells still counts towards this member's error.
            needs_recount = F.lit(False) if is_last else ~F.col("correct")
            evaluated_df = evaluated_df.withColumn(
                "features", F.when(needs_recount, F.col("features"))
            )
            cells_df = explode_cells_with_class_rows(
                classes.with_counts(evaluated_df, "weight"), "correct", "counts"
            )
            counts = classes.sums("counts[k]").alias("counts")
            outcome_counts_df = scratch.write(
                cells_df.groupBy("correct", "pos", "value").agg(counts)
            )
            totals_df = outcome_counts_df.filter(is_class_row()).select(
                "correct", member.value_total
            )
            totals = dict(totals_df.collect())
            correct_weight = totals.get(True, 0.0)
            error_weight = totals.get(False, 0.0)
            boost = (
                (len(classes) - 1) * correct_weight / error_weight
                if error_weight
                else 0.0
            )
            if boost <= 1 + TIE_TOLERANCE:
                break
            ensemble = replace(ensemble, votes=[*ensemble.votes, math.log(boost)])
            if not is_last:
                rescale = (correct_weight + error_weight) / (
                    correct_weight + error_weight * boost
                )
                weight = weight * F.when(is_correct, rescale).otherwise(boost * rescale)
                rescaled_df = _scale_counts(member.rows, classes, rescale)
                delta_df = _scale_counts(
                    outcome_counts_df.filter(~F.col("correct")),
                    classes,
                    (boost - 1) * rescale,
                )
                member = CountModel.from_parts(
                    rescaled_df.union(delta_df), classes, keep=scratch.write
                )
        scratch.keep_only(ensemble.model.rows)
        return replace(ensemble, votes=ensemble.votes or [1.0])

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction``, the class with the highest total vote weight."""
        classes = self.model.classes
        vote_exprs = [
            f"if({_choice_column_name(m)} = k, {weight!r}D, 0D)"
            for m, weight in enumerate(self.votes)
        ]
        return (
            self._choices(records, len(self.votes))
            .withColumn("_log_votes", classes.each(f"ln({' + '.join(vote_exprs)})"))
            .withColumn("prediction", smoothed_rule.winner(classes, "_log_votes"))
            .drop("_log_votes", *map(_choice_column_name, range(len(self.votes))))
        )

    def _joined_by(
        self, member: CountModel, scratch: ScratchTables
    ) -> "BoostedClassifier":
        """Return a copy with ``member`` added (no vote weight yet), and release stale tables."""
        log_factors = SmoothedClassifier(member).log_factors
        member_df = member.values.select("pos", "value", log_factors.alias("added"))
        joined_df = self.model.rows.join(member_df.hint("merge"), ["pos", "value"])
        rows = scratch.write(
            joined_df.withColumn("logs", F.concat("logs", "added")).drop("added")
        )
        scratch.keep_only(rows, member.rows)
        log_priors = self.log_priors + member.log_priors
        return BoostedClassifier(replace(self.model, rows=rows), log_priors, self.votes)

    def _choices(self, records: DataFrame, n_members: int) -> DataFrame:
        """Add a column with the predicted class index for each of the first ``n_members``."""
        model = self.model
        n_classes = len(self.model.classes)
        scores = {
            _choice_column_name(m): model.add_up(
                f"_priors[k + {m * n_classes}]", f"entry[k + {m * n_classes}]"
            )
            for m in range(n_members)
        }
        return (
            model.lookup(F.slice("logs", 1, n_members * n_classes), n_members)
            .gather(records)
            .withColumn("_priors", constants.double_array(self.log_priors))
            .withColumns(scores)
            .withColumns({name: model.classes.best(name) for name in scores})
            .drop("_entries", "_priors")
        )


def _scale_counts(
    counts_df: DataFrame, classes: ClassLabels, factor: float
) -> DataFrame:
    return counts_df.select(
        "pos", "value", classes.each(f"counts[k] * {factor!r}D").alias("counts")
    )


def _choice_column_name(member: int) -> str:
    return f"_choice_{member}"
