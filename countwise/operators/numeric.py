"""Numeric features: Gaussian likelihoods and quantile binning.

Null, NaN and infinite values are excluded from both counting and scoring.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.operators.counting import labeled
from countwise.operators.evaluation import tally
from countwise.operators.lookup import LookupTable
from countwise.operators.smoothed_rule import SmoothedClassifier, predict_from_scores
from countwise.sources.scratch import materialize
from countwise.sources.tables import collect_bounded

# Variance floor that keeps the density finite when a feature is constant within a class.
MIN_VARIANCE = 1e-9


def finite_double(name: str) -> Column:
    """Cast a column to double, replacing non-finite values with null."""
    value = F.col(name).cast("double")
    return F.when(F.abs(value) < math.inf, value)


@dataclass(frozen=True)
class MixedClassifier:
    """Combines smoothed counts for ``features`` with per-class Gaussians for numeric columns."""

    categories: SmoothedClassifier
    means: Mapping[str, list[float]]
    variances: Mapping[str, list[float]]

    @classmethod
    def fit(cls, records: DataFrame, numeric_cols: Sequence[str]) -> "MixedClassifier":
        """Train on labeled records, ignoring numeric columns that have no values for some class."""
        categorical = SmoothedClassifier.fit(records)
        moments = [
            F.array(F.avg(finite_double(name)), F.var_pop(finite_double(name))).alias(
                name
            )
            for name in numeric_cols
        ]
        summary = labeled(records).groupBy("label").agg(*moments)
        class_stats = sorted(
            collect_bounded(summary, len(categorical.classes), "labels")
        )
        valid_cols = [
            name
            for name in numeric_cols
            if all(None not in row[name] for row in class_stats)
        ]
        means = {name: [row[name][0] for row in class_stats] for name in valid_cols}
        variances = {
            name: [max(row[name][1], MIN_VARIANCE) for row in class_stats]
            for name in valid_cols
        }
        return cls(categorical, means, variances)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``posterior``."""
        classes = self.categories.classes
        densities = {
            f"_log_{i}": self._log_densities(name) for i, name in enumerate(self.means)
        }
        terms = ["log_scores[k]", *(f"coalesce({name}[k], 0D)" for name in densities)]
        scored = self.categories.log_scores(records).withColumns(densities)
        combined = scored.withColumn("log_scores", classes.each(" + ".join(terms)))
        return predict_from_scores(combined.drop(*densities), classes)

    def _log_densities(self, name: str) -> Column:
        x = finite_double(name)

        def log_density(mean: Column, variance: Column) -> Column:
            return (
                -(F.log(2 * math.pi * variance) + (x - mean) * (x - mean) / variance)
                / 2
            )

        means = self.means[name]
        variances = self.variances[name]
        return F.zip_with(
            constants.double_array(means),
            constants.double_array(variances),
            log_density,
        )


def count_measurements(df: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Count labeled rows as ``n`` per ``attribute``, finite ``value`` and ``label``."""
    numeric_df = labeled(df).select(
        "label", *[finite_double(c).alias(c) for c in numeric_cols]
    )
    unpivoted = numeric_df.unpivot("label", list(numeric_cols), "attribute", "value")
    return tally(
        unpivoted.filter(F.col("value").isNotNull()), "attribute", "value", "label"
    )


def compute_quantile_cuts(counts: DataFrame, n_bins: int) -> DataFrame:
    """Compute each attribute's sorted, distinct ``cuts`` for equal-frequency binning.

    Cut ``k`` is an exact quantile: the smallest value with at least ``k / n_bins`` of all values at
    or below it. Distinct values are range-partitioned and ranked within each partition, to avoid
    sorting an entire attribute in a single task.
    """
    value_counts = counts.groupBy("attribute", "value").agg(F.sum("n").alias("n"))
    partitioned = value_counts.repartitionByRange("attribute", "value")
    # Materialize because the range boundaries are sampled and could change on recomputation.
    with_range_id = materialize(partitioned.withColumn("range", F.spark_partition_id()))
    attribute_window = Window.partitionBy("attribute")
    offsets = LookupTable.measure(
        with_range_id.groupBy("attribute", "range").agg(F.sum("n").alias("n")),
        key=["attribute", "range"],
        entry=F.struct(
            (F.sum("n").over(attribute_window.orderBy("range")) - F.col("n")).alias(
                "before"
            ),
            F.sum("n").over(attribute_window).alias("total"),
        ),
    )
    range_window = Window.partitionBy("attribute", "range").orderBy("value")
    cumulative_count = F.col("entry.before") + F.sum("n").over(range_window)
    ranked = offsets.attach(with_range_id).withColumn("reached", cumulative_count)

    def quantile_index(n_values: Column) -> Column:
        index = F.call_function("div", n_values * n_bins, F.col("entry.total"))
        return F.least(index, F.lit(n_bins - 1))

    is_cut = quantile_index(F.col("reached")) > quantile_index(
        F.col("reached") - F.col("n")
    )
    cuts = F.sort_array(F.collect_list(F.when(is_cut, F.col("value"))))
    return ranked.groupBy("attribute").agg(cuts.alias("cuts"))


def count_by_bin(counts: DataFrame, cuts: DataFrame) -> DataFrame:
    """Aggregate value counts by ``bin``, including each bin's ``upper_cut`` if it has one."""
    return (
        LookupTable.measure(cuts, ["attribute"], F.col("cuts"))
        .attach(counts, "cuts")
        .withColumn("bin", _bin_index(F.col("value"), F.col("cuts")))
        .groupBy("attribute", "bin", "label", F.get("cuts", "bin").alias("upper_cut"))
        .agg(F.sum("n").alias("n"))
    )


def bin_columns(numeric_cols: Sequence[str], cuts: DataFrame) -> list[Column]:
    """Return each numeric column's bin index, so any classifier can treat it as categorical."""
    selected_cuts = cuts.filter(F.col("attribute").isin(*numeric_cols))
    cuts_by_col = dict(selected_cuts.select("attribute", "cuts").collect())
    return [
        _bin_index(
            finite_double(name), constants.double_array(cuts_by_col.get(name, ()))
        )
        for name in numeric_cols
    ]


def _bin_index(value: Column, cuts: Column) -> Column:
    """Return the number of cuts strictly below ``value``, or null if ``value`` is null."""
    return F.when(
        value.isNotNull(), F.array_size(F.filter(cuts, lambda cut: cut < value))
    )
