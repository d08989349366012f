"""Smoothed naive Bayes for models with too many classes or positions for the wide format.

A class's log score is a baseline that treats all of a record's values as unseen, plus a gain for
each value seen in that class. The baseline depends only on class size, so a prediction needs only
the classes that match one of the record's cells and one representative per distinct size. With
``n`` training records there are fewer than ``sqrt(2n)`` distinct sizes. The model is never
collected to the driver.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.classes import TIE_TOLERANCE
from countwise.layout import CLASS_POS, CLASS_VALUE, ENTRY_KEY, is_class_row
from countwise.operators.lookup import LookupTable, salted_join
from countwise.operators.numbering import (
    with_sorted_row_numbers,
    index_array,
    with_row_ids,
)
from countwise.operators.records import cells
from countwise.sources.scratch import materialize

CELL_KEY = ["pos", "value"]


@dataclass(frozen=True)
class LongFormSmoothedClassifier:
    """Long-format equivalent of ``SmoothedClassifier``, up to floating-point rounding.

    ``classes`` holds each ``label`` and its ``size`` in records; ``counts`` includes that size too.
    ``values`` holds each known value with ``extra``, its position's denominator smoothing term.
    """

    classes: DataFrame
    counts: DataFrame
    values: DataFrame
    alpha: float

    @classmethod
    def from_counts(
        cls, table: DataFrame, alpha: float
    ) -> "LongFormSmoothedClassifier":
        """Build a classifier from a stored or materialized count table."""
        classes = materialize(
            table.filter(is_class_row()).selectExpr("label", "n AS size")
        )
        sizes = LookupTable.measure(classes, ["label"], F.col("size"), F.col("size"))
        observed = table.filter(~is_class_row() & (F.col("n") > 0)).select(
            *ENTRY_KEY, "n"
        )
        values = materialize(observed.groupBy(*CELL_KEY).agg(F.sum("n").alias("uses")))
        positions = values.groupBy("pos").count()
        smoothing = LookupTable.measure(
            positions, ["pos"], F.col("count") * alpha, F.col("count")
        )
        counts = materialize(sizes.attach(observed, "size").dropna(subset="size"))
        return cls(classes, counts, smoothing.attach(values, "extra"), alpha)

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``posterior``."""
        indexed = with_row_ids(records)
        smoothing = materialize(self._extras(indexed))
        # Representatives cover the baseline mass of all classes, so a match adds only its gain.
        representatives = self.classes.groupBy("size").agg(
            F.min("label").alias("label"), F.count("*").alias("mass")
        )
        baselines = _cross_join_classes(smoothing, representatives).withColumn(
            "gain", F.lit(0.0)
        )
        gains = (
            self._gains(indexed)
            .join(smoothing, "_row")
            .withColumn("mass", F.expr("-expm1(-gain)"))
        )
        posterior = 1 / F.sum(F.col("mass") * F.exp("log_score"))
        result = F.struct(
            _argmax_label().alias("prediction"), posterior.alias("posterior")
        )
        best = (
            self._scored(baselines.unionByName(gains))
            .groupBy("_row")
            .agg(result.alias("_best"))
        )
        output_cols = {
            name: F.col("_best")[name] for name in ("prediction", "posterior")
        }
        return (
            indexed.join(best, "_row", "left")
            .withColumns(output_cols)
            .drop("_row", "_best")
        )

    def posteriors(self, records: DataFrame) -> DataFrame:
        """Return one row per record and ``candidate``, with ``posterior`` and a ``chosen`` flag."""
        indexed = with_row_ids(records)
        record_window = Window.partitionBy("_row")
        all_pairs = _cross_join_classes(self._extras(indexed), self.classes)
        joined = all_pairs.join(self._gains(indexed), ["_row", "label", "size"], "left")
        result = F.struct(
            F.col("label").alias("candidate"),
            (F.exp("log_score") / F.sum(F.exp("log_score")).over(record_window)).alias(
                "posterior"
            ),
            (F.col("label") == _argmax_label().over(record_window)).alias("chosen"),
        )
        scored = self._scored(joined.fillna({"gain": 0.0})).select(
            "_row", result.alias("_found")
        )
        return indexed.join(scored, "_row").select(*records.columns, "_found.*")

    def probability_table(self) -> DataFrame:
        """Return priors and likelihoods for every class and known value, including zero counts."""
        size, n = F.col("size"), F.coalesce("n", F.lit(0))
        n_records = self.classes.agg(F.sum(size)).first()[0]
        class_key = F.lit(CLASS_POS), F.lit(CLASS_VALUE), "label"
        priors = self.classes.select(*class_key, size, size / n_records)
        all_pairs = _cross_join_classes(self.values, self.classes)
        joined = all_pairs.join(self.counts, [*ENTRY_KEY, "size"], "left")
        likelihoods = joined.select(
            *ENTRY_KEY, n, (n + self.alpha) / (size + F.col("extra"))
        )
        return priors.union(likelihoods).toDF(*ENTRY_KEY, "n", "p")

    def _extras(self, indexed: DataFrame) -> DataFrame:
        """Collect the smoothing terms of each record's known cells into ``extras``."""
        lookup = LookupTable.measure(
            self.values, CELL_KEY, F.col("extra"), F.col("uses")
        )
        exploded = indexed.select(
            "_row", F.posexplode_outer("features").alias(*CELL_KEY)
        )
        sorted_terms = F.sort_array(F.collect_list("extra"))
        return (
            lookup.attach(exploded, "extra")
            .groupBy("_row")
            .agg(sorted_terms.alias("extras"))
        )

    def _gains(self, indexed: DataFrame) -> DataFrame:
        """Compute the ``gain`` over the baseline for each record and matching class."""
        matched = salted_join(cells(indexed, "_row"), self.counts, CELL_KEY, "inner")
        gain = F.sum(F.log1p(F.col("n") / self.alpha))
        return matched.groupBy("_row", "label", "size").agg(gain.alias("gain"))

    def _scored(self, df: DataFrame) -> DataFrame:
        """Add ``log_score``, shifted so that each record's maximum is zero."""
        size, score = F.col("size"), F.col("log_score")
        baseline = F.aggregate(
            "extras",
            F.log(size),
            lambda acc, extra: acc + F.log(self.alpha / (size + extra)),
        )
        scored = df.withColumn("log_score", baseline + F.col("gain")).drop("extras")
        return scored.withColumn(
            "log_score", score - F.max(score).over(Window.partitionBy("_row"))
        )


def _cross_join_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Return the cross join of ``df`` and ``classes``."""
    indexed = with_sorted_row_numbers(classes, "label")
    class_lookup = LookupTable.measure(indexed, ["number"], F.struct(*classes.columns))
    exploded = df.withColumn("number", F.explode(index_array(indexed.count())))
    return class_lookup.attach(exploded, "class").select(*df.columns, "class.*")


def _argmax_label() -> Column:
    """Aggregate to the smallest label whose score is within ``TIE_TOLERANCE`` of the maximum."""
    return F.min(F.when(F.col("log_score") >= -TIE_TOLERANCE, F.col("label")))
