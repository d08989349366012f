"""Unsmoothed naive Bayes for models with too many classes or positions for the wide format.

The model is never collected to the driver. Each record is joined only to the classes that have a
likelihood for one of its cells. All other classes score just their prior, so only the one with the
highest prior needs to be considered. Results are bit-for-bit identical to ``ProductClassifier``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions.classes import TIE_TOLERANCE
from countwise.layout import is_class_row
from countwise.operators.lookup import LookupTable, salted_join
from countwise.operators.numbering import (
    with_sorted_row_numbers,
    index_array,
    with_row_ids,
)
from countwise.operators.records import cells, count_cells
from countwise.sources.scratch import materialize


@dataclass(frozen=True)
class LongFormClassifier:
    """Naive Bayes classifier backed by a long-format table of ``likelihoods`` per ``class``.

    A class is a struct of its zero-based ``rank`` by descending prior, ``prior``, ``tie_order``
    and ``label``. ``by_rank`` looks up these structs by rank.
    """

    likelihoods: DataFrame
    by_rank: LookupTable
    n_classes: int

    @classmethod
    def from_probabilities(
        cls, table: DataFrame, candidates: DataFrame
    ) -> "LongFormClassifier":
        """Build a classifier for ``candidates``: rows of ``label``, prior ``p``, ``tie_order``."""
        ranked = with_sorted_row_numbers(candidates, F.desc("p"), "tie_order")
        ranked = ranked.withColumnsRenamed({"number": "rank", "p": "prior"})
        class_info = F.struct("rank", "prior", "tie_order", "label")
        by_label, by_rank = (
            LookupTable.measure(ranked, [key], class_info, F.col("prior"))
            for key in ("label", "rank")
        )
        matched = by_label.attach(table.filter(~is_class_row()), "class").dropna(
            subset="class"
        )
        return cls(
            materialize(matched.select("pos", "value", "p", "class")),
            by_rank,
            ranked.count(),
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``score``; both are null if every class scores zero."""
        indexed = with_row_ids(records)
        best = (
            self._contenders(indexed)
            .groupBy("_row")
            .agg(_argmax_class().alias("_best"))
        )
        output_cols = {
            "prediction": F.col("_best.label"),
            "score": F.col("_best.score"),
        }
        return (
            indexed.join(best, "_row", "left")
            .withColumns(output_cols)
            .drop("_row", "_best")
        )

    def class_scores(self, records: DataFrame) -> DataFrame:
        """Return one row per record and ``candidate`` class, with ``score`` and ``n_skipped``."""
        indexed = with_row_ids(records)
        exploded = indexed.select(
            "_row", F.explode(index_array(self.n_classes)).alias("rank")
        )
        all_pairs = self.by_rank.attach(exploded, "class")
        joined = all_pairs.join(self._factors(indexed), ["_row", "class"], "left")
        result = F.struct(
            "class.label", "score", F.size("factors").alias("n_used")
        ).alias("_found")
        return indexed.join(_scored(joined).select("_row", result), "_row").select(
            *records.columns,
            F.col("_found.label").alias("candidate"),
            "_found.score",
            (count_cells() - F.col("_found.n_used")).alias("n_skipped"),
        )

    def predict_wide(self, records: DataFrame, record_id: str) -> DataFrame:
        """Return ``prediction``, ``stable_prediction`` and ``log_score`` per unique record ID."""
        indexed = records.select(F.col(record_id).alias("_row"), "features")
        log_score = F.aggregate(
            "factors", F.log("class.prior"), lambda acc, p: acc + F.log(p)
        )
        max_score = F.max("log_score").over(Window.partitionBy("_row"))
        tie_order = F.when(
            F.col("log_score") >= max_score - TIE_TOLERANCE, F.col("class.tie_order")
        )
        scored = self._contenders(indexed).withColumn("log_score", log_score)
        return (
            scored.withColumn("near_top", tie_order)
            .groupBy(F.col("_row").alias(record_id))
            .agg(
                _argmax_class()["label"].alias("prediction"),
                F.min_by("class.label", "near_top").alias("stable_prediction"),
                F.max("log_score").alias("log_score"),
            )
        )

    def _factors(self, indexed: DataFrame) -> DataFrame:
        """Collect the likelihoods, ordered by position, for each record and matching class."""
        matched = salted_join(
            cells(indexed, "_row"), self.likelihoods, ["pos", "value"], "inner"
        )
        sorted_factors = F.sort_array(F.collect_list(F.struct("pos", "p")))["p"]
        return matched.groupBy("_row", "class").agg(sorted_factors.alias("factors"))

    def _contenders(self, indexed: DataFrame) -> DataFrame:
        """Score the classes matching any of a record's cells and the top-ranked unmatched class."""
        matched = materialize(self._factors(indexed))
        rank = F.col("class.rank")
        is_contiguous = (
            rank == F.row_number().over(Window.partitionBy("_row").orderBy(rank)) - 1
        )
        prefix_flags = matched.select("_row", is_contiguous.alias("leads"))
        all_flags = prefix_flags.union(indexed.select("_row", F.lit(False)))
        first_gap = all_flags.groupBy("_row").agg(F.count_if("leads").alias("rank"))
        unmatched = self.by_rank.attach(first_gap, "class").drop("rank")
        return _scored(matched.unionByName(unmatched, allowMissingColumns=True))


def _scored(df: DataFrame) -> DataFrame:
    df = df.withColumn(
        "factors", F.coalesce("factors", F.array().cast("array<double>"))
    )
    return df.withColumn(
        "score", F.aggregate("factors", "class.prior", lambda acc, p: acc * p)
    )


def _argmax_class() -> Column:
    """Aggregate to the ``label`` with the highest positive ``score``; ``tie_order`` breaks ties."""
    sort_key = F.struct(-F.col("score"), "class.tie_order", "class.label", "score")
    return F.min(F.when(F.col("score") > 0, sort_key))
