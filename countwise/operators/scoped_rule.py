"""Train many unsmoothed classifiers at once, one per scope (e.g. office, fold, month or day).

Records are counted once per *scope*. Counts are additive, so a model trained on several scopes is a
window sum over them and needs no recounting. Each window partition holds one row per scope for a
single value, regardless of the number of records.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from countwise.functions.classes import ClassLabels
from countwise.layout import is_class_row
from countwise.operators import product_rule
from countwise.operators.cell_lookup import CellLookup
from countwise.operators.count_model import CountModel
from countwise.operators.lookup import NUMBER_BYTES, LookupTable, get_broadcast_budget
from countwise.sources.scratch import materialize

# Computes a scope's training count from its own count and a window over all scopes.
Pooling = Callable[[Column, WindowSpec], Column]


def own_scope(count: Column, scopes: WindowSpec) -> Column:
    """Train each scope on its own records."""
    return count


def other_scopes(count: Column, scopes: WindowSpec) -> Column:
    """Train each scope on the records of all other scopes."""
    return F.sum(count).over(scopes) - count


def earlier_scopes(lookback: int | None = None) -> Pooling:
    """Train each numeric scope ``s`` on ``[s - lookback, s)``, or by default all earlier scopes."""
    start = Window.unboundedPreceding if lookback is None else -lookback

    def sum_preceding(count: Column, scopes: WindowSpec) -> Column:
        lookback_window = scopes.orderBy("scope").rangeBetween(start, -1)
        return F.coalesce(F.sum(count).over(lookback_window), F.lit(0.0))

    return sum_preceding


@dataclass(frozen=True)
class ScopedClassifier:
    """Classifies each record with the model for its ``scope``, which must not be null.

    ``sizes`` holds each scope's training record and cell counts per class.
    """

    model: CountModel
    sizes: LookupTable
    factors: CellLookup

    @classmethod
    def from_counts(
        cls, counts: DataFrame, pooling: Pooling = own_scope
    ) -> "ScopedClassifier":
        """Build the models from a stored or materialized count table with a ``scope`` column.

        A scope's model contains only the values counted in that scope. Unless it is trained on its
        own records, it is therefore only valid for classifying the records that were counted.
        """
        model = CountModel.from_counts(counts, by=["scope"])
        classes = model.classes
        totals = (
            model.rows.groupBy("scope", is_class_row().alias("of_records"))
            .agg(classes.sums("counts[k]").alias("counts"))
            .withColumn("pooled", _pool_counts(classes, pooling, "of_records"))
            .groupBy("scope")
            .agg(
                F.max(F.when(F.col("of_records"), F.col("pooled"))).alias("records"),
                F.max(F.when(~F.col("of_records"), F.col("pooled"))).alias("cells"),
            )
        )
        size = F.struct("records", "cells")
        n_records = classes.total("records[k]")
        sizes = LookupTable.measure(totals, ["scope"], size, weight=n_records)
        pooled = model.values.withColumn(
            "pooled", _pool_counts(classes, pooling, "pos", "value")
        )
        likelihoods = product_rule.likelihoods(F.col("pooled"), F.col("size.cells"))
        rows = sizes.attach(pooled, "size").select(
            *model.rows.columns, likelihoods.alias("p")
        )
        if pooling is not own_scope and _exceeds_broadcast_budget(model):
            # Splitting a large model reads it three times; materialize to compute the window once.
            rows = materialize(rows)
        factors = replace(model, rows=rows).lookup(F.col("p"), scope="scope")
        return cls(
            model, sizes, replace(factors, table=_drop_unseen_values(factors.table))
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``n_train``, the number of records its model was trained on."""
        classes = self.model.classes
        n_train = F.coalesce(classes.total("_size.records[k]"), F.lit(0)).cast("long")
        with_priors = (
            self.sizes.attach(records, "_size")
            .withColumn("n_train", n_train)
            .withColumn(
                "_priors", classes.each("try_divide(_size.records[k], n_train)")
            )
            .drop("_size")
        )
        # Scopes without training data yield no prediction, so skip the lookup for their records.
        # This also stops Spark pushing a cell filter down to the scan, which would re-split lines.
        is_trained = F.col("n_train") > 0
        feature_cols = {
            "features": F.when(is_trained, F.col("features")),
            "_skipped": F.when(~is_trained, F.col("features")),
        }
        return (
            self.factors.gather(with_priors.withColumns(feature_cols))
            .withColumn("features", F.coalesce("features", "_skipped"))
            .withColumn("scores", self.model.multiply("_priors[k]"))
            .withColumn("prediction", product_rule.argmax_label(classes))
            .drop("_entries", "_priors", "_skipped", "scores")
        )


def _exceeds_broadcast_budget(model: CountModel) -> bool:
    """Return whether the model's likelihood table is too large to broadcast in full."""
    entry_bytes = NUMBER_BYTES * len(model.classes)
    n_bytes = sum(
        stats.key_bytes + stats.n_values * entry_bytes
        for stats in model.positions.values()
    )
    return n_bytes > get_broadcast_budget(model.rows.sparkSession)


def _drop_unseen_values(table: LookupTable) -> LookupTable:
    """Drop values absent from their scope's training data, which includes most rare values.

    They score the same as missing entries. The head of a split lookup table keeps them, since
    records that match there avoid a shuffle.
    """
    has_likelihood = F.array_max("entry").isNotNull()
    if table.tail is None:
        return replace(table, head=table.head.filter(has_likelihood))
    return replace(table, tail=table.tail.filter(has_likelihood))


def _pool_counts(classes: ClassLabels, pooling: Pooling, *key_cols: str) -> Column:
    """Pool ``counts`` across scopes for rows that share the same ``key_cols``."""
    scope_window = Window.partitionBy(*key_cols)
    pooled = [pooling(F.col("counts")[k], scope_window) for k in range(len(classes))]
    return F.array(*pooled).cast("array<double>")
