"""Expressions for arrays with one value per class.

Storing all classes in one array column lets a record be scored against every class without a cross
join. See :mod:`countwise.functions.formulas` for the formula syntax.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants, formulas

# Log scores within this tolerance are tied, so floating-point error never decides a prediction.
TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ClassLabels:
    """Ordered class labels. The order determines tie-breaking and per-class array indices."""

    labels: Sequence[str]

    def __len__(self) -> int:
        return len(self.labels)

    def place_of(self, label_col: str = "label") -> Column:
        """Return the zero-based class index of ``label_col``, or null for an unknown label."""
        position = F.array_position(
            constants.string_array(self.labels), F.col(label_col)
        )
        return (F.nullif(position, F.lit(0)) - 1).cast("int")

    def label_at(self, index: Column | str) -> Column:
        """Return the label at a class index, or null if the index is null."""
        return F.get(constants.string_array(self.labels), index)

    def each(self, formula: str) -> Column:
        """Return an array with the formula evaluated for each class ``k``."""
        return F.expr(formulas.each(len(self), formula))

    def total(self, formula: str) -> Column:
        """Sum the formula over all classes ``k``."""
        return F.expr(formulas.total(len(self), formula))

    def sums(self, formula: str) -> Column:
        """Sum the formula over a group for each class ``k``, giving zero if all values are null.

        Uses one built-in ``sum`` per class, so Spark applies partial aggregation before shuffling.
        """
        terms = (formulas.substitute(formula, k=k) for k in range(len(self)))
        sums_sql = ", ".join(f"coalesce(sum({term}), 0)" for term in terms)
        return F.expr(f"array({sums_sql})") if sums_sql else constants.double_array([])

    def best(self, log_scores: str, tolerance: float = TIE_TOLERANCE) -> Column:
        """Return the first index within ``tolerance`` of the maximum log score, ignoring nulls."""
        threshold = f"array_max({log_scores}) - {tolerance!r}D"
        if len(self) <= formulas.MOST_WRITTEN_OUT:
            is_near_max = formulas.each(len(self), f"{log_scores}[k] >= {threshold}")
        else:
            thresholds = f"array_repeat({threshold}, {len(self)})"
            is_near_max = f"zip_with({log_scores}, {thresholds}, (score, floor) -> score >= floor)"
        return F.expr(f"int(nullif(array_position({is_near_max}, true), 0) - 1)")

    def with_counts(self, df: DataFrame, amount: str) -> DataFrame:
        """Add a ``counts`` array with ``amount`` at the row's class index and zero elsewhere."""
        counts = self.each(f"if(_own = k, double({amount}), 0D)")
        return (
            df.withColumn("_own", self.place_of())
            .withColumn("counts", counts)
            .drop("_own")
        )

    def unpack(self, df: DataFrame, array_col: str, element_col: str) -> DataFrame:
        """Explode to one row per class: index ``_place``, label ``candidate`` and the element."""
        # Plain posexplode makes Spark add a filter on the array, which evaluates it a second time.
        exploded_df = df.select(
            "*", F.posexplode_outer(array_col).alias("_place", element_col)
        )
        candidates_df = exploded_df.withColumn("candidate", self.label_at("_place"))
        return candidates_df.filter(F.col("_place").isNotNull())
