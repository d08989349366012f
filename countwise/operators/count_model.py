"""Counts arranged for scoring: one row per value, with all classes side by side.

The rows grow with the vocabulary and stay distributed. Only the class names and one summary per
position are held in Python, and their numbers are checked first.

Every classifier scores in the same two steps: :meth:`CountModel.lookup` gives each record the
``_entries`` of its cells, and :meth:`CountModel.multiply` or :meth:`CountModel.add_up` combines
them into one number per class.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants, formulas
from countwise.functions.classes import ClassLabels
from countwise.layout import CLASS_POS, is_class_row
from countwise.operators.cell_lookup import CELL_KEY, CellLookup
from countwise.operators.counting import (
    explode_cells_with_class_rows,
    build_count_table,
)
from countwise.operators.lookup import NUMBER_BYTES, estimate_row_bytes
from countwise.sources.scratch import ScratchTables, materialize
from countwise.sources.tables import collect_bounded

# What a model may hold in Python. Beyond them, the plain and smoothed rules take their long forms.
MOST_CLASSES = 10_000
MOST_POSITIONS = 1_000_000
# With more classes most of a per-class array is empty, and a long form is faster.
MOST_SIDE_BY_SIDE = 256

# Records are scored in place with one join per position; past this many, a shuffle is cheaper.
MOST_JOINS = 32
# Positions with less than this share of the fullest one's cells do not earn a join of their own.
RARE_POSITION_SHARE = 0.01


class PositionStats(NamedTuple):
    """What a model holds at one position: rows, the size of their keys, and cells per class."""

    n_values: int
    key_bytes: int
    totals: list[float]


@dataclass(frozen=True)
class CountModel:
    """``rows`` of ``pos, value, counts``, and each class's number of ``records``."""

    classes: ClassLabels
    rows: DataFrame
    records: list[float]
    positions: dict[int, PositionStats]

    @classmethod
    def fit(cls, records: DataFrame) -> "CountModel":
        """Count labeled records, in one pass over them."""
        return cls.from_counts(materialize(build_count_table(records)))

    @classmethod
    def fit_weighted(
        cls, records: DataFrame, classes: ClassLabels, scratch: ScratchTables
    ) -> "CountModel":
        """Count records that belong to each class with the weight in their array ``counts``.

        This is the step that iterative training repeats. The new counts take the place of all
        earlier tables in ``scratch``.
        """
        model = cls.from_parts(
            explode_cells_with_class_rows(records, "counts"),
            classes,
            keep=scratch.write,
        )
        scratch.keep_only(model.rows)
        return model

    @classmethod
    def from_counts(cls, counts: DataFrame, by: Sequence[str] = ()) -> "CountModel":
        """Rearrange a stored or materialized count table. Labels without a class row are ignored.

        With ``by``, the rows of each such group stay apart.
        """
        classes = find_classes(counts.filter(is_class_row()))
        return cls.from_parts(classes.with_counts(counts, "n"), classes, by)

    @classmethod
    def from_parts(
        cls,
        parts: DataFrame,
        classes: ClassLabels,
        by: Sequence[str] = (),
        keep: Callable[[DataFrame], DataFrame] = materialize,
    ) -> "CountModel":
        """Add up rows of ``pos``, ``value`` and per-class ``counts``, and ``keep`` the sums."""
        key = [*by, "pos", "value"]
        total = classes.sums("counts[k]")
        rows = keep(parts.groupBy(*key).agg(total.alias("counts")))
        summary = rows.groupBy("pos").agg(
            F.count("*"), F.sum(estimate_row_bytes(rows, key)), total
        )
        fetched = collect_bounded(summary, MOST_POSITIONS, "attribute positions")
        positions = {pos: PositionStats(*facts) for pos, *facts in sorted(fetched)}
        of_classes = positions.pop(CLASS_POS, PositionStats(0, 0, [0.0] * len(classes)))
        return cls(classes, rows, of_classes.totals, positions)

    @property
    def values(self) -> DataFrame:
        """The rows without the one that counts records."""
        return self.rows.filter(~is_class_row())

    @property
    def value_total(self) -> Column:
        """A row's count over all classes."""
        return self.classes.total("counts[k]")

    @property
    def cells(self) -> list[float]:
        """Each class's cells at all positions."""
        totals = [position.totals for position in self.positions.values()]
        return [sum(total[k] for total in totals) for k in range(len(self.classes))]

    @property
    def priors(self) -> list[float]:
        """Each class's share of the records."""
        n_records = sum(self.records)
        return [n / n_records if n else 0.0 for n in self.records]

    @property
    def log_priors(self) -> list[float]:
        """The natural logarithms of the priors."""
        return [math.log(prior) if prior else -math.inf for prior in self.priors]

    @property
    def width(self) -> int:
        """One more than the highest position."""
        return max(self.positions, default=-1) + 1

    @property
    def span(self) -> int:
        """How many leading positions to look up in place; 0 if typical records are too wide."""
        if self.width <= MOST_JOINS:
            return max(self.width, 1)
        sizes = {pos: sum(position.totals) for pos, position in self.positions.items()}
        floor = max(sizes.values()) * RARE_POSITION_SHARE
        usual_width = max(pos for pos, size in sizes.items() if size >= floor) + 1
        return usual_width if usual_width <= MOST_JOINS else 0

    @property
    def n_values(self) -> Column:
        """A constant map from each position to its number of distinct values."""
        sizes = constants.double_array(
            position.n_values for position in self.positions.values()
        )
        return F.map_from_arrays(constants.integer_array(self.positions), sizes)

    @property
    def position_totals(self) -> Column:
        """A constant map from each position to each class's cells there."""
        totals = constants.double_matrix(
            position.totals for position in self.positions.values()
        )
        return F.map_from_arrays(constants.integer_array(self.positions), totals)

    def lookup(self, entry: Column, per_class: int = 1, **group_key: str) -> CellLookup:
        """A table from cells to ``entry``, an expression over the rows.

        The entry holds at most ``per_class`` numbers for each class, so the table's size is
        known without a job. If the rows are kept apart by group, ``group_key`` has for each such
        column the formula that finds its value in a record.
        """
        entry_bytes = NUMBER_BYTES * per_class * len(self.classes)
        sizes = {
            pos: at.key_bytes + at.n_values * entry_bytes
            for pos, at in self.positions.items()
        }
        key = group_key | CELL_KEY
        rows = self.values.select(
            *key, entry.alias("entry"), self.value_total.alias("weight")
        )
        return CellLookup.build(rows, key, sizes, self.span)

    def multiply(self, start: str, factor: str = "entry[k]") -> Column:
        """For each class, ``start`` times one ``factor`` per entry, in position order."""
        return F.expr(formulas.fold(len(self.classes), self.span, "*", start, factor))

    def add_up(self, start: str, term: str = "entry[k]") -> Column:
        """For each class, ``start`` plus one ``term`` per entry, in position order."""
        return F.expr(formulas.fold(len(self.classes), self.span, "+", start, term))


def find_classes(rows: DataFrame, most: int = MOST_CLASSES) -> ClassLabels:
    """The distinct non-null labels, in the order of their UTF-8 bytes."""
    distinct = collect_bounded(rows.select("label").dropna().distinct(), most, "labels")
    return ClassLabels(sorted(row.label for row in distinct))
