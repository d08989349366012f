"""Look up all cells of a record, in position order.

Typical records use one broadcast join per position, so scoring needs no shuffle. When the table
exceeds the broadcast budget, low-cardinality positions are still broadcast in full, while the
others broadcast only their frequent values. A record is shuffled only if it needs one or more rare
values or is unusually wide.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import formulas
from countwise.operators.lookup import (
    LookupTable,
    replicate_by_salt,
    get_broadcast_budget,
    is_selected_for_broadcast,
    estimate_row_bytes,
    with_salt,
)

# SQL expressions for the join key of a record's cell at position i. A missing cell has a null key.
CELL_KEY = {"pos": "if(get(features, i) IS NULL, NULL, i)", "value": "get(features, i)"}

# Whole-stage codegen fuses consecutive joins into one method. With many more joins than this, the
# JVM would not compile it.
JOINS_PER_STAGE = 7
# Each join adds the full size of the table it probes to its task's memory usage, so a broadcast
# table shared by several positions is limited to this fraction of the budget.
SHARED_TABLE_PART = 0.25


@dataclass(frozen=True)
class CellLookup:
    """A lookup ``table`` for positions below ``width``; the first ``span`` use broadcast joins.

    ``key`` maps each join key column to a SQL expression over the record. Each of the ``groups``
    of positions is broadcast as one table. The ``divided`` positions are only partially broadcast.
    """

    table: LookupTable
    key: Mapping[str, str]
    span: int
    width: int
    groups: Sequence[Sequence[int]]
    divided: Sequence[int] = ()

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key: Mapping[str, str],
        bytes_by_pos: Mapping[int, int],
        span: int,
    ) -> "CellLookup":
        """Build a lookup from ``rows`` containing the key columns, ``entry`` and ``weight``.

        ``bytes_by_pos`` maps each position to the total size of its rows.
        """
        key_cols = list(key)
        width = max(bytes_by_pos, default=-1) + 1
        budget = get_broadcast_budget(rows.sparkSession)
        if sum(bytes_by_pos.values()) <= budget:
            table = LookupTable(key_cols, rows.select(*key_cols, "entry"))
            return cls(
                table,
                key,
                span,
                width,
                _group_by_size(range(span), bytes_by_pos, budget),
            )
        # Half the budget is for fully broadcast positions, half for frequent values of the rest.
        half_budget = budget / 2
        positions_by_size = sorted(bytes_by_pos, key=bytes_by_pos.get)
        cumulative_bytes = accumulate(bytes_by_pos[pos] for pos in positions_by_size)
        split_positions = sorted(
            pos
            for pos, n_bytes in zip(positions_by_size, cumulative_bytes)
            if n_bytes > half_budget
        )
        is_split = F.col("pos").isin(split_positions)
        is_frequent = is_selected_for_broadcast(
            rows.filter(is_split),
            estimate_row_bytes(rows, [*key_cols, "entry"]),
            half_budget,
        )
        table = LookupTable.divide(rows, key_cols, ~is_split | is_frequent)
        unsplit_groups = _group_by_size(
            [pos for pos in range(span) if pos not in split_positions],
            bytes_by_pos,
            budget,
        )
        return cls(
            table, key, span, width, [*unsplit_groups, split_positions], split_positions
        )

    def gather(self, records: DataFrame, name: str = "_entries") -> DataFrame:
        """Add an array with the lookup entry for each of the ``features``, or null if unmatched.

        The number of trailing nulls may differ from the number of trailing unmatched cells.
        """
        split_positions = [pos for pos in self.divided if pos < self.span]
        unsplit_positions = [
            pos for pos in range(self.span) if pos not in split_positions
        ]
        if split_positions or self.span < self.width:
            records = self._with_rare_entries(records, split_positions)
        entry_cols = [_entry_column_name(pos) for pos in range(self.span)]
        entries = F.array(*entry_cols)
        if self.span < self.width:
            entries = F.coalesce(F.concat(entries, "_beyond"), entries)
        joined_df = self._join_head(records, unsplit_positions).withColumn(
            name, entries
        )
        return joined_df.drop("_beyond", *entry_cols)

    def gather_by_id(
        self, records: DataFrame, record_id: str, start: int = 0
    ) -> DataFrame:
        """Return each unique ``record_id`` with its ``_entries`` from position ``start`` onward.

        Supports records of any width: cells are exploded, looked up and regrouped in one shuffle.
        """
        end = f"least(array_size(features), {self.width})"
        positions = F.expr(f"if({end} > {start}, sequence({start}, {end} - 1), NULL)")
        key_exprs = [f"{self._key_at(name, '_pos')} AS {name}" for name in self.key]
        exploded_df = records.withColumn("_pos", F.explode_outer(positions))
        keys_df = exploded_df.selectExpr(record_id, "_pos", *key_exprs)
        sorted_entries = F.sort_array(F.collect_list(F.struct("_pos", "entry")))[
            "entry"
        ]
        return (
            self.table.attach(keys_df)
            .groupBy(record_id)
            .agg(sorted_entries.alias("_entries"))
        )

    def _join_head(self, rows: DataFrame, positions: Sequence[int]) -> DataFrame:
        """Add an entry column per position. Joins in the same group reuse one broadcast table."""
        head_by_pos, temp_key_cols = {}, []
        for group in self.groups:
            head_df = F.broadcast(
                self.table.head.filter(F.col("pos").isin(list(group)))
            )
            head_by_pos |= dict.fromkeys(group, head_df)
        for n_joins, pos in enumerate(positions, start=1):
            join_keys = {f"_{name}_{pos}": self._key_at(name, pos) for name in self.key}
            condition = " AND ".join(
                f"{column} = {value}" for column, value in join_keys.items()
            )
            rows = rows.join(
                head_by_pos[pos].toDF(*join_keys, _entry_column_name(pos)),
                F.expr(condition),
                "left",
            )
            temp_key_cols += join_keys
            if n_joins % JOINS_PER_STAGE == 0 and n_joins < len(positions):
                rows = rows.withColumn(
                    _entry_column_name(pos), _codegen_barrier(_entry_column_name(pos))
                )
        return rows.drop(*temp_key_cols)

    def _with_rare_entries(
        self, records: DataFrame, split_positions: Sequence[int]
    ) -> DataFrame:
        """Add an entry column per split position, and ``_beyond`` for entries past the span.

        Only records that the broadcast head cannot fully resolve are shuffled.
        """
        conditions = [_is_missing_sql(pos) for pos in split_positions]
        if self.span < self.width:
            conditions.append(f"(array_size(features) > {self.span}) IS TRUE")
        needs_shuffle = F.expr(" OR ".join(conditions))
        joined_df = self._join_head(records, split_positions)
        unresolved_df = joined_df.filter(needs_shuffle).withColumn(
            "_row", F.monotonically_increasing_id()
        )
        if len(split_positions) > 1:
            missing_sql = ", ".join(
                f"if({_is_missing_sql(pos)}, {pos}, NULL)" for pos in split_positions
            )
            flagged_df = unresolved_df.withColumn(
                "_missing", F.expr(f"array_compact(array({missing_sql}))")
            )
            salted_df = with_salt(
                flagged_df.drop(*map(_entry_column_name, split_positions))
            )
            filled_df = self._collect_tail(salted_df, split_positions)
        else:
            salted_df = with_salt(unresolved_df)
            filled_df = (
                self._join_tail(salted_df, split_positions[0])
                if split_positions
                else salted_df
            )
        if self.span < self.width:
            wide_df = salted_df.filter(F.array_size("features") > self.span)
            overflow_df = self.gather_by_id(wide_df, "_row", self.span).toDF(
                "_row", "_beyond"
            )
            filled_df = filled_df.join(overflow_df.hint("merge"), "_row", "left")
        resolved_df = joined_df.filter(~needs_shuffle)
        return resolved_df.unionByName(
            filled_df.drop("_row", "_salt"), allowMissingColumns=True
        )

    def _collect_tail(
        self, salted_df: DataFrame, split_positions: Sequence[int]
    ) -> DataFrame:
        """Add a column per position to materialized rows, filling ``_missing`` cells from the tail.

        Only those cells are joined to the tail. The rows are shuffled once, then joined to the head.
        """
        key_exprs = [f"{self._key_at(name, '_pos')} AS {name}" for name in self.key]
        exploded_df = salted_df.withColumn("_pos", F.explode("_missing"))
        keys_df = exploded_df.selectExpr("_row", "_salt", "_pos", *key_exprs)
        salted_tail_df = replicate_by_salt(keys_df, self.table.tail, list(self.key))
        entries_by_pos = F.map_from_entries(
            F.collect_list(F.struct("_pos", "entry"))
        ).alias("_late")
        tail_entries_df = (
            keys_df.join(salted_tail_df, [*self.key, "_salt"])
            .groupBy("_row")
            .agg(entries_by_pos)
        )
        joined_df = self._join_head(
            salted_df.join(tail_entries_df.hint("merge"), "_row", "left"),
            split_positions,
        )
        filled_cols = {
            _entry_column_name(pos): F.coalesce(
                _entry_column_name(pos), F.col("_late")[pos]
            )
            for pos in split_positions
        }
        return joined_df.withColumns(filled_cols).drop("_missing", "_late")

    def _join_tail(self, salted_df: DataFrame, pos: int) -> DataFrame:
        """Fill materialized rows' missing entries at ``pos`` with a salted join to the tail."""
        is_missing = F.col(_entry_column_name(pos)).isNull()
        join_keys = {
            f"_{name}": F.when(is_missing, F.expr(self._key_at(name, pos)))
            for name in self.key
        }
        tail_df = self.table.tail.filter(F.col("pos") == pos).toDF(*join_keys, "_late")
        salted_tail_df = replicate_by_salt(
            salted_df.withColumns(join_keys), tail_df, list(join_keys)
        )
        joined_df = salted_df.withColumns(join_keys).join(
            salted_tail_df, [*join_keys, "_salt"], "left"
        )
        filled_df = joined_df.withColumn(
            _entry_column_name(pos), F.coalesce(_entry_column_name(pos), "_late")
        )
        return filled_df.drop(*join_keys, "_late")

    def _key_at(self, column: str, pos: int | str) -> str:
        return formulas.substitute(self.key[column], i=pos)


def _group_by_size(
    positions: Sequence[int], bytes_by_pos: Mapping[int, int], budget: int
) -> list[list[int]]:
    """Bin-pack small positions into groups that share a table. Each large one gets its own."""
    groups, remaining_bytes = [], 0.0
    for n_bytes, pos in sorted((bytes_by_pos.get(pos, 0), pos) for pos in positions):
        if not groups or n_bytes > remaining_bytes:
            groups.append([])
            remaining_bytes = budget * SHARED_TABLE_PART
        groups[-1].append(pos)
        remaining_bytes -= n_bytes
    return groups


def _entry_column_name(pos: int) -> str:
    return f"_entry_{pos}"


def _is_missing_sql(pos: int) -> str:
    return f"get(features, {pos}) IS NOT NULL AND {_entry_column_name(pos)} IS NULL"


def _codegen_barrier(column: str) -> Column:
    """Wrap the column in an identity lambda so Spark cannot fuse its projection with a join."""
    return F.expr(f"transform(array({column}), same -> same)[0]")
