"""Skew-resistant lookup joins against tables of any size.

Scoring looks up a few hot keys (``yes``, ``none``, ``the``) for nearly every record and millions
of other keys only once. A plain shuffle join would send each hot key to one task, and a plain
broadcast fails once the vocabulary outgrows memory. The table's size determines the strategy:

* within the broadcast budget, the whole table is broadcast and nothing is shuffled;
* above it, only the hot keys are broadcast, and the remaining lookups use a salted shuffle join.

Both strategies return the same rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from countwise.sources.scratch import materialize

BROADCAST_BUDGET_SETTING = "spark.countwise.broadcastBytes"
DEFAULT_BROADCAST_BUDGET = 64 * 1024 * 1024

NUMBER_BYTES = 8
# Spark's per-row overhead on top of the data itself: offsets, null flags and a hash slot.
ROW_OVERHEAD_BYTES = 96


@dataclass(frozen=True)
class LookupTable:
    """A table of unique, non-null ``key`` columns followed by a non-null ``entry``.

    The ``head`` is known to fit the broadcast budget. The ``tail`` holds all other rows, if any.
    """

    key: Sequence[str]
    head: DataFrame
    tail: DataFrame | None = None

    @classmethod
    def measure(
        cls,
        source: DataFrame,
        key: Sequence[str],
        entry: Column,
        weight: Column | None = None,
        section: Sequence[str] = (),
    ) -> "LookupTable":
        """Materialize a lookup table and split it into head and tail based on its estimated size.

        ``weight`` is a key's expected lookup frequency. Rows with the same values in the
        ``section`` key columns are broadcast together if that group is small. Both arguments
        affect only performance.
        """
        weight = F.lit(1.0) if weight is None else weight.cast("double")
        df = materialize(
            source.select(*key, entry.alias("entry"), weight.alias("weight"))
        )
        row_bytes = estimate_row_bytes(df, [*key, "entry"])
        total_bytes, total_weight = df.agg(F.sum(row_bytes), F.sum("weight")).first()
        budget = get_broadcast_budget(df.sparkSession)
        if (total_bytes or 0) <= budget:
            return cls(key, df.drop("weight"))
        if not section:
            return cls.divide(df, key, is_hot_key(row_bytes, total_weight, budget))
        totals = F.sum(row_bytes).alias("_bytes"), F.sum("weight").alias("_weight")
        sections = materialize(df.groupBy(*section).agg(*totals))
        # Small sections use at most half of the budget in total, which also bounds their count.
        small_sections = sections.filter(
            F.col("_bytes") <= budget / 2 / sections.count()
        )
        used_bytes, covered_weight = (
            n or 0
            for n in small_sections.agg(F.sum("_bytes"), F.sum("_weight")).first()
        )
        is_hot = is_hot_key(
            row_bytes, total_weight - covered_weight, budget - used_bytes
        )
        joined = df.join(F.broadcast(small_sections), list(section), "left")
        return cls.divide(joined, key, F.col("_bytes").isNotNull() | is_hot)

    @classmethod
    def divide(
        cls, df: DataFrame, key: Sequence[str], in_head: Column
    ) -> "LookupTable":
        """Split ``df`` into a lookup table's head and tail using the ``in_head`` predicate."""
        head, tail = (
            df.filter(cond).select(*key, "entry") for cond in (in_head, ~in_head)
        )
        return cls(key, materialize(head), tail)

    def attach(self, df: DataFrame, output_col: str = "entry") -> DataFrame:
        """Left join each row's entry as ``output_col``, which is null for unmatched keys."""
        key = list(self.key)
        head = F.broadcast(self.head.toDF(*key, output_col))
        head_joined = df.join(head, key, "left")
        if self.tail is None:
            return head_joined
        unmatched = df.join(head, key, "left_anti")
        tail_joined = salted_join(unmatched, self.tail.toDF(*key, output_col), key)
        return head_joined.filter(F.col(output_col).isNotNull()).unionByName(
            tail_joined
        )


def get_broadcast_budget(spark: SparkSession) -> int:
    """Return the maximum broadcast size per table, in bytes."""
    return int(spark.conf.get(BROADCAST_BUDGET_SETTING, str(DEFAULT_BROADCAST_BUDGET)))


def is_hot_key(row_bytes: Column, total_weight: float, budget: float) -> Column:
    """Return whether a row's share of the total ``weight`` exceeds its share of the budget.

    The weight shares sum to one, so the selected rows together cannot exceed the budget.
    """
    return F.col("weight") * budget > row_bytes * total_weight


def is_selected_for_broadcast(
    df: DataFrame, row_bytes: Column, budget: float
) -> Column:
    """Return whether a row is among the top rows by ``weight`` per byte that fit the budget.

    Rows are selected in log-scale buckets, two per doubling of that ratio, so only a few sums are
    collected to the driver.
    """
    bucket = F.floor(2 * F.log2(F.col("weight") / row_bytes))
    bucket_sizes = (
        df.groupBy(bucket.alias("level"))
        .agg(F.sum(row_bytes).alias("n_bytes"))
        .dropna()
    )
    for bucket_id, n_bytes in sorted(bucket_sizes.collect(), reverse=True):
        budget -= n_bytes
        if budget < 0:
            return F.coalesce(bucket > bucket_id, F.lit(False))
    return bucket.isNotNull()


def estimate_row_bytes(df: DataFrame, columns: Sequence[str]) -> Column:
    """Estimate the size in bytes of a row of these columns in a broadcast table."""
    sizes = (
        _estimate_value_bytes(F.col(name), df.schema[name].dataType) for name in columns
    )
    return sum(sizes, F.lit(ROW_OVERHEAD_BYTES).cast("long"))


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the size in bytes of a number, a string, a numeric array, or a struct of these."""
    if isinstance(dtype, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in dtype
            ),
            F.lit(0),
        )
    if isinstance(dtype, ArrayType):
        return F.coalesce(F.array_size(value), F.lit(0)) * NUMBER_BYTES
    if isinstance(dtype, StringType):
        return F.coalesce(F.octet_length(value), F.lit(0))
    return F.lit(NUMBER_BYTES)


def salted_join(
    df: DataFrame, table: DataFrame, key: list[str], how: str = "left"
) -> DataFrame:
    """Join on a salted key so that no task gets more rows per key than one input partition held."""
    salted = with_salt(df)
    return salted.join(
        replicate_by_salt(salted, table, key), [*key, "_salt"], how
    ).drop("_salt")


def with_salt(df: DataFrame) -> DataFrame:
    """Add the source partition ID as ``_salt``, materialized to keep it stable across uses."""
    return materialize(df.withColumn("_salt", F.spark_partition_id()))


def replicate_by_salt(salted: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Replicate each row of ``table`` once per salt that occurs with its key in ``salted``."""
    return (
        salted.select(*key, "_salt")
        .distinct()
        .join(table.hint("merge"), key)
        .hint("merge")
    )
