"""Probabilistic sketches whose size is fixed regardless of vocabulary size."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from countwise.operators.counting import labeled
from countwise.operators.lookup import LookupTable
from countwise.operators.records import cells

# HyperLogLog with 2**14 registers, for a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# A frequent-items sketch of k items has error at most (this factor / k) * total occurrences.
FREQUENT_ITEMS_ERROR = 3.5
# Each input partition builds its own sketches. They are first merged in this many groups, so that
# no single task has to merge the sketches of all partitions.
MERGE_GROUPS = 512


def estimate_model_size(records: DataFrame) -> DataFrame:
    """Return each position's cell count and estimated distinct value and likelihood counts."""

    def build_hll_sketch(*columns: str) -> Column:
        # Hash first, since the sketch accepts only one column and ignores empty strings.
        return F.hll_sketch_agg(F.xxhash64(*columns), DISTINCT_SKETCH_BITS)

    partial_sketches = _group_cells(records, "pos").agg(
        F.count("*").alias("n"),
        build_hll_sketch("value").alias("values"),
        build_hll_sketch("value", "label").alias("pairs"),
    )
    return partial_sketches.groupBy("pos").agg(
        F.sum("n").alias("n_cells"),
        F.hll_sketch_estimate(F.hll_union_agg("values")).alias("n_values"),
        F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("n_likelihoods"),
    )


def find_frequent_words(
    records: DataFrame, min_support: float, error: float
) -> DataFrame:
    """Find each class's words with a relative frequency of at least ``min_support``.

    Uses a frequent-items sketch. Words below ``min_support - error`` are never reported, and
    estimates are accurate to within ``error`` times the class's total word count.
    """
    threshold = min_support - error / 2
    n_tracked = math.ceil(FREQUENT_ITEMS_ERROR / (error / 2))
    n_reported = math.ceil(1 / (min_support - error))
    sketch = F.expr(f"approx_top_k_accumulate(value, {n_tracked})")
    top_k = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_tracked}), {n_reported})"
    )
    return (
        _group_cells(records, "label")
        .agg(F.count("*").alias("n"), sketch.alias("sketch"))
        .groupBy("label")
        .agg(F.sum("n").alias("class_cells"), top_k.alias("top"))
        .select(
            "label", "class_cells", F.inline_outer("top").alias("value", "n_estimate")
        )
        .filter(F.col("n_estimate") >= F.col("class_cells") * threshold)
        .select("label", "value", "class_cells", "n_estimate")
    )


def _group_cells(records: DataFrame, key: str) -> GroupedData:
    salted = labeled(records).withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
    return cells(salted, "label", "group").groupBy(key, "group")


@dataclass(frozen=True)
class CountSketch:
    """A count-min sketch of word occurrences per class (Cormode and Muthukrishnan, 2005).

    ``counters`` has a row ``layer, slot, n`` for each of the ``depth * width`` counters in use.
    """

    counters: DataFrame
    depth: int
    width: int

    @classmethod
    def build(
        cls, records: DataFrame, error: float, confidence: float
    ) -> "CountSketch":
        """Build a sketch from labeled bags of words.

        With probability ``confidence``, an estimate exceeds the true count by at most ``error``
        times the total word count.
        """
        depth = math.ceil(-math.log(1 - confidence))
        width = math.ceil(math.e / error)
        slots = _explode_sketch_slots(cells(labeled(records), "label"), depth, width)
        return cls(
            slots.groupBy("layer", "slot").agg(F.count("*").alias("n")), depth, width
        )

    def merge(self, other: "CountSketch") -> "CountSketch":
        """Merge two sketches by summing their counters."""
        if (self.depth, self.width) != (other.depth, other.width):
            raise ValueError("only sketches of the same depth and width can be merged")
        combined = self.counters.unionByName(other.counters)
        counters = combined.groupBy("layer", "slot").agg(F.sum("n").alias("n"))
        return CountSketch(counters, self.depth, self.width)

    def estimate(self, words: DataFrame) -> DataFrame:
        """Return ``n_estimate``, an upper bound on the count of each ``(value, label)`` pair."""
        lookup = LookupTable.measure(
            self.counters, ["layer", "slot"], F.col("n"), weight=F.col("n")
        )
        query_slots = _explode_sketch_slots(
            words.select("value", "label").distinct(), self.depth, self.width
        )
        min_count = F.min(F.coalesce("entry", F.lit(0))).alias("n_estimate")
        return lookup.attach(query_slots).groupBy("value", "label").agg(min_count)


def _explode_sketch_slots(words: DataFrame, depth: int, width: int) -> DataFrame:
    """Explode each word into one row per ``layer``, with the ``slot`` it hashes to."""
    hashes = [F.xxhash64(F.lit(layer), "value", "label") for layer in range(depth)]
    slots = F.array(*[F.pmod(hashed, F.lit(width)) for hashed in hashes])
    return words.select("value", "label", F.posexplode(slots).alias("layer", "slot"))
