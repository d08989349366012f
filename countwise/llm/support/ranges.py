"""Range partitioning that exposes each row's range index as a column.

Unlike ``repartitionByRange``, this lets a window run over each range without another shuffle, and
keeps the ranges stable when the DataFrame is reused or a task is retried.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES_PER_RANGE = 100
MAX_SAMPLES = 1_000_000


def sample_splitters(df: DataFrame, key: Column, n_ranges: int) -> list:
    """Sample sorted ``key`` boundaries that split ``df`` into up to ``n_ranges`` balanced ranges.

    Keys must be short and non-null. The sample affects only partitioning, never results.
    """
    sample_size = min(SAMPLES_PER_RANGE * n_ranges, MAX_SAMPLES)
    sample = df.sample(min(1.0, sample_size / max(df.count(), 1)), seed=0)
    keys = sorted(row[0] for row in sample.select(key).collect())
    return (
        sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)})
        if keys
        else []
    )


def range_index(key: Column, splitters: Sequence, key_type: str) -> Column:
    """Return the number of ``splitters`` less than or equal to ``key``, using binary search."""
    bounds = constant_array(splitters, key_type)
    steps = [2**bit for bit in reversed(range(len(splitters).bit_length()))]

    def binary_search(value: Column) -> Column:
        def advance(index: Column, step: Column) -> Column:
            can_advance = F.get(bounds, index + step - 1) <= value
            return F.when(can_advance, index + step).otherwise(index)

        return F.aggregate(constant_array(steps, "int"), F.lit(0), advance)

    # Bind the key to a lambda variable so Spark does not re-evaluate it at every step.
    return F.transform(F.array(key), binary_search)[0]


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal that is a single query plan node, regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
