"""Salted group aggregations and lookup joins for skewed keys.

Rows are salted using a column that varies within a key, and are only shuffled by key and salt.
Salts are deterministic hashes, so a retried task sends its rows to the same partitions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    df: DataFrame, key: str, spread_by: str, **aggregates: AggregateSpec
) -> DataFrame:
    """Add aggregates like a window over the non-null ``key``, without sending a group to one task.

    Each aggregate is a function and its argument. The function must be able to merge its own
    partial results: ``min``, ``max`` or ``sum``.
    """
    salted = _with_salt(df, spread_by)
    partial_aggs = salted.groupBy(key, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    key_window = Window.partitionBy(key)
    final_aggs = {
        name: agg_fn(name).over(key_window) for name, (agg_fn, _) in aggregates.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, "_salt"]).drop(
        "_salt"
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, replicating each lookup row only to the salts its key uses."""
    salted = _with_salt(df, spread_by)
    replicated_lookup = salted.select(key, "_salt").distinct().join(lookup_df, key)
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")


def _with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    n_salts = get_shuffle_partitions(df.sparkSession)
    return df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)).cast("int")
    )
