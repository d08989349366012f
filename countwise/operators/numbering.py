"""Consecutive row numbering without shuffling all rows into a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.lookup import LookupTable
from countwise.sources.scratch import materialize


def with_sorted_row_numbers(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``number``, the zero-based row index in the given sort order."""
    return with_chunked_row_numbers(df.orderBy(*sort_cols), F.spark_partition_id())


def with_chunked_row_numbers(df: DataFrame, chunk: Column) -> DataFrame:
    """Add a zero-based ``number`` to rows already ordered within chunks, such as file splits.

    Each chunk must be contiguous within a single partition. Only one row per chunk is shuffled.
    """
    id_cols = {"_chunk": chunk, "_id": F.monotonically_increasing_id()}
    materialized = materialize(df.withColumns(id_cols))
    sizes = materialized.groupBy("_chunk").agg(
        F.count("*").alias("n"), F.min("_id").alias("first_id")
    )
    offset = F.sum("n").over(Window.orderBy("_chunk")) - F.col("n") - F.col("first_id")
    joined = LookupTable.measure(sizes, ["_chunk"], offset, F.col("n")).attach(
        materialized, "_shift"
    )
    return joined.select(*df.columns, (F.col("_id") + F.col("_shift")).alias("number"))


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``_row`` ID and materialize it, since a task retry could assign other IDs."""
    return materialize(df.withColumn("_row", F.monotonically_increasing_id()))


def index_array(stop: int) -> Column:
    """Return an array of the integers in ``[0, stop)``, which is empty if ``stop`` is 0."""
    return F.slice(F.sequence(F.lit(0), F.lit(stop).cast("long")), 1, stop)
