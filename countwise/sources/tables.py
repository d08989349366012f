"""Helpers for writing typed Parquet tables and for creating and collecting small DataFrames."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from countwise.sources import files


class TooManyRowsError(ValueError):
    """Raised when a result exceeds the row limit for collecting to the driver."""


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet, archiving any existing output, and return the reloaded copy."""
    files.archive_existing_output(rows, path)
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions.

    Intended for a plain scan before expensive per-row work. Larger inputs are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as fitted parameters, without a Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver, or raise without a full collect if over ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise TooManyRowsError(f"more than {max_rows:,} {description}")
    return collected


def content_digest(*columns: str) -> Column:
    """Return an aggregate expression for an order-independent checksum of a group's rows."""
    hashes = F.xxhash64(*columns).cast("decimal(38, 0)")
    return F.concat_ws(":", F.count("*"), F.sum(hashes))
