"""Jobs that preprocess raw lines for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.fields import TAB
from countwise.operators.records import (
    OK,
    split_label,
    parse_records,
    parse_lines_with_status,
)
from countwise.sources.files import Paths
from countwise.sources.lines import read_line_table, read_lines, write_lines
from countwise.sources.tables import repartition_small_input, write_table


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a record."""


def read_records(spark: SparkSession, source: Paths, separator: str = TAB) -> DataFrame:
    """Read records from files, directories or glob patterns, skipping malformed lines."""
    return parse_records(repartition_small_input(read_lines(spark, source)), separator)


def read_numbered_records(spark: SparkSession, source: Paths) -> DataFrame:
    """Read records from Parquet tables of lines, where ``line_id`` is stable across runs."""
    return parse_records(repartition_small_input(read_line_table(spark, source)))


def convert_commas(spark: SparkSession, source: Paths, output: str) -> DataFrame:
    """Rewrite comma-separated lines with a tab before the label, sorted by their attributes."""
    parsed_df = split_label(read_lines(spark, source))
    # Sorting by line_id too spreads duplicates of a very common line across tasks to avoid skew.
    sorted_df = parsed_df.orderBy("attributes", "line_id")
    write_lines(
        sorted_df.select(F.concat_ws(TAB, "attributes", "label").alias("line")), output
    )
    return parsed_df.select("attributes", "label")


def load_records(
    spark: SparkSession,
    source: Paths,
    output: str,
    separator: str = TAB,
    strict: bool = False,
) -> DataFrame:
    """Write valid lines to a typed ``records`` table and malformed lines to ``quarantine``.

    In strict mode, a malformed line raises an error before existing output is modified. Returns
    each line's parse status, with its features and label where available.
    """
    lines = parse_lines_with_status(read_lines(spark, source), separator)
    is_valid = F.col("status") == OK
    malformed_df = lines.filter(~is_valid).select("line_id", "status", "line")
    if strict and (malformed_row := malformed_df.first()):
        raise MalformedLineError(
            f"line {malformed_row.line_id} is not a record: {malformed_row.status}"
        )
    records = write_table(
        lines.filter(is_valid).select("line_id", "features", "label"),
        f"{output}/records",
    )
    quarantine_df = write_table(malformed_df, f"{output}/quarantine")
    valid_df = records.select("line_id", F.lit(OK).alias("status"), "features", "label")
    return valid_df.unionByName(quarantine_df.drop("line"), allowMissingColumns=True)
