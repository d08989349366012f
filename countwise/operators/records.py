"""Convert text lines and typed tables to records, and explode records into cells.

A line is a valid record if it has at least two fields after trailing empty fields are dropped. The
last field is the label. Values are compared exactly as written.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import fields
from countwise.functions.fields import TAB

OK = "ok"
NULL_LINE = "null_line"
BLANK = "blank"
ONE_FIELD = "one_field"


def parse_records(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Replace ``line`` with ``features`` and ``label``, skipping invalid lines."""
    text = fields.strip_trailing_separators(F.col("line"), separator)
    return _split_fields(lines.filter(text.contains(separator)), text, separator).drop(
        "line"
    )


def parse_unlabeled(lines: DataFrame) -> DataFrame:
    """Replace ``line`` with ``features`` for unlabeled input, skipping blank lines."""
    has_values = fields.strip_trailing_separators(F.col("line")) != ""
    return (
        lines.filter(has_values)
        .withColumn("features", fields.split(F.col("line")))
        .drop("line")
    )


def parse_vectors(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_records`, but keep ``attributes`` as one string, a cheaper grouping key."""
    text = fields.strip_trailing_separators(F.col("line"))
    parsed_cols = {
        "attributes": fields.substring_before_last(text),
        "label": fields.substring_after_last(text),
    }
    return lines.filter(text.contains(TAB)).withColumns(parsed_cols).drop("line")


def parse_lines_with_status(lines: DataFrame, separator: str = TAB) -> DataFrame:
    """Keep every line, adding its ``status`` and, if that is ``ok``, ``features`` and ``label``."""
    text = fields.strip_trailing_separators(F.col("line"), separator)
    is_record = text.contains(separator)
    status = (
        F.when(is_record, OK)
        .when(F.col("line").isNull(), NULL_LINE)
        .when(text == "", BLANK)
        .otherwise(ONE_FIELD)
    )
    return _split_fields(
        lines.withColumn("status", status), F.when(is_record, text), separator
    )


def split_label(lines: DataFrame, separator: str = ",") -> DataFrame:
    """Split lines at the last separator into ``attributes`` and ``label``; either may be empty.

    Lines that have no separator, or consist of just one separator, are skipped.
    """
    line = F.col("line")
    parsed_cols = {
        "attributes": fields.substring_before_last(line, separator),
        "label": fields.substring_after_last(line, separator),
    }
    is_valid = line.contains(separator) & (line != separator)
    return lines.filter(is_valid).withColumns(parsed_cols).drop("line")


def with_features(df: DataFrame, feature_cols: Sequence[Column | str]) -> DataFrame:
    """Add ``features`` to a typed table, as an array of the given columns cast to strings."""
    return df.withColumn("features", fields.texts(*feature_cols))


def cells(records: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode to one row per non-null attribute: ``keep_cols``, zero-based ``pos``, ``value``."""
    # Non-outer posexplode makes Spark add a filter on the array, which splits every line again.
    exploded = records.select(
        *keep_cols, F.posexplode_outer("features").alias("pos", "value")
    )
    return exploded.filter(F.col("value").isNotNull())


def count_cells() -> Column:
    """Count the non-null attributes of a record."""
    return F.coalesce(F.array_size(F.array_compact("features")), F.lit(0))


def _split_fields(lines: DataFrame, text: Column, separator: str) -> DataFrame:
    """Add ``features``, and extract ``label`` as a substring so label-only jobs skip the split."""
    with_fields = lines.withColumn("_fields", fields.split(text, separator))
    parsed_cols = {
        "features": F.slice("_fields", 1, F.array_size("_fields") - 1),
        "label": fields.substring_after_last(text, separator),
    }
    return with_fields.withColumns(parsed_cols).drop("_fields")
