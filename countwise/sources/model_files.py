"""Read and write count and probability tables.

In text files, class and attribute rows share a tab-separated format and differ in field count::

    CLASS   label   number
    value   attrN   label   number

A saved model is a directory with typed ``priors`` and ``likelihoods`` tables, plus a ``text``
export. Both formats round-trip to the same doubles. The priors table also records the model kind,
since each kind has its own scoring rule.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions import fields
from countwise.layout import (
    CLASS_POS,
    CLASS_VALUE,
    ENTRY_KEY,
    PROBABILITY_SCHEMA,
    is_class_row,
)
from countwise.sources import files, releases
from countwise.sources.lines import read_lines, read_ordered_lines, write_lines
from countwise.sources.tables import write_table

# Text format: the position prefix and the regexes for the three numeric field types.
POSITION_TAG = "attr"
POSITION_PATTERN = "[0-9]{1,9}"
COUNT_PATTERN = "[0-9]{1,15}"
PROBABILITY_PATTERN = r"\+?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

PRIOR_SCHEMA = "label string, n bigint, p double"
KIND_SCHEMA = "rule string, alpha double"
PLAIN = "plain"
SMOOTHED = "smoothed"
POSITION_FREE = "position-free"


class ModelKind(NamedTuple):
    """A model's scoring rule and optional smoothing parameter."""

    rule: str = PLAIN
    alpha: float | None = None


def count_entries(lines: DataFrame) -> DataFrame:
    """Parse each count line into its key and ``number``. Either is null if invalid."""
    n = _extract_last_field(COUNT_PATTERN).try_cast("long")
    return _entries(lines, F.when(n > 0, n))


def probability_entries(lines: DataFrame) -> DataFrame:
    """Parse each probability line into its key and ``number``. Either is null if invalid."""
    p = _extract_last_field(PROBABILITY_PATTERN).try_cast("double")
    return _entries(lines, F.when((p > 0) & (p <= 1), p))


def parse_counts(lines: DataFrame) -> DataFrame:
    """Parse count lines into a table, skipping malformed lines and summing counts per key."""
    totals = count_entries(lines).groupBy(*ENTRY_KEY).agg(F.sum("number").alias("n"))
    return totals.filter(F.col("n").isNotNull())


def parse_probabilities(lines: DataFrame) -> DataFrame:
    """Parse probability lines into ``pos, value, label, p``.

    Skips malformed lines and numbers outside (0, 1], and keeps the last valid line for each key.
    """
    last_valid = F.max_by(
        "number", F.when(F.col("number").isNotNull(), F.col("line_id"))
    )
    latest = probability_entries(lines).groupBy(*ENTRY_KEY).agg(last_valid.alias("p"))
    return latest.filter(F.col("p").isNotNull())


def format_entries(table: DataFrame, number_col: str) -> DataFrame:
    """Format a count or probability table as text lines, with ``number_col`` as the last field."""
    tag = F.concat(F.lit(POSITION_TAG), F.col("pos").cast("string"))
    prefix = F.when(is_class_row(), fields.texts("value")).otherwise(
        fields.texts("value", tag)
    )
    return table.select(
        fields.join(prefix, fields.texts("label", number_col)).alias("line")
    )


def read_counts(spark: SparkSession, paths: files.Paths) -> DataFrame:
    """Read any mix of class and attribute count files into one count table."""
    return parse_counts(read_lines(spark, paths))


def read_class_list(spark: SparkSession, path: str) -> DataFrame:
    """Return each ``label`` with the ID of its first valid class count line as ``tie_order``."""
    class_lines = read_ordered_lines(spark, path).filter(
        F.col("line").startswith(CLASS_VALUE)
    )
    valid_entries = count_entries(class_lines).filter(
        is_class_row() & F.col("number").isNotNull()
    )
    return valid_entries.groupBy("label").agg(F.min("line_id").alias("tie_order"))


def write_counts(counts: DataFrame, path: str, ordered: bool = False) -> DataFrame:
    """Write a count table as text, optionally sorted by key, and return the reloaded copy."""
    write_lines(format_entries(counts, "n"), path, ordered)
    return read_counts(counts.sparkSession, path)


def write_probabilities(table: DataFrame, path: str) -> None:
    """Write a probability table as text."""
    write_lines(format_entries(table, "p"), path)


def save_model(
    table: DataFrame, path: str, text: bool = True, kind: ModelKind = ModelKind()
) -> DataFrame:
    """Save a probability table and return the reloaded copy.

    Pass ``text=False`` for a model whose values may contain tabs or line breaks.
    """
    metadata = [
        F.lit(kind.rule).alias("rule"),
        F.lit(kind.alpha).cast("double").alias("alpha"),
    ]
    write_table(
        table.filter(is_class_row()).select("label", "n", "p", *metadata),
        f"{path}/priors",
    )
    write_table(table.filter(~is_class_row()), f"{path}/likelihoods")
    saved_model = load_model(table.sparkSession, path)
    if text:
        write_probabilities(saved_model, f"{path}/text")
    return saved_model


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a probability table from a saved model directory, a release directory or text files."""
    if files.any_match(spark, f"{path}/decisions"):
        return releases.load_active_model(spark, path)
    if not files.any_match(spark, f"{path}/priors"):
        return parse_probabilities(read_ordered_lines(spark, path))
    priors = spark.read.schema(PRIOR_SCHEMA).parquet(f"{path}/priors")
    likelihoods = spark.read.schema(PROBABILITY_SCHEMA).parquet(f"{path}/likelihoods")
    return likelihoods.unionByName(
        priors.withColumns({"pos": F.lit(CLASS_POS), "value": F.lit(CLASS_VALUE)})
    )


def load_kind(spark: SparkSession, path: str) -> ModelKind:
    """Return the kind of model that :func:`load_model` loads. Text files are treated as plain."""
    if not files.any_match(spark, f"{path}/priors"):
        return ModelKind()
    metadata = spark.read.schema(KIND_SCHEMA).parquet(f"{path}/priors").first()
    return ModelKind(*metadata) if metadata and metadata.rule else ModelKind()


def load_plain_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a plain model, rejecting other kinds, which the caller would score incorrectly."""
    if (rule := load_kind(spark, path).rule) != PLAIN:
        raise ValueError(
            f"{path} holds a {rule} model, which this job cannot score with"
        )
    return load_model(spark, path)


def _entries(lines: DataFrame, number_expr: Column) -> DataFrame:
    """Parse ``line_id``, the key and ``number``. All but the ID are null for malformed lines."""
    text = fields.strip_trailing_separators(F.col("line"))
    parts = F.col("parts")
    prefix_pattern = rf"{CLASS_VALUE}|[^\t]*\t{POSITION_TAG}{POSITION_PATTERN}"
    is_well_formed = fields.matches(text, rf"(?:{prefix_pattern})\t[^\t]*\t[^\t]*")
    position = F.substr(F.get(parts, 1), F.lit(len(POSITION_TAG) + 1)).try_cast("int")
    return lines.withColumn("parts", F.when(is_well_formed, fields.split(text))).select(
        "line_id",
        F.when(F.array_size(parts) == 3, CLASS_POS).otherwise(position).alias("pos"),
        F.get(parts, 0).alias("value"),
        F.try_element_at(parts, F.lit(-2)).alias("label"),
        number_expr.alias("number"),
    )


def _extract_last_field(pattern: str) -> Column:
    field = F.try_element_at("parts", F.lit(-1))
    return F.when(fields.matches(field, pattern), field)
