"""Data quality reports on malformed input and drift from the training data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.fields import TAB
from countwise.layout import CLASS_VALUE, is_class_row
from countwise.operators.count_model import CountModel
from countwise.operators.evaluation import tally
from countwise.operators.lookup import LookupTable
from countwise.operators.records import (
    BLANK,
    NULL_LINE,
    OK,
    ONE_FIELD,
    cells,
    parse_lines_with_status,
)
from countwise.sources.scratch import materialize
from countwise.sources.tables import create_literal_df

# Distances below this are rounding noise and are reported as zero.
DISTANCE_TOLERANCE = 1e-12


def check_lines(sources: Mapping[str, DataFrame], training: str) -> DataFrame:
    """Count, per source, the lines that are malformed or would be parsed unexpectedly.

    The source named by ``training`` defines the expected width and the known labels. Every check
    gets a row per source, with the ID of the first offending line, if any.
    """
    profiles = materialize(
        reduce(
            DataFrame.unionByName,
            (_profile_lines(lines, name) for name, lines in sources.items()),
        )
    )
    is_record = F.col("status") == OK
    train_profile = profiles.filter((F.col("source") == training) & is_record)
    width_counts = train_profile.groupBy("width").agg(F.sum("n").alias("n"))
    mode_row = width_counts.orderBy(F.desc("n"), "width").first()
    classes = LookupTable.measure(
        train_profile.select("label").distinct(), ["label"], F.lit(True)
    )
    checks = {
        "null_line": F.col("status") == NULL_LINE,
        "too_few_fields": F.col("status").isin(BLANK, ONE_FIELD),
        "trailing_tab": is_record & F.col("ends_in_tab"),
        "empty_attribute": F.col("has_empty"),
        "class_marker": F.col("has_marker") | (F.col("label") == CLASS_VALUE),
        "odd_width": F.col("width") != F.lit(mode_row.width if mode_row else None),
        "unknown_label": is_record & F.col("known").isNull(),
    }
    failed_checks = F.array_compact(
        F.array(*[F.when(cond, name) for name, cond in checks.items()])
    )
    findings = classes.attach(profiles, "known").select(
        "source", F.explode(failed_checks).alias("finding"), "n", "first_line_id"
    )
    zero_counts = create_literal_df(
        profiles.sparkSession,
        [(source, check, 0, None) for source in sources for check in checks],
        "source string, finding string, n bigint, first_line_id bigint",
    )
    return (
        findings.unionByName(zero_counts)
        .groupBy("source", "finding")
        .agg(F.sum("n").alias("n"), F.min("first_line_id").alias("first_line_id"))
    )


def check_entries(entries: DataFrame) -> DataFrame:
    """Count the lines of a count or probability file by validation status.

    Lines with a ``bad_shape`` or a ``bad_number`` are skipped on load. Those whose label has
    ``no_class_line`` are loaded, but that label is never predicted. All others are ``ok``.
    """
    is_valid = F.col("number").isNotNull().alias("is_valid")
    per_label = entries.groupBy("label", is_valid).agg(
        F.count("*").alias("n"),
        F.min("line_id").alias("line_id"),
        F.bool_or(is_class_row()).alias("is_class"),
    )
    finding = (
        F.when(F.col("label").isNull(), "bad_shape")
        .when(~F.col("is_valid"), "bad_number")
        .when(~F.col("is_class"), "no_class_line")
        .otherwise(OK)
    )
    return per_label.groupBy(finding.alias("finding")).agg(
        F.sum("n").alias("n"), F.min("line_id").alias("first_line_id")
    )


def count_unseen_values(model: CountModel, records: DataFrame) -> DataFrame:
    """Count cells per position and class: total, unseen by the class, and unseen by all classes."""
    cell_counts = tally(cells(records), "pos", "value").join(
        model.values, ["pos", "value"], "left"
    )
    labels = constants.string_array(model.classes.labels)
    by_class = cell_counts.select("*", F.posexplode(labels).alias("k", "label"))
    is_unseen = F.coalesce(F.get("counts", "k"), F.lit(0)) == 0
    return by_class.groupBy("pos", "label").agg(
        F.sum("n").alias("n_cells"),
        F.sum(F.when(is_unseen, F.col("n")).otherwise(0)).alias("n_unseen"),
        F.sum(F.when(F.col("counts").isNull(), F.col("n")).otherwise(0)).alias(
            "n_unseen_by_all"
        ),
    )


def compute_monthly_drift(
    train: DataFrame, incoming: DataFrame, time_col: str
) -> DataFrame:
    """Compute the total variation ``distance`` from the training data per month and position.

    The positive and negative differences between two distributions balance out, so summing the
    positive ones is enough. Values that occur only in the training data therefore need no rows.
    """
    train_counts = materialize(tally(cells(train), "pos", "value"))
    month = F.trunc(F.to_date(time_col), "month").alias("month_start")
    monthly_cells = cells(incoming.filter(F.col(time_col).isNotNull()), month)
    monthly_counts = materialize(tally(monthly_cells, "month_start", "pos", "value"))
    baseline = _with_share(train_counts, "pos").select(
        "pos", "value", F.col("share").alias("before")
    )
    joined = _with_share(monthly_counts, "month_start", "pos").join(
        baseline, ["pos", "value"], "left"
    )
    excess = F.greatest(F.col("share") - F.coalesce("before", F.lit(0.0)), F.lit(0.0))
    summary = joined.groupBy("month_start", "pos").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("before").isNull(), F.col("n")).otherwise(0)).alias(
            "n_unseen"
        ),
        F.sum(excess).alias("excess"),
    )
    positions = train_counts.select("pos", F.lit(True).alias("is_trained")).distinct()
    distance = F.when(F.col("excess") < DISTANCE_TOLERANCE, 0.0).otherwise(
        F.col("excess")
    )
    return (
        summary.join(positions, "pos", "left")
        .withColumn("distance", F.when(F.col("is_trained"), distance))
        .select("month_start", "pos", "n", "n_unseen", "distance")
    )


def _profile_lines(lines: DataFrame, source: str) -> DataFrame:
    """Count lines grouped by every property that the checks depend on."""
    return (
        parse_lines_with_status(lines)
        .groupBy(
            F.lit(source).alias("source"),
            "status",
            "label",
            F.array_size("features").alias("width"),
            F.col("line").endswith(TAB).alias("ends_in_tab"),
            F.array_contains("features", "").alias("has_empty"),
            F.array_contains("features", CLASS_VALUE).alias("has_marker"),
        )
        .agg(F.count("*").alias("n"), F.min("line_id").alias("first_line_id"))
    )


def _with_share(counts: DataFrame, *group_cols: str) -> DataFrame:
    """Add each count's ``share`` of its group total without shuffling a whole group to one task."""
    sums = counts.groupBy(*group_cols).agg(F.sum("n").alias("total"))
    totals = LookupTable.measure(
        sums, group_cols, F.col("total"), weight=F.col("total")
    )
    with_totals = totals.attach(counts, "total")
    return with_totals.withColumn("share", F.col("n") / F.col("total")).drop("total")
