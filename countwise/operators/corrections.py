"""Compute count deltas for training records that are later relabeled or withdrawn."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.layout import ENTRY_KEY
from countwise.operators.counting import explode_cells_with_class_rows, labeled
from countwise.operators.lookup import LookupTable

RELABEL, WITHDRAW = "relabel", "withdraw"


def get_latest_fixes(fixes_df: DataFrame) -> DataFrame:
    """Return the ``new_label`` from the latest valid fix per ``line_id``, or null if withdrawn.

    A fix with a null timestamp is treated as the oldest. Ties are broken by the highest ``fix_id``.
    """
    is_relabel = (F.col("kind") == RELABEL) & (F.col("label") != "")
    valid_df = fixes_df.filter(
        F.col("line_id").isNotNull() & (is_relabel | (F.col("kind") == WITHDRAW))
    )
    # Spark keeps only each partition's first row per line_id before shuffling for this window.
    latest_first = Window.partitionBy("line_id").orderBy(
        F.desc_nulls_last("fixed_at"), F.desc("fix_id")
    )
    latest_df = valid_df.withColumn("rank", F.row_number().over(latest_first)).filter(
        F.col("rank") == 1
    )
    return latest_df.select(
        "line_id", F.when(is_relabel, F.col("label")).alias("new_label")
    )


def compute_count_deltas(records: DataFrame, fixes_df: DataFrame) -> DataFrame:
    """Return a count table of non-zero deltas from ``fixes_df``, counting only affected records."""
    fix_lookup = LookupTable.measure(
        get_latest_fixes(fixes_df), ["line_id"], F.struct("new_label")
    )
    affected_df = fix_lookup.attach(records, "fix").filter(F.col("fix").isNotNull())
    label_deltas = F.array(
        F.struct("label", F.lit(-1).alias("change")),
        F.struct(F.col("fix.new_label").alias("label"), F.lit(1).alias("change")),
    )
    deltas_df = explode_cells_with_class_rows(
        labeled(affected_df.select("features", F.inline(label_deltas))),
        "label",
        "change",
    )
    return (
        deltas_df.groupBy(*ENTRY_KEY)
        .agg(F.sum("change").alias("n"))
        .filter(F.col("n") != 0)
    )
