"""Record and cell count aggregations, which are all that training requires.

Each is a hash aggregation with map-side partial aggregation, so even a skewed value that makes up
a third of the input shuffles only one row per partition. Unlabeled records are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.layout import CLASS_POS, CLASS_VALUE, ENTRY_KEY, WORD_POS
from countwise.operators.records import cells


def labeled(records: DataFrame) -> DataFrame:
    """Return the records with a non-null label."""
    return records.filter(F.col("label").isNotNull())


def class_counts(records: DataFrame) -> DataFrame:
    """Build only the class rows of the count table."""
    sentinel_cols = [F.lit(CLASS_POS).alias("pos"), F.lit(CLASS_VALUE).alias("value")]
    return (
        labeled(records)
        .groupBy("label")
        .agg(F.count("*").alias("n"))
        .select(*sentinel_cols, "*")
    )


def attribute_counts(records: DataFrame) -> DataFrame:
    """Build the count table without its class rows."""
    return (
        cells(labeled(records), "label")
        .groupBy(*ENTRY_KEY)
        .agg(F.count("*").alias("n"))
    )


def build_count_table(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute class and attribute counts in one pass, optionally grouped on the ``by`` columns."""
    cells_df = explode_cells_with_class_rows(labeled(records), *by, "label")
    return cells_df.groupBy(*by, *ENTRY_KEY).agg(F.count("*").alias("n"))


def build_word_count_table(records: DataFrame) -> DataFrame:
    """Build the count table for bag-of-words records, counting every occurrence of a word."""
    cells_df = explode_cells_with_class_rows(labeled(records), "label")
    words_df = cells_df.withColumn("pos", F.least("pos", F.lit(WORD_POS)))
    return words_df.groupBy(*ENTRY_KEY).agg(F.count("*").alias("n"))


def explode_cells_with_class_rows(
    records: DataFrame, *keep_cols: Column | str
) -> DataFrame:
    """Explode each record into its cells, preceded by a class row that represents the record."""
    features = F.coalesce("features", F.array().cast("array<string>"))
    prefixed_df = records.withColumn("features", F.array_prepend(features, CLASS_VALUE))
    return cells(prefixed_df, *keep_cols).withColumn("pos", F.col("pos") + CLASS_POS)


def deduplicate_with_weights(records: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate records for iterative jobs, storing each one's occurrence count as ``weight``."""
    return records.groupBy(*columns).agg(F.count("*").cast("double").alias("weight"))


def compare_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return ``n_before`` and ``n_after`` for every key in either count table, 0 where absent."""
    joined_df = before_df.withColumnRenamed("n", "n_before").join(
        after_df.withColumnRenamed("n", "n_after"), list(ENTRY_KEY), "full"
    )
    return joined_df.fillna(0, ["n_before", "n_after"])
