"""Convert count tables to probability tables.

Each count is divided by a per-class total. The totals are aggregated and looked up, since a window
partitioned by class would send all of a class's rows to one task. The count table is read twice, so
pass one that is stored or materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.layout import ENTRY_KEY, is_class_row
from countwise.operators.counting import build_count_table
from countwise.operators.lookup import LookupTable
from countwise.sources.scratch import materialize


def fit_probabilities(records: DataFrame) -> DataFrame:
    """Build the probability table in a single pass over the labeled records."""
    return probability_table(materialize(build_count_table(records)))


def probability_table(counts: DataFrame) -> DataFrame:
    """Compute priors and likelihoods from a count table.

    A prior is the fraction of records in a class. A likelihood is a count divided by *all* cells
    of its class, regardless of position, so each class's likelihoods sum to one.
    """
    return _normalise_counts(
        counts, counts.select(_denominator_key().alias("divisor"), "n")
    )


def compute_word_rates(counts: DataFrame) -> DataFrame:
    """Compute priors and each word's mean occurrences per record of a class, which can exceed 1."""
    keys = F.explode(F.array(F.struct("label"), _denominator_key()))
    return _normalise_counts(
        counts, counts.filter(is_class_row()).select(keys.alias("divisor"), "n")
    )


def compare_probabilities(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return both probabilities per entry, with status ``added``, ``dropped`` or ``both``."""
    joined = stored_df.select(*ENTRY_KEY, F.col("p").alias("stored_p")).join(
        new_df.select(*ENTRY_KEY, F.col("p").alias("fresh_p")), list(ENTRY_KEY), "full"
    )
    status = (
        F.when(F.col("stored_p").isNull(), "added")
        .when(F.col("fresh_p").isNull(), "dropped")
        .otherwise("both")
    )
    return joined.withColumn("status", status)


def _denominator_key() -> Column:
    """Return the join key for a row's denominator: its label, or a shared key for class rows."""
    return F.struct(F.when(~is_class_row(), F.col("label")).alias("label"))


def _normalise_counts(counts: DataFrame, denominator_counts: DataFrame) -> DataFrame:
    """Add ``p``, each count divided by the sum of the ``denominator_counts`` for its key."""
    total = F.sum(F.col("n").cast("decimal(38, 0)")).cast("double")
    totals = denominator_counts.groupBy("divisor").agg(total.alias("total"))
    totals_lookup = LookupTable.measure(
        totals, ["divisor"], F.col("total"), weight=F.col("total")
    )
    with_totals = totals_lookup.attach(
        counts.withColumn("divisor", _denominator_key()), "total"
    )
    return with_totals.select(*ENTRY_KEY, "n", (F.col("n") / F.col("total")).alias("p"))
