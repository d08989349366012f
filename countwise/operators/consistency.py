"""Label consistency checks for records with identical attributes.

The input has ``attributes`` (the full vector as a string or array) and ``label``. Records are
counted per vector and label first, so partial aggregation reduces a very frequent vector to a few
rows per partition before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_label_consistency(records: DataFrame) -> DataFrame:
    """Return each vector's record count, distinct label count and whether it has a single label."""
    summary_df = _summarize_vectors(records).select("attributes", "n", "n_labels")
    return summary_df.withColumn("consistent", F.col("n_labels") == 1)


def reconcile(truth_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    """Match ground truth and predictions by vector, for batch or streaming inputs.

    A vector is ``consistent`` if it has a single label across both inputs. A vector present in only
    one input can be consistent; one with conflicting true labels cannot, whatever was predicted.
    """
    by_vector = _union_sides(truth_df, predicted_df).groupBy("attributes")
    return by_vector.agg(
        *_count_records_per_side(), _all_equal(F.col("label")).alias("consistent")
    )


def summarize_reconciliation(truth_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    """Count vectors and records by ``outcome``, the reason a vector is or is not consistent.

    Only ``agree`` and ``disagree`` reflect prediction quality. The other outcomes are
    ``not_predicted``, ``not_in_truth`` and, for vectors in both inputs, ``conflicting_truth``.
    """
    true_label = F.when(F.col("is_true"), F.col("label"))
    outcome = (
        F.when(F.bool_and("is_true"), "not_predicted")
        .when(~F.bool_or("is_true"), "not_in_truth")
        .when(~_all_equal(true_label), "conflicting_truth")
        .when(_all_equal(F.col("label")), "agree")
        .otherwise("disagree")
    )
    return (
        _union_sides(truth_df, predicted_df)
        .groupBy("attributes")
        .agg(*_count_records_per_side(), outcome.alias("outcome"))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("n_vectors"),
            F.sum("n_true").alias("n_true"),
            F.sum("n_predicted").alias("n_predicted"),
        )
    )


def accuracy_ceiling(records: DataFrame) -> DataFrame:
    """Return one row with the accuracy of always predicting each vector's most frequent label.

    This is an upper bound for any classifier on these records.
    """
    totals_df = _summarize_vectors(records).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_records"),
        F.count("*").alias("n_vectors"),
        F.count_if(F.col("n_labels") > 1).alias("n_conflicting"),
        F.coalesce(F.sum("n_commonest"), F.lit(0)).alias("n_reachable"),
    )
    return totals_df.withColumn(
        "best_accuracy", F.try_divide("n_reachable", "n_records")
    )


def _summarize_vectors(records: DataFrame) -> DataFrame:
    label_counts_df = records.groupBy("attributes", "label").agg(
        F.count("*").alias("n")
    )
    return label_counts_df.groupBy("attributes").agg(
        F.sum("n").alias("n"),
        F.count("*").alias("n_labels"),
        F.max("n").alias("n_commonest"),
    )


def _union_sides(truth_df: DataFrame, predicted_df: DataFrame) -> DataFrame:
    def tag_source(records: DataFrame, is_truth: bool) -> DataFrame:
        return records.select("attributes", "label", F.lit(is_truth).alias("is_true"))

    return tag_source(truth_df, True).unionByName(tag_source(predicted_df, False))


def _count_records_per_side() -> list[Column]:
    is_truth = F.col("is_true")
    return [
        F.count_if(is_truth).alias("n_true"),
        F.count_if(~is_truth).alias("n_predicted"),
    ]


def _all_equal(label: Column) -> Column:
    """Check that all labels match. Unlike a distinct count, its fixed state suits streaming."""
    return F.min(label) == F.max(label)
