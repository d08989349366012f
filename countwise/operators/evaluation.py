"""Evaluation metrics and reports for classifier predictions.

Every function takes records with a ``label`` and a ``prediction``. Null predictions are incorrect.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.counting import labeled
from countwise.operators.records import cells
from countwise.sources.tables import create_literal_df

SAMPLE_RESOLUTION = 1_000_000


def is_correct(prediction: Column | None = None) -> Column:
    """Return whether the prediction equals the label. The result is never null."""
    prediction = F.col("prediction") if prediction is None else prediction
    return F.coalesce(prediction == F.col("label"), F.lit(False))


def mark_correct(predictions: DataFrame) -> DataFrame:
    """Return the labeled records with a boolean ``correct`` column."""
    return labeled(predictions).withColumn("correct", is_correct())


def tally(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the row count ``n`` for each group."""
    return df.groupBy(*group_cols).agg(F.count("*").alias("n"))


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Count records per true and predicted class, with their ``share`` of the true class."""
    counts = tally(labeled(predictions), "label", "prediction")
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("label"))
    )


def precision_recall(predictions: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Compute precision, recall and F1 for each of ``classes`` and any other observed label."""

    def build_counts(
        label_col: str, n_true: Column, n_predicted: Column, n_correct: Column
    ) -> Column:
        counts = {"n_true": n_true, "n_predicted": n_predicted, "n_right": n_correct}
        count_cols = [count.cast("long").alias(name) for name, count in counts.items()]
        return F.struct(F.col(label_col).alias("label"), *count_cols)

    n, zero = F.col("n"), F.lit(0)
    label_counts = build_counts("label", n, zero, F.when(is_correct(), n).otherwise(0))
    prediction_counts = build_counts("prediction", zero, n, zero)
    pair_counts = tally(labeled(predictions), "label", "prediction")
    partials = pair_counts.select(F.inline(F.array(label_counts, prediction_counts)))
    zero_counts = create_literal_df(
        predictions.sparkSession,
        [(label, 0, 0, 0) for label in classes],
        partials.schema.toDDL(),
    )
    sums = [F.sum(name).alias(name) for name in ("n_true", "n_predicted", "n_right")]
    metrics = {
        "class_precision": F.try_divide("n_right", "n_predicted"),
        "class_recall": F.try_divide("n_right", "n_true"),
        "f1": F.try_divide(
            F.col("n_right") * 2, F.col("n_true") + F.col("n_predicted")
        ),
    }
    return (
        labeled(partials.unionByName(zero_counts))
        .groupBy("label")
        .agg(*sums)
        .withColumns(metrics)
    )


def accuracy_by_value(predictions: DataFrame) -> DataFrame:
    """Compute accuracy grouped by feature position and value."""
    counts = (
        cells(mark_correct(predictions), "correct")
        .groupBy("pos", "value")
        .agg(F.count("*").alias("n"), F.count_if("correct").alias("n_right"))
    )
    return counts.withColumn("accuracy", F.col("n_right") / F.col("n"))


def estimate_accuracy(
    records: DataFrame,
    predict: Callable[[DataFrame], DataFrame],
    record_id: str,
    chance: float,
    seed: int = 0,
) -> DataFrame:
    """Estimate accuracy and its standard error from a random sample of the records.

    Sampling hashes the record ID, so it is deterministic and independent of partitioning.
    """
    bucket = F.pmod(F.xxhash64(record_id, F.lit(seed)), F.lit(SAMPLE_RESOLUTION))
    sample = predict(labeled(records).filter(bucket < chance * SAMPLE_RESOLUTION))
    hits = sample.select(is_correct().cast("double").alias("hit"))
    population = labeled(records).select(F.lit(True).alias("tested"))
    estimate = population.unionByName(hits, allowMissingColumns=True).agg(
        F.count("tested").alias("n_test"),
        F.count("hit").alias("n_sampled"),
        F.avg("hit").alias("accuracy"),
    )
    variance = F.try_divide(F.col("accuracy") * (1 - F.col("accuracy")), "n_sampled")
    return estimate.withColumn("std_error", F.sqrt(variance))
