"""Queries that keep stored counts, models and predictions up to date."""

from pyspark.sql import DataFrame, SparkSession

from countwise.operators.probabilities import compare_probabilities, fit_probabilities
from countwise.plans import maintenance, release
from countwise.queries.inputs import path, read_training_records
from countwise.sources.model_files import load_model
from countwise.sources.scratch import new_scratch_path


def compare_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the probabilities of the stored model and a retrained model, entry by entry."""
    retrained_model = fit_probabilities(read_training_records(spark, data_dir))
    return compare_probabilities(
        load_model(spark, path(data_dir, "model_lines")), retrained_model
    )


def merge_records_into_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import count files from earlier runs into a table and merge in the training set counts."""
    table_path = new_scratch_path(spark, "counts")
    maintenance.import_counts(spark, path(data_dir, "count_lines"), table_path)
    return maintenance.merge_delivery(spark, path(data_dir, "train_lines"), table_path)


def apply_label_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training counts, apply label corrections and return the counts that changed."""
    source_path = path(data_dir, "train_lines")
    fixes_path = path(data_dir, "label_fixes")
    return maintenance.apply_fixes(
        spark, source_path, fixes_path, new_scratch_path(spark, "counts")
    )


def rescore_after_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the current model with a retrained one and return the changed test predictions."""
    paths = [
        path(data_dir, name) for name in ("model_lines", "train_lines", "test_lines")
    ]
    return maintenance.retrain_and_rescore(
        spark, *paths, new_scratch_path(spark, "rescored")
    )


def release_model_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release a retrained model only if its test accuracy exceeds the current model's."""
    paths = [
        path(data_dir, name) for name in ("train_lines", "test_lines", "model_lines")
    ]
    return release.release_if_better(
        spark, *paths, new_scratch_path(spark, "release")
    ).drop("version")
