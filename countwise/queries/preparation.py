"""Conversion, ingestion and data quality checks for raw input lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import consistency, input_checks
from countwise.operators.count_model import CountModel
from countwise.operators.records import parse_vectors
from countwise.plans import preparation
from countwise.queries import inputs
from countwise.sources.model_files import count_entries, probability_entries
from countwise.sources.scratch import new_scratch_path

LABELED_TABLES = ("train_lines", "test_lines")


def convert_comma_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split comma-separated lines into attributes and label, and write them as sorted text."""
    source_path = inputs.path(data_dir, "comma_lines")
    return preparation.convert_commas(
        spark, source_path, new_scratch_path(spark, "converted")
    )


def load_labeled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the training lines into a typed table and quarantine malformed lines."""
    source_path = inputs.path(data_dir, "train_lines")
    return preparation.load_records(
        spark, source_path, new_scratch_path(spark, "records")
    )


def check_input_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training and test lines that would be skipped or could be parsed incorrectly."""
    sources = {
        name: inputs.read_table(spark, data_dir, name) for name in LABELED_TABLES
    }
    return input_checks.check_lines(sources, training="train_lines")


def check_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in the stored count and probability files that would be skipped on load."""
    parsers = {"count_lines": count_entries, "model_lines": probability_entries}
    count_findings_df, model_findings_df = (
        input_checks.check_entries(
            parse(inputs.read_table(spark, data_dir, name))
        ).select(F.lit(name).alias("source"), "*")
        for name, parse in parsers.items()
    )
    return count_findings_df.unionByName(model_findings_df)


def label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each distinct feature vector in the training set has a single label."""
    return consistency.check_label_consistency(
        parse_vectors(inputs.read_table(spark, data_dir, "train_lines"))
    )


def accuracy_ceiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum achievable training and test accuracy given conflicting labels."""
    train_ceiling_df, test_ceiling_df = (
        consistency.accuracy_ceiling(
            parse_vectors(inputs.read_table(spark, data_dir, name))
        ).select(F.lit(name).alias("source"), "*")
        for name in LABELED_TABLES
    )
    return train_ceiling_df.unionByName(test_ceiling_df)


def unseen_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unseen test values that the unsmoothed model would skip, by feature and class."""
    model = CountModel.fit(inputs.read_training_records(spark, data_dir))
    return input_checks.count_unseen_values(
        model, inputs.read_test_records(spark, data_dir)
    )


def attribute_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift from the training set to the test set, by month and feature."""
    train_df = inputs.read_training_records(spark, data_dir)
    test_df = inputs.read_test_records(spark, data_dir)
    return input_checks.compute_monthly_drift(train_df, test_df, "recorded_at")
