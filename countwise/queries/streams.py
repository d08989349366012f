"""Queries that run the streaming jobs on the available input files and return the final results."""

from pyspark.sql import DataFrame, SparkSession

from countwise.queries.inputs import path
from countwise.sources.scratch import new_scratch_path
from countwise.streaming import classification, training, verification
from countwise.streaming.arrivals import LineStreamSource


def stream_train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stream of training lines and return the latest published model."""
    source = LineStreamSource(path(data_dir, "train_lines"))
    output = new_scratch_path(spark, "training")
    training.start_training(spark, source, output).awaitTermination()
    return training.open_published_models(spark, output).read()


def stream_test_then_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each arrival date's records with a model trained on all earlier dates."""
    source = LineStreamSource(path(data_dir, "train_lines"))
    output = new_scratch_path(spark, "online")
    training.start_test_then_train(spark, source, output).awaitTermination()
    return training.open_daily_results(spark, output).read()


def stream_classify_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the stream of test lines with the active probability file."""
    source = LineStreamSource(path(data_dir, "test_lines"))
    model_path = path(data_dir, "model_lines")
    output = new_scratch_path(spark, "classified")
    classification.start_classifying(
        spark, source, model_path, output
    ).awaitTermination()
    return classification.open_results(spark, output).read()


def stream_daily_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the active model's correct and incorrect predictions per day on the test stream."""
    source = LineStreamSource(path(data_dir, "test_lines"))
    model_path = path(data_dir, "model_lines")
    output = new_scratch_path(spark, "monitor")
    classification.start_daily_tally(
        spark, source, model_path, output
    ).awaitTermination()
    return classification.open_daily_tally(spark, output).read()


def stream_verify_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stream of test lines with an external system's prediction stream."""
    truth_source = LineStreamSource(path(data_dir, "test_lines"))
    prediction_source = LineStreamSource(path(data_dir, "predicted_lines"))
    output = new_scratch_path(spark, "reconciled")
    verification.start_verifying(
        spark, truth_source, prediction_source, output
    ).awaitTermination()
    return verification.verdicts(spark, output).read()
