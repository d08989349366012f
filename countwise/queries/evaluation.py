"""Evaluation metrics, validation and error analysis for the unsmoothed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import evaluation, sweeps, validation
from countwise.operators.count_model import CountModel
from countwise.operators.product_rule import ProductClassifier
from countwise.queries.inputs import read_test_records, read_training_records

FOLDS = 5
HISTORY_MONTHS = (1, 3, 6, 12)
MIN_COUNTS = (1, 2, 5, 20, 100)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the test records by true and predicted class."""
    classifier = ProductClassifier.fit(read_training_records(spark, data_dir))
    return evaluation.confusion_matrix(
        classifier.predict(read_test_records(spark, data_dir))
    )


def class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall and F1 for every label in the training or test set."""
    classifier = ProductClassifier.fit(read_training_records(spark, data_dir))
    predictions_df = classifier.predict(read_test_records(spark, data_dir))
    return evaluation.precision_recall(predictions_df, classifier.classes.labels)


def accuracy_by_attribute_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test accuracy grouped by feature position and value."""
    classifier = ProductClassifier.fit(read_training_records(spark, data_dir))
    return evaluation.accuracy_by_value(
        classifier.predict(read_test_records(spark, data_dir))
    )


def sampled_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate test accuracy and its standard error from a 10% random sample."""
    classifier = ProductClassifier.fit(read_training_records(spark, data_dir))
    test_df = read_test_records(spark, data_dir)
    return evaluation.estimate_accuracy(
        test_df, classifier.predict, "line_id", chance=0.1
    )


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the training set."""
    fold = F.pmod("line_id", F.lit(FOLDS)).cast("int")
    return validation.cross_validate(read_training_records(spark, data_dir), fold)


def leave_one_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leave-one-out prediction for each training record."""
    predictions_df = evaluation.mark_correct(
        validation.leave_one_out(read_training_records(spark, data_dir))
    )
    return predictions_df.select("line_id", "label", "prediction", "correct")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each month of the training set with a model fit on the previous three months."""
    return validation.backtest_monthly(
        read_training_records(spark, data_dir), "recorded_at", months=3
    )


def history_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test accuracy for each training window length in ``HISTORY_MONTHS``."""
    train_df = read_training_records(spark, data_dir)
    test_df = read_test_records(spark, data_dir)
    return validation.sweep_training_window(
        train_df, test_df, "recorded_at", HISTORY_MONTHS
    )


def per_office_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each per-office model with the global model on that office's test records."""
    train_df = read_training_records(spark, data_dir)
    test_df = read_test_records(spark, data_dir)
    return validation.compare_group_models(train_df, test_df, "office")


def attribute_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in the number of correct predictions when each feature is dropped."""
    model = CountModel.fit(read_training_records(spark, data_dir))
    return sweeps.attribute_ablation(model, read_test_records(spark, data_dir))


def pruning_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size and correct predictions for each rare-value pruning threshold."""
    model = CountModel.fit(read_training_records(spark, data_dir))
    return sweeps.pruning_sweep(model, read_test_records(spark, data_dir), MIN_COUNTS)
