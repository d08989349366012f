"""Posteriors, evaluation, calibration and tuning for the smoothed model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators import calibration, conformal, sweeps
from countwise.operators.count_model import CountModel
from countwise.operators.records import with_features
from countwise.operators.smoothed_rule import SmoothedClassifier, fit_smoothed
from countwise.queries.inputs import (
    CATEGORIES_AND_AGE,
    table,
    read_test_records,
    read_training_records,
)

ALPHAS = (0.01, 0.1, 0.5, 1.0, 2.0, 10.0)
SHIFT_ITERATIONS = 20
# Calibration split fraction and target miscoverage rate for conformal prediction, each as 1 in N.
CALIBRATE_ONE_IN, MISS_ONE_IN = 5, 10


def smoothed_posteriors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the posterior probability of each class for every test record."""
    classifier = fit_smoothed(read_training_records(spark, data_dir))
    posteriors_df = classifier.posteriors(read_test_records(spark, data_dir))
    return posteriors_df.select("line_id", "candidate", "posterior", "chosen")


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each record's runner-up class and the feature most favoring the prediction over it."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    test_df = read_test_records(spark, data_dir).select("line_id", "features")
    return classifier.explain(test_df).drop("features")


def compare_scoring_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test records by label and by prediction correctness with and without smoothing."""
    model = CountModel.fit(read_training_records(spark, data_dir))
    return sweeps.compare_rules(model, read_test_records(spark, data_dir))


def smoothing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report correct predictions and log loss for each smoothing parameter in ``ALPHAS``."""
    model = CountModel.fit(read_training_records(spark, data_dir))
    return sweeps.sweep_smoothing(model, read_test_records(spark, data_dir), ALPHAS)


def forward_attribute_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run greedy forward feature selection until test accuracy stops improving."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    return sweeps.forward_selection(classifier, read_test_records(spark, data_dir))


def roc_auc_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the one-vs-rest ROC AUC for each class."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    return calibration.roc_auc(classifier, read_test_records(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean confidence with accuracy across ten confidence bins."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    return calibration.calibration_table(
        classifier.predict(read_test_records(spark, data_dir))
    )


def fit_posterior_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the temperature scaling parameter that best calibrates the test set posteriors."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    return calibration.fit_temperature(classifier, read_test_records(spark, data_dir))


def estimate_class_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the class distribution of the test set without using its labels."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    unlabeled_df = read_test_records(spark, data_dir).select("features")
    return calibration.estimate_label_shift(classifier, unlabeled_df, SHIFT_ITERATIONS)


def shift_corrected_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the test set using its estimated class priors to correct for label shift."""
    classifier = SmoothedClassifier.fit(read_training_records(spark, data_dir))
    unlabeled_df = read_test_records(spark, data_dir).select("line_id", "features")
    priors = calibration.estimate_priors(classifier, unlabeled_df, SHIFT_ITERATIONS)
    return calibration.predict_with_priors(classifier, priors, unlabeled_df).drop(
        "features"
    )


def conformal_class_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build conformal prediction sets with 90% target coverage for unlabeled respondents."""
    records_df = with_features(
        table(spark, data_dir, "respondents"), CATEGORIES_AND_AGE
    )
    is_calibration = F.col("respondent_id") % CALIBRATE_ONE_IN == 0
    classifier = SmoothedClassifier.fit(records_df.filter(~is_calibration))
    threshold = conformal.calibrate(
        classifier, records_df.filter(is_calibration), MISS_ONE_IN
    )
    prediction_sets_df = conformal.with_prediction_sets(
        classifier, records_df.filter(F.isnull("label")), threshold
    )
    return prediction_sets_df.select(
        "respondent_id", "classes", F.lit(threshold).alias("threshold")
    )
