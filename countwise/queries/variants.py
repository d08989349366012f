"""Model variants for numeric features, dependent attributes and unlabeled data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.boosting import BoostedClassifier
from countwise.operators.dependence_models import OneDependenceClassifier
from countwise.operators.hidden_labels import fit_semi_supervised
from countwise.operators.numeric import MixedClassifier, bin_columns, count_measurements
from countwise.operators.records import with_features
from countwise.operators.smoothed_rule import fit_smoothed
from countwise.plans import variants
from countwise.queries import inputs
from countwise.queries.inputs import read_test_records, read_training_records
from countwise.sources.scratch import new_scratch_path


def mixed_numeric_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled respondents using their categorical and numeric features."""
    records = with_features(
        inputs.table(spark, data_dir, "respondents"), inputs.CATEGORIES
    )
    classifier = MixedClassifier.fit(records, inputs.MEASUREMENTS)
    predictions = classifier.predict(records.filter(F.col("label").isNull()))
    return predictions.select("respondent_id", "prediction", "posterior")


def binned_numeric_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled respondents with each numeric feature binned into deciles.

    Unlike a Gaussian density, deciles are robust to outliers and to spikes at a single value.
    """
    respondents = inputs.table(spark, data_dir, "respondents")
    model_path = new_scratch_path(spark, "bins")
    counts = count_measurements(respondents, inputs.MEASUREMENTS)
    bins = bin_columns(
        inputs.MEASUREMENTS, variants.save_bin_boundaries(counts, model_path, n_bins=10)
    )
    records = with_features(respondents, [*inputs.CATEGORIES, *bins])
    predictions = fit_smoothed(records).predict(records.filter(F.col("label").isNull()))
    return predictions.select("respondent_id", "prediction", "posterior")


def semi_supervised_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the unlabeled respondents with a semi-supervised model fit on all respondents."""
    records = with_features(
        inputs.table(spark, data_dir, "respondents"), inputs.CATEGORIES_AND_AGE
    )
    classifier = fit_semi_supervised(records, iterations=10)
    predictions = classifier.predict(records.filter(F.col("label").isNull()))
    return predictions.select("respondent_id", "prediction", "posterior")


def one_dependence_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with averaged one-dependence estimators, one per parent attribute."""
    classifier = OneDependenceClassifier.fit(read_training_records(spark, data_dir))
    return classifier.predict(read_test_records(spark, data_dir), "line_id")


def tree_augmented_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit tree-augmented naive Bayes, save its dependency tree, and classify the test set."""
    classifier = variants.train_tree(
        read_training_records(spark, data_dir), new_scratch_path(spark, "tree")
    )
    return classifier.predict(read_test_records(spark, data_dir)).select(
        "line_id", "prediction"
    )


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set by the weighted vote of up to five boosted models."""
    classifier = BoostedClassifier.fit(
        read_training_records(spark, data_dir), n_models=5
    )
    return classifier.predict(read_test_records(spark, data_dir)).select(
        "line_id", "prediction"
    )


def learn_attribute_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn and save each attribute's weight in the smoothed score."""
    return variants.train_weighted(
        read_training_records(spark, data_dir), new_scratch_path(spark, "model")
    )


def weighted_attribute_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a model with learned weights, and classify the test set with the reloaded copy."""
    model_path = new_scratch_path(spark, "model")
    variants.train_weighted(read_training_records(spark, data_dir), model_path)
    predictions = variants.classify_weighted(
        read_test_records(spark, data_dir), model_path
    )
    return predictions.select("line_id", "label", "prediction", "posterior")


def latent_class_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the training records into five latent classes, ignoring their labels."""
    records = read_training_records(spark, data_dir).select("line_id", "features")
    clustered = variants.find_clusters(
        records, new_scratch_path(spark, "clusters"), n_clusters=5
    )
    return clustered.drop("features")


def discriminative_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with a saved logistic regression, a baseline for the count models."""
    model_path = new_scratch_path(spark, "logistic")
    classifier = variants.train_logistic(
        read_training_records(spark, data_dir), model_path
    )
    predictions = classifier.predict(read_test_records(spark, data_dir))
    return predictions.select("line_id", "label", "prediction")
