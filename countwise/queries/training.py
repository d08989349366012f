"""Queries for count aggregation, model training and model inspection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.layout import is_class_row
from countwise.operators import association, sketches
from countwise.operators.count_model import CountModel
from countwise.operators.probabilities import fit_probabilities
from countwise.operators.records import with_features
from countwise.plans import training, variants
from countwise.queries import inputs
from countwise.sources.scratch import new_scratch_path


def count_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training records per class and save the counts."""
    input_path = inputs.path(data_dir, "train_lines")
    counts = training.count_classes(
        spark, input_path, new_scratch_path(spark, "class-counts")
    )
    return counts.select("label", "n")


def count_attribute_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training records per position, value and class, and save the counts."""
    input_path = inputs.path(data_dir, "train_lines")
    return training.count_attributes(
        spark, input_path, new_scratch_path(spark, "attribute-counts")
    )


def build_probability_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save a table of priors and likelihoods from the count files of previous runs."""
    input_path = inputs.path(data_dir, "count_lines")
    return training.build_probabilities(
        spark, input_path, new_scratch_path(spark, "probabilities")
    )


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the plain model, and return the reloaded copy."""
    return training.train(
        spark, inputs.path(data_dir, "train_lines"), new_scratch_path(spark, "model")
    )


def train_from_comma_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the plain model from comma-separated lines, one attribute per field."""
    input_path = inputs.path(data_dir, "comma_lines")
    return training.train(
        spark, input_path, new_scratch_path(spark, "model"), separator=",", text=False
    )


def train_from_named_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the plain model from six typed columns of the labeled respondents."""
    records = with_features(
        inputs.read_table(spark, data_dir, "respondents"), inputs.CATEGORIES_AND_AGE
    )
    return fit_probabilities(records)


def train_smoothed_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model with Laplace (add-one) smoothing."""
    input_path = inputs.path(data_dir, "train_lines")
    return training.train_smoothed(
        spark, input_path, new_scratch_path(spark, "model"), alpha=1.0
    )


def train_position_free_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save priors and word rates over all messages, with a snapshot of each stage."""
    input_path = inputs.path(data_dir, "token_lines")
    model_path = new_scratch_path(spark, "model")
    rates = training.train_position_free(spark, input_path, model_path, snapshots=True)
    kind = F.when(is_class_row(), "prior").otherwise("rate")
    return rates.select(kind.alias("kind"), "value", "label", "n", "p")


def binned_numeric_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labeled respondents per decile of each numeric feature; save bin edges and counts."""
    respondents = inputs.read_table(spark, data_dir, "respondents")
    model_path = new_scratch_path(spark, "bins")
    return variants.bin_measurements(
        respondents, inputs.MEASUREMENTS, model_path, n_bins=10
    )


def approx_model_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values and likelihoods training would store per position."""
    return sketches.estimate_model_size(inputs.read_training_records(spark, data_dir))


def attribute_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutual information and chi-square between each attribute and the class."""
    return association.compute_attribute_relevance(
        CountModel.fit(inputs.read_training_records(spark, data_dir))
    )


def attribute_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conditional mutual information of each attribute pair given the class."""
    pair_counts = association.count_pairs(inputs.read_training_records(spark, data_dir))
    return association.conditional_mutual_information(pair_counts)


def top_evidence_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discriminative attribute values for each class."""
    model = CountModel.fit(inputs.read_training_records(spark, data_dir))
    return association.find_top_evidence(model, per_class=10)
