"""Queries that classify records with the plain (unsmoothed) model and validate predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.operators.consistency import summarize_reconciliation
from countwise.operators.evaluation import mark_correct, tally
from countwise.operators.product_rule import ProductClassifier
from countwise.operators.records import parse_vectors, with_features
from countwise.plans import classification, workflow
from countwise.queries import inputs
from countwise.sources.scratch import new_scratch_path

# One article each from English, German, French and Spanish, space-padded to match whole words.
MARKER_WORDS = (" the ", " der ", " le ", " los ")


def train_classify_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, score the test set and count correct and incorrect predictions, saving each stage."""
    train_path = inputs.path(data_dir, "train_lines")
    test_path = inputs.path(data_dir, "test_lines")
    verdict_counts = workflow.train_classify_tally(
        spark, train_path, test_path, new_scratch_path(spark, "workflow")
    )
    return verdict_counts.select(F.col("verdict").cast("boolean").alias("correct"), "n")


def write_key_ordered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count, verdict and tally files sorted by key, then read back their lines."""
    train_path = inputs.path(data_dir, "train_lines")
    test_path = inputs.path(data_dir, "test_lines")
    output_path = new_scratch_path(spark, "workflow")
    workflow.train_classify_tally(
        spark, train_path, test_path, output_path, ordered=True
    )
    output_dirs = {
        "classes": f"{output_path}/class_counts",
        "attributes": f"{output_path}/attribute_counts",
        "verdicts": f"{output_path}/verdicts",
        "tally": f"{output_path}/tally",
    }
    return workflow.index_lines(spark, output_dirs)


def classify_with_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with the current model's probability file and write the verdicts."""
    test_path = inputs.path(data_dir, "test_lines")
    model_path = inputs.path(data_dir, "model_lines")
    output_path = new_scratch_path(spark, "verdicts")
    return classification.classify(
        spark, test_path, model_path, output_path, keep_result=True
    )


def classify_with_class_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the test set with the current model, using only the classes in the count files."""
    paths = [
        inputs.path(data_dir, name)
        for name in ("test_lines", "model_lines", "count_lines")
    ]
    output_path = new_scratch_path(spark, "listed")
    return classification.classify_listed(
        spark, *paths, output_path, keep_result=True
    ).drop("label")


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every test record against every class."""
    classifier = ProductClassifier.fit(inputs.read_training_records(spark, data_dir))
    scores = classifier.class_scores(inputs.read_test_records(spark, data_dir))
    return scores.select("line_id", "candidate", "score", "n_skipped")


def predict_test_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and return each test record's prediction and whether it is correct."""
    classifier = ProductClassifier.fit(inputs.read_training_records(spark, data_dir))
    verdicts = mark_correct(
        classifier.predict(inputs.read_test_records(spark, data_dir))
    )
    return verdicts.select("line_id", "label", "prediction", "correct")


def predict_unlabeled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict and save labels for unlabeled respondents."""
    table_path = inputs.path(data_dir, "respondents")
    output_path = new_scratch_path(spark, "labeled")
    predictions = classification.label_table(
        spark, table_path, inputs.CATEGORIES_AND_AGE, output_path
    )
    return predictions.select("respondent_id", "prediction", "score")


def classify_wide_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify wide questionnaire records using both raw products and underflow-safe scoring."""
    train_df, test_df = inputs.split_train_test(
        inputs.table(spark, data_dir, "wide_records")
    )
    return ProductClassifier.fit(train_df).predict_wide(test_df, "record_id")


def document_language_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out document's language from four marker words and count the verdicts."""
    marker_features = [F.col("text").contains(word) for word in MARKER_WORDS]
    documents = inputs.label_documents(inputs.read_table(spark, data_dir, "documents"))
    train_df, test_df = inputs.split_train_test(
        with_features(documents, marker_features).drop("text")
    )
    return tally(
        mark_correct(ProductClassifier.fit(train_df).predict(test_df)), "correct"
    )


def tally_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the verdicts from a previous test run and save the counts."""
    source_path = inputs.path(data_dir, "verdict_lines")
    return classification.tally_verdicts(
        spark, source_path, new_scratch_path(spark, "tally")
    )


def verify_outside_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether external predictions and ground truth labels all match per feature vector."""
    source_paths = [
        inputs.path(data_dir, name) for name in ("test_lines", "predicted_lines")
    ]
    return classification.verify(
        spark, source_paths, new_scratch_path(spark, "verdicts")
    )


def audit_outside_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feature vectors by whether external predictions and ground truth labels match."""
    truth_path = inputs.path(data_dir, "test_lines")
    predictions_path = inputs.path(data_dir, "predicted_lines")
    verdict_counts = classification.audit(
        spark, truth_path, predictions_path, new_scratch_path(spark, "audit")
    )
    return verdict_counts.select(
        F.col("verdict").cast("boolean").alias("consistent"), "n"
    )


def outside_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize audited vectors by outcome: match, mismatch, missing or conflicting true labels."""
    truth_df = parse_vectors(inputs.read_table(spark, data_dir, "test_lines"))
    return summarize_reconciliation(
        truth_df, parse_vectors(inputs.read_table(spark, data_dir, "predicted_lines"))
    )


def audit_stored_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current model's test set predictions and audit them like external predictions."""
    truth_path = inputs.path(data_dir, "test_lines")
    model_path = inputs.path(data_dir, "model_lines")
    output_path = new_scratch_path(spark, "audit")
    classification.predict(
        spark, truth_path, model_path, f"{output_path}/predicted", labeled=True
    )
    verdict_counts = classification.audit(
        spark, truth_path, f"{output_path}/predicted", output_path
    )
    return verdict_counts.select(
        F.col("verdict").cast("boolean").alias("consistent"), "n"
    )
