"""Promote a retrained model only if it outperforms the current model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.layout import ENTRY_KEY
from countwise.operators.evaluation import is_correct
from countwise.operators.probabilities import fit_probabilities
from countwise.operators.product_rule import ProductClassifier
from countwise.plans.preparation import read_records
from countwise.sources.files import Paths
from countwise.sources.model_files import load_plain_model
from countwise.sources.releases import DECISION_SCHEMA, open_decisions, open_models
from countwise.sources.scratch import materialize
from countwise.sources.tables import create_literal_df, content_digest
from countwise.sources.versioned_table import VersionedTable


def release_if_better(
    spark: SparkSession, train: Paths, test: Paths, model: str, release: str
) -> DataFrame:
    """Evaluate the current and a retrained model on the same test set and release the better one.

    Both models and their metrics are saved in the ``release`` directory. Classification jobs given
    that directory load the released model, and it can also be passed as ``model`` on the next run.
    Ties keep the current model. An interrupted run leaves the previous release active, and reruns
    are idempotent.
    """
    model_table = open_models(spark, f"{release}/models")
    decision_table = open_decisions(spark, release)

    def record_decision(*rows: tuple) -> None:
        if set(rows) != set(decision_table.read().collect()):
            decision_df = create_literal_df(spark, rows, DECISION_SCHEMA)
            decision_table.replace(
                decision_df, f"decision {decision_table.version + 1}"
            )

    def evaluate_version(version: int) -> tuple[int, int]:
        classifier = ProductClassifier.from_probabilities(model_table.read(version))
        predictions = classifier.predict(read_records(spark, test))
        return tuple(predictions.agg(F.count("*"), F.count_if(is_correct())).first())

    current_version = _get_or_create_version(
        model_table, load_plain_model(spark, model)
    )
    if not decision_table.version:
        record_decision(("stored", current_version, None, None, True))
    candidate_version = _get_or_create_version(
        model_table, fit_probabilities(read_records(spark, train))
    )
    current_metrics = evaluate_version(current_version)
    candidate_metrics = evaluate_version(candidate_version)
    is_better = candidate_metrics[1] > current_metrics[1]
    record_decision(
        ("stored", current_version, *current_metrics, not is_better),
        ("fresh", candidate_version, *candidate_metrics, is_better),
    )
    return decision_table.read()


def _get_or_create_version(
    model_table: VersionedTable, probabilities: DataFrame
) -> int:
    """Return the version containing these probabilities, creating it if it does not exist."""
    probabilities = materialize(
        model_table.read(0).unionByName(probabilities, allowMissingColumns=True)
    )
    (tag,) = probabilities.agg(content_digest(*ENTRY_KEY, "p")).first()
    model_table.replace(probabilities, tag)
    return model_table.version_of(tag)
