"""A release directory of versioned models, one of which is active.

``models`` stores every evaluated version. Each version of ``decisions`` stores the test results of
one comparison and flags the selected model, so a single commit switches the active model.
"""

from pyspark.sql import DataFrame, SparkSession

from countwise.layout import ENTRY_KEY, PROBABILITY_SCHEMA
from countwise.sources.versioned_table import VersionedTable

DECISION_SCHEMA = (
    "model string, version int, n_test bigint, n_right bigint, in_use boolean"
)


def open_models(spark: SparkSession, path: str) -> VersionedTable:
    """Open the models published at ``path``, with one probability table per version."""
    return VersionedTable(spark, path, PROBABILITY_SCHEMA, ENTRY_KEY)


def open_decisions(spark: SparkSession, release_dir: str) -> VersionedTable:
    """Open a release directory's decisions table, with one model comparison per version."""
    return VersionedTable(spark, f"{release_dir}/decisions", DECISION_SCHEMA)


def load_active_model(spark: SparkSession, release_dir: str) -> DataFrame:
    """Load the probability table selected by the latest comparison."""
    active_row = open_decisions(spark, release_dir).read().filter("in_use").first()
    if active_row is None:
        raise FileNotFoundError(f"no model has been released in {release_dir} yet")
    return open_models(spark, f"{release_dir}/models").read(active_row.version)
