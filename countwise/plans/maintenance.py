"""Jobs that incrementally update stored counts and predictions.

All jobs write to versioned tables, so they are idempotent and safe to interrupt.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.layout import COUNT_SCHEMA, ENTRY_KEY
from countwise.operators.corrections import compute_count_deltas
from countwise.operators.counting import compare_counts, build_count_table
from countwise.operators.lookup import LookupTable
from countwise.operators.probabilities import fit_probabilities, probability_table
from countwise.operators.product_rule import ProductClassifier
from countwise.operators.records import parse_records
from countwise.plans.preparation import read_numbered_records, read_records
from countwise.sources import files, model_files
from countwise.sources.files import Paths
from countwise.sources.lines import read_lines_by_file
from countwise.sources.releases import open_models
from countwise.sources.scratch import materialize
from countwise.sources.tables import content_digest, repartition_small_input
from countwise.sources.versioned_table import VersionedTable

FIX_SCHEMA = (
    "fix_id bigint, line_id bigint, fixed_at timestamp_ntz, kind string, label string"
)
PREDICTION_SCHEMA = "line_id bigint, prediction string"

# Tag for a table's initial version, which later runs do not modify.
ORIGINAL = "original"


def open_count_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned count table at ``path``."""
    return VersionedTable(spark, path, COUNT_SCHEMA, ENTRY_KEY)


def open_prediction_table(spark: SparkSession, path: str) -> VersionedTable:
    """Open the versioned prediction table at ``path``, keyed by ``line_id``."""
    return VersionedTable(spark, path, PREDICTION_SCHEMA, ["line_id"])


def import_counts(spark: SparkSession, source: Paths, table: str) -> DataFrame:
    """Import count files into a versioned count table, skipping files already ingested.

    Files are identified by path and content, so a directory can be re-imported as files arrive. A
    file whose content has changed is treated as new.
    """
    count_table = open_count_table(spark, table)
    _ingest_new_files(count_table, source, model_files.parse_counts)
    return count_table.read()


def merge_delivery(
    spark: SparkSession, source: Paths, table: str, delivery_id: str | None = None
) -> DataFrame:
    """Merge a delivery of new records into a versioned count table exactly once.

    Deliveries are deduplicated by ``delivery_id`` if given, otherwise by each file's path and
    content. Returns each key's count before and after the merge, with a status of ``inserted``,
    ``updated`` or ``unchanged``.
    """
    count_table = open_count_table(spark, table)
    if delivery_id:
        count_table.add(
            build_count_table(read_records(spark, source)), f"delivery {delivery_id}"
        )
        version = count_table.version_of(f"delivery {delivery_id}")
    else:
        version = _ingest_new_files(
            count_table, source, lambda lines: build_count_table(parse_records(lines))
        )
    status = (
        F.when(F.col("n_before") == 0, "inserted")
        .when(F.col("n_after") != F.col("n_before"), "updated")
        .otherwise("unchanged")
    )
    old_version, new_version = (
        (version - 1, version)
        if version
        else (count_table.version, count_table.version)
    )
    return compare_counts(
        count_table.read(old_version), count_table.read(new_version)
    ).withColumn("status", status)


def apply_fixes(
    spark: SparkSession, source: Paths, fixes: Paths, table: str
) -> DataFrame:
    """Reconcile the stored counts for ``source`` with the full log of label corrections.

    The first run stores the uncorrected counts as a baseline. Every run replays the log against
    that baseline and upserts the keys that differ from the table, so the log can grow and a later
    correction can override an earlier one. ``source`` is a Parquet table of lines. Returns the keys
    whose counts differ from the baseline.
    """
    count_table = open_count_table(spark, table)
    records = read_numbered_records(spark, source)
    count_table.replace(build_count_table(records), ORIGINAL)
    baseline_counts = count_table.read(count_table.version_of(ORIGINAL))
    deltas = compute_count_deltas(
        records, spark.read.schema(FIX_SCHEMA).parquet(*files.as_list(fixes))
    )
    corrected_counts = (
        baseline_counts.unionByName(deltas)
        .groupBy(*ENTRY_KEY)
        .agg(F.sum("n").alias("n"))
    )
    is_changed = F.col("n_before") != F.col("n_after")
    updates = (
        compare_counts(count_table.read(), corrected_counts)
        .filter(is_changed)
        .withColumnRenamed("n_after", "n")
    )
    count_table.upsert(updates, files.fingerprint(spark, fixes), delete=F.col("n") == 0)
    return compare_counts(baseline_counts, count_table.read()).filter(is_changed)


def export_model(spark: SparkSession, table: str, model: str) -> DataFrame:
    """Build and save a model from the latest version of a versioned count table."""
    counts = materialize(open_count_table(spark, table).read())
    return model_files.save_model(probability_table(counts), model)


def retrain_and_rescore(
    spark: SparkSession, model: str, train: Paths, test: Paths, output: str
) -> DataFrame:
    """Publish a retrained model and upsert only the predictions that changed.

    The first run initializes the ``models`` and ``predictions`` tables from the saved ``model``.
    Earlier versions of both remain readable. ``test`` is a Parquet table of lines and may have
    grown since the last run. Returns the old and new prediction for each changed record; new
    records have a null old prediction.
    """
    model_table = open_models(spark, f"{output}/models")
    prediction_table = open_prediction_table(spark, f"{output}/predictions")

    def predict(model_tag: str) -> DataFrame:
        classifier = ProductClassifier.from_probabilities(
            model_table.read(model_table.version_of(model_tag))
        )
        predictions = classifier.predict(read_numbered_records(spark, test))
        return predictions.select("line_id", "prediction")

    def diff_predictions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        existing_df = old_df.toDF("line_id", "old_prediction").withColumn(
            "known", F.lit(True)
        )
        is_changed = ~F.col("prediction").eqNullSafe(F.col("old_prediction"))
        joined_df = existing_df.join(new_df, "line_id", "right")
        return joined_df.filter(F.isnull("known") | is_changed).drop("known")

    if prediction_table.version_of(ORIGINAL) is None:
        current_model = model_files.load_plain_model(spark, model)
        model_table.replace(
            model_table.read(0).unionByName(current_model, allowMissingColumns=True),
            ORIGINAL,
        )
        prediction_table.replace(predict(ORIGINAL), ORIGINAL)
    train_fingerprint = files.fingerprint(spark, train)
    prediction_tag = files.digest(train_fingerprint, files.fingerprint(spark, test))
    if model_table.version_of(train_fingerprint) is None:
        model_table.replace(
            fit_probabilities(read_records(spark, train)), train_fingerprint
        )
    if prediction_table.version_of(prediction_tag) is None:
        prediction_table.upsert(
            diff_predictions(prediction_table.read(), predict(train_fingerprint)),
            prediction_tag,
        )
    version = prediction_table.version_of(prediction_tag)
    changes = diff_predictions(
        prediction_table.read(version - 1), prediction_table.read(version)
    )
    return changes.withColumnRenamed("prediction", "new_prediction")


def _ingest_new_files(
    count_table: VersionedTable,
    source: Paths,
    count_fn: Callable[[DataFrame], DataFrame],
) -> int | None:
    """Add counts from files not yet ingested, and record those files in the same commit.

    Returns the latest version that ingested any of the source files, or None if they are all empty.
    """
    lines = read_lines_by_file(count_table.spark, source)
    source_id = F.concat_ws(" ", "file", content_digest("line")).alias("source")
    source_files = lines.groupBy("file").agg(source_id, F.count("*").alias("n"))
    source_files = materialize(
        source_files.join(count_table.sources(), "source", "left")
    )
    n_new_files, latest_version = source_files.agg(
        F.count_if(F.isnull("version")), F.max("version")
    ).first()
    if not n_new_files:
        return latest_version
    new_files = source_files.filter(F.isnull("version"))
    lines = repartition_small_input(lines)
    if latest_version is not None:
        new_file_lookup = LookupTable.measure(
            new_files, ["file"], F.lit(True), F.col("n")
        )
        lines = new_file_lookup.attach(lines, "is_new").filter("is_new")
    count_table.add(count_fn(lines), f"files {count_table.version + 1}", new_files)
    return count_table.version
