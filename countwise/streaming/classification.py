"""Streaming jobs that classify incoming records."""

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.evaluation import mark_correct
from countwise.operators.product_rule import ProductClassifier
from countwise.operators.records import parse_records
from countwise.plans.classification import Classifier, load_classifier
from countwise.sources.tables import repartition_small_input
from countwise.sources.versioned_table import VersionedTable
from countwise.streaming.arrivals import LineStreamSource, start
from countwise.streaming.training import open_published_models

RESULT_SCHEMA = "line_id bigint, label string, prediction string, correct boolean"
DAILY_TALLY_SCHEMA = "recorded_on date, n_right bigint, n_wrong bigint"


def open_results(spark: SparkSession, output: str) -> VersionedTable:
    """Open the output table of :func:`start_classifying`, with one row per record."""
    return VersionedTable(spark, f"{output}/results", RESULT_SCHEMA)


def start_classifying(
    spark: SparkSession,
    source: LineStreamSource,
    model: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify incoming records with a saved model, appending each result exactly once."""
    classifier = load_classifier(spark, model)
    results_table = open_results(spark, output)

    def classify_batch(batch_df: DataFrame, tag: str) -> None:
        results_table.append(_classify_lines(classifier, batch_df), tag)

    return start(
        source.stream(spark).select("line_id", "line"), classify_batch, output, interval
    )


def open_daily_tally(spark: SparkSession, output: str) -> VersionedTable:
    """Open the output table of :func:`start_daily_tally`, with one row per day."""
    return VersionedTable(spark, f"{output}/tally", DAILY_TALLY_SCHEMA, ["recorded_on"])


def start_daily_tally(
    spark: SparkSession,
    source: LineStreamSource,
    model: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Count a saved model's correct and incorrect predictions by ``recorded_at`` date.

    There is no watermark: each day is a single stored row, so late records are always counted.
    """
    classifier = load_classifier(spark, model)
    tally_table = open_daily_tally(spark, output)

    def update_daily_counts(batch_df: DataFrame, tag: str) -> None:
        by_day = _classify_lines(classifier, batch_df).groupBy("recorded_on")
        n_right = F.count_if("correct")
        n_wrong = F.count_if(~F.col("correct"))
        tally_table.add(
            by_day.agg(n_right.alias("n_right"), n_wrong.alias("n_wrong")), tag
        )

    timestamped_df = source.stream(spark).filter(F.col("recorded_at").isNotNull())
    lines_df = timestamped_df.select(
        F.to_date("recorded_at").alias("recorded_on"), "line"
    )
    return start(lines_df, update_daily_counts, output, interval)


def open_live_results(spark: SparkSession, output: str) -> VersionedTable:
    """Open the output table of :func:`start_live_classifying`, which includes ``model_version``."""
    return VersionedTable(
        spark, f"{output}/results", f"{RESULT_SCHEMA}, model_version int"
    )


def start_live_classifying(
    spark: SparkSession,
    source: LineStreamSource,
    training: str,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Classify each micro-batch with the latest model in a ``training`` stream's output directory.

    Models are immutable and published atomically, so each result is reproducible from its model
    version. At least one model must be published before this stream starts.
    """
    if not open_published_models(spark, training).version:
        raise FileNotFoundError(f"no model has been published in {training} yet")
    results_table = open_live_results(spark, output)

    @lru_cache(maxsize=1)
    def get_classifier(version: int) -> Classifier:
        return ProductClassifier.from_probabilities(
            open_published_models(spark, training).read(version)
        )

    def classify_batch(batch_df: DataFrame, tag: str) -> None:
        version = open_published_models(spark, training).version
        predictions_df = _classify_lines(get_classifier(version), batch_df)
        results_table.append(
            predictions_df.withColumn("model_version", F.lit(version)), tag
        )

    return start(
        source.stream(spark).select("line_id", "line"), classify_batch, output, interval
    )


def _classify_lines(classifier: Classifier, lines_df: DataFrame) -> DataFrame:
    return mark_correct(
        classifier.predict(parse_records(repartition_small_input(lines_df)))
    )
