"""Streaming jobs that train incrementally on incoming records."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.operators.counting import build_count_table
from countwise.operators.probabilities import probability_table
from countwise.operators.records import parse_records
from countwise.operators.scoped_rule import ScopedClassifier, earlier_scopes
from countwise.operators.validation import evaluate_scopes
from countwise.plans.maintenance import open_count_table
from countwise.sources.scratch import materialize
from countwise.sources.tables import repartition_small_input
from countwise.sources.versioned_table import VersionedTable
from countwise.streaming.arrivals import LineStreamSource, start

DAILY_RESULT_SCHEMA = "arrived_on date, n_train bigint, n_test bigint, n_right bigint"
DATED_RECORD_SCHEMA = "scope int, features array<string>, label string"


@dataclass(frozen=True)
class PublishedModels:
    """Versioned models, with one probability table per version of a count table.

    A micro-batch changes every probability but only a few counts, so only the counts are stored.
    Probabilities are computed when a model is loaded.
    """

    counts: VersionedTable

    @property
    def version(self) -> int:
        """The latest model version, or 0 if no model has been published."""
        return self.counts.version

    def read(self, version: int | None = None) -> DataFrame:
        """Return the probability table for ``version``, defaulting to the latest."""
        return probability_table(materialize(self.counts.read(version)))


def open_published_models(spark: SparkSession, output: str) -> PublishedModels:
    """Open the models published by :func:`start_training`, one version per micro-batch."""
    return PublishedModels(open_count_table(spark, f"{output}/counts"))


def start_training(
    spark: SparkSession,
    source: LineStreamSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the ``counts`` table from incoming records, publishing a model per micro-batch.

    The latest model is always equivalent to one batch-trained on all records received so far.
    """
    count_table = open_count_table(spark, f"{output}/counts")

    def update_counts(batch_df: DataFrame, tag: str) -> None:
        count_table.add(build_count_table(parse_records(batch_df)), tag)

    return start(source.stream(spark).select("line"), update_counts, output, interval)


def open_daily_results(spark: SparkSession, output: str) -> VersionedTable:
    """Open the output table of :func:`start_test_then_train`, with one row per arrival date."""
    return VersionedTable(
        spark, f"{output}/results", DAILY_RESULT_SCHEMA, ["arrived_on"]
    )


def start_test_then_train(
    spark: SparkSession,
    source: LineStreamSource,
    output: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Score each day's records with a model trained on all earlier days, then train on them.

    A micro-batch may cover several days or part of one, in any order. A late record changes the
    model for every later day, so records are retained and each micro-batch rescores from its
    earliest day onward. Counts before that day are the stored totals minus the rescored days.
    """
    count_table = open_count_table(spark, f"{output}/counts")
    results_table = open_daily_results(spark, output)
    history_table = VersionedTable(spark, f"{output}/records", DATED_RECORD_SCHEMA)

    def test_then_train(batch_df: DataFrame, tag: str) -> None:
        (first_day,) = parse_records(batch_df).agg(F.min("scope")).first()
        if first_day is None or results_table.version_of(tag) is not None:
            return
        records_df = parse_records(repartition_small_input(batch_df))
        history_table.append(records_df, tag)
        count_table.add(build_count_table(records_df), tag)
        affected_df = history_table.read().filter(F.col("scope") >= first_day)
        daily_counts_df = materialize(build_count_table(affected_df, by=["scope"]))
        base_counts_df = count_table.read().unionByName(
            daily_counts_df.drop("scope").withColumn("n", -F.col("n"))
        )
        all_counts_df = daily_counts_df.unionByName(
            base_counts_df.withColumn("scope", F.lit(first_day - 1))
        )
        metrics_df = evaluate_scopes(
            ScopedClassifier.from_counts(all_counts_df, earlier_scopes()), affected_df
        )
        results_table.upsert(
            metrics_df.withColumn("arrived_on", F.date_from_unix_date("scope")), tag
        )

    arrival_day = F.unix_date(F.to_date("arrived_at")).alias("scope")
    return start(
        source.stream(spark).select(arrival_day, "line"),
        test_then_train,
        output,
        interval,
    )
