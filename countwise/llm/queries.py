"""Queries that run each operator on a full table, given a SparkSession and a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import (
    decontamination,
    exact_dedup,
    html_extraction,
    importance,
    mixing,
    simhash,
    suffix_dedup,
    toxicity,
    warc,
)
from countwise.llm.support.documents import sample_labelled_docs
from countwise.llm.support.skew import with_group_aggregates
from countwise.sources.scratch import new_scratch_path, materialize
from countwise.sources.tables import repartition_small_input

FOLDS = 5
MAX_TARGET_EXAMPLES = 200_000


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the benchmark items found in each document, either verbatim or paraphrased."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.col("matches.item_id").alias("item_ids"),
        F.coalesce(F.array_max("matches.overlap"), F.lit(0.0)).alias("overlap"),
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return exact_dedup.mark_exact_copies(read_table(spark, sf_dir, "documents"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate 400-byte substrings and return each document's stats and output hash."""
    cleaned = suffix_dedup.remove_duplicate_substrings(
        read_table(spark, sf_dir, "documents")
    )
    n_removed = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample and shuffle the corpus at the same expected size, upsampling small sources."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.replicate(docs, mixing.compute_sampling_rates(docs))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = repartition_small_input(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    score = fit_toxicity(spark, sf_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = html_extraction.extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip pages through a new WARC archive, resolving revisits to their response payload."""
    path = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, sf_dir, "pages"), path)
    payload = F.struct(
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
        "page_id",
    )
    is_response = F.col("record_type") == "response"
    records = warc.read_archive(spark, path).select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("response_id"),
        F.when(is_response, payload).alias("own"),
    )
    resolved = with_group_aggregates(
        materialize(records), "response_id", "page_id", full=(F.max, "own")
    )
    return resolved.select(
        "page_id",
        "full.payload_bytes",
        "full.payload_digest",
        "record_type",
        F.when(~is_response, F.col("full.page_id")).alias("refers_to"),
    )


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to high-quality examples and flag whether it is sampled.

    The sampling fraction equals the fraction of positive training labels.
    """
    docs = read_table(spark, sf_dir, "documents")
    labels = read_training_labels(spark, sf_dir, "quality")
    target = sample_labelled_docs(
        docs, labels.filter(F.col("label") == 1), MAX_TARGET_EXAMPLES
    )
    positive_rate = labels.agg(F.coalesce(F.avg("label"), F.lit(1.0))).first()[0]
    log_ratios = importance.fit_log_ratios(target, docs)
    return importance.resample(docs, log_ratios, round(positive_rate * docs.count()))


def fit_toxicity(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training labels in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    return toxicity.fit_model(docs, read_training_labels(spark, sf_dir, "toxic"))


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read ``doc_id`` and the label column ``name`` as ``label``, excluding held-out documents."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return labels.select("doc_id", F.col(name).alias("label"))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS == 0
