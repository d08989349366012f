"""Jobs that fit and save model variants other than the plain and smoothed models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from countwise.layout import COUNT_SCHEMA
from countwise.operators import attribute_weights, hidden_labels, numeric
from countwise.operators.count_model import CountModel
from countwise.operators.counting import build_word_count_table
from countwise.operators.dependence_models import TreeClassifier
from countwise.operators.logistic import LogisticClassifier
from countwise.operators.sketches import CountSketch
from countwise.operators.smoothed_rule import SmoothedClassifier
from countwise.operators.word_models import WordClassifier, hash_words
from countwise.plans.classification import load_counts
from countwise.plans.training import save_smoothed
from countwise.sources import files
from countwise.sources.scratch import materialize
from countwise.sources.tables import collect_bounded, create_literal_df, write_table
from countwise.sources.versioned_table import COMMIT_MARKER

TREE_SCHEMA = "pos int, parent int, weight double"
WEIGHT_SCHEMA = "pos int, weight double"
HASHING_SCHEMA = "n_buckets int, alpha double"
SKETCH_SHAPE_SCHEMA = "depth int, width int"
COUNTER_SCHEMA = "layer int, slot bigint, n bigint"


def train_tree(records: DataFrame, model: str) -> TreeClassifier:
    """Fit the tree-augmented model and write each position's parent and weight to ``tree``."""
    classifier = TreeClassifier.fit(records)
    write_table(
        create_literal_df(records.sparkSession, classifier.tree, TREE_SCHEMA),
        f"{model}/tree",
    )
    return classifier


def train_weighted(records: DataFrame, model: str) -> DataFrame:
    """Fit and save a smoothed model with learned attribute ``weights``, and return the weights."""
    classifier = SmoothedClassifier.fit(records)
    weights = attribute_weights.learn_weights(classifier, records)
    save_smoothed(classifier, model)
    weights_df = create_literal_df(records.sparkSession, weights.items(), WEIGHT_SCHEMA)
    return write_table(weights_df, f"{model}/weights")


def classify_weighted(records: DataFrame, model: str) -> DataFrame:
    """Classify records using the model and weights saved by :func:`train_weighted`."""
    spark = records.sparkSession
    classifier = SmoothedClassifier(load_counts(spark, model))
    weights_df = spark.read.schema(WEIGHT_SCHEMA).parquet(f"{model}/weights")
    weights = dict(collect_bounded(weights_df, classifier.model.width, "weights"))
    return attribute_weights.predict_weighted(classifier, weights, records)


def find_clusters(records: DataFrame, model: str, n_clusters: int) -> DataFrame:
    """Fit latent classes, save their priors and likelihoods, and assign each record a cluster."""
    cluster_model = hidden_labels.fit_latent_classes(records, n_clusters)
    save_smoothed(cluster_model, model)
    return hidden_labels.assign_clusters(cluster_model, records)


def save_bin_boundaries(counts: DataFrame, model: str, n_bins: int) -> DataFrame:
    """Compute equal-frequency bin boundaries from measurement counts and write them to ``cuts``."""
    return write_table(numeric.compute_quantile_cuts(counts, n_bins), f"{model}/cuts")


def bin_measurements(
    df: DataFrame, measurement_cols: Sequence[str], model: str, n_bins: int
) -> DataFrame:
    """Write the equal-frequency bin boundaries (``cuts``) and the ``counts`` per bin and label."""
    counts = materialize(numeric.count_measurements(df, measurement_cols))
    boundaries = save_bin_boundaries(counts, model, n_bins)
    return write_table(numeric.count_by_bin(counts, boundaries), f"{model}/counts")


def train_logistic(records: DataFrame, model: str) -> LogisticClassifier:
    """Fit logistic regression and save it in MLlib format as a new version under ``model``."""
    spark = records.sparkSession
    classifier = LogisticClassifier.fit(records)
    version = max(map(int, files.names(spark, f"{model}/{'[0-9]' * 8}")), default=0) + 1
    classifier.stages.save(f"{model}/{version:08d}")
    files.touch(spark, f"{model}/{version:08d}/{COMMIT_MARKER}")
    return classifier


def load_logistic(spark: SparkSession, model: str) -> LogisticClassifier:
    """Load the latest classifier version committed by :func:`train_logistic`."""
    if not (versions := files.folders_with(spark, model, COMMIT_MARKER)):
        raise FileNotFoundError(f"no model has been saved in {model}")
    return LogisticClassifier(PipelineModel.load(f"{model}/{max(versions)}"))


def train_hashed(records: DataFrame, model: str, n_buckets: int, alpha: float) -> None:
    """Train and save a feature-hashed bag-of-words model with ``n_buckets`` counts per class."""
    write_table(
        build_word_count_table(hash_words(records, n_buckets)), f"{model}/counts"
    )
    settings = create_literal_df(
        records.sparkSession, [(n_buckets, float(alpha))], HASHING_SCHEMA
    )
    write_table(settings, f"{model}/settings")


def classify_hashed(records: DataFrame, model: str) -> DataFrame:
    """Classify bag-of-words records using the model saved by :func:`train_hashed`."""
    spark = records.sparkSession
    n_buckets, alpha = (
        spark.read.schema(HASHING_SCHEMA).parquet(f"{model}/settings").first()
    )
    count_model = CountModel.from_counts(
        spark.read.schema(COUNT_SCHEMA).parquet(f"{model}/counts")
    )
    return WordClassifier.multinomial(count_model, alpha).predict(
        hash_words(records, n_buckets)
    )


def save_sketch(sketch: CountSketch, path: str) -> CountSketch:
    """Save a count sketch and return the saved copy."""
    counters = write_table(sketch.counters, f"{path}/counters")
    shape = [(sketch.depth, sketch.width)]
    write_table(
        create_literal_df(counters.sparkSession, shape, SKETCH_SHAPE_SCHEMA),
        f"{path}/shape",
    )
    return CountSketch(counters, sketch.depth, sketch.width)


def load_sketch(spark: SparkSession, path: str) -> CountSketch:
    """Load a sketch saved by :func:`save_sketch`."""
    depth, width = (
        spark.read.schema(SKETCH_SHAPE_SCHEMA).parquet(f"{path}/shape").first()
    )
    return CountSketch(
        spark.read.schema(COUNTER_SCHEMA).parquet(f"{path}/counters"), depth, width
    )
