"""Semi-supervised learning and clustering by expectation maximization (EM).

Records are first deduplicated into weighted rows. Each iteration scores and recounts them in one
stage and materializes only the new counts, so neither its cost nor the lineage grows.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions.classes import ClassLabels
from countwise.operators.count_model import CountModel, find_classes
from countwise.operators.counting import deduplicate_with_weights
from countwise.operators.smoothed_rule import SmoothedClassifier, with_posteriors
from countwise.sources.scratch import ScratchTables, materialize


def fit_semi_supervised(records: DataFrame, iterations: int) -> SmoothedClassifier:
    """Train on labeled and unlabeled records together (Nigam et al., 2000).

    The initial fit uses only labeled records. Each iteration also counts every unlabeled record in
    every class, weighted by its posterior under the previous fit.
    """
    deduped = materialize(deduplicate_with_weights(records, "features", "label"))
    classes = find_classes(deduped)
    scratch = ScratchTables()
    observed = classes.with_counts(deduped, "weight")
    expected_counts = classes.each(
        "if(label IS NULL, posteriors[k] * weight, counts[k])"
    )
    classifier = SmoothedClassifier(CountModel.fit_weighted(observed, classes, scratch))
    for _ in range(iterations):
        scored = with_posteriors(classifier.log_scores(observed), classes)
        weighted = scored.withColumn("counts", expected_counts)
        classifier = SmoothedClassifier(
            CountModel.fit_weighted(weighted, classes, scratch)
        )
    return classifier


def fit_latent_classes(
    records: DataFrame, n_clusters: int, tolerance: float = 0.002
) -> SmoothedClassifier:
    """Cluster records with hard EM and return a classifier whose labels are the cluster IDs.

    Records are reassigned to their most likely cluster until the relative log-likelihood gain is
    within ``tolerance``. All counts remain integers, so the result is deterministic.
    """
    deduped = materialize(deduplicate_with_weights(records, "features"))
    scratch = ScratchTables()
    classes = ClassLabels(
        [str(k).zfill(len(str(n_clusters - 1))) for k in range(n_clusters)]
    )

    def refit(scored: DataFrame) -> SmoothedClassifier:
        assigned = scored.withColumn("cluster", classes.best("log_scores"))
        weighted = assigned.withColumn(
            "counts", classes.each("if(cluster = k, weight, 0D)")
        )
        return SmoothedClassifier(CountModel.fit_weighted(weighted, classes, scratch))

    classifier = refit(
        deduped.withColumn("log_scores", _seed_similarity(deduped, n_clusters))
    )
    prev_log_likelihood = -math.inf
    log_likelihood = _log_likelihood(classifier)
    while log_likelihood - prev_log_likelihood > tolerance * abs(log_likelihood):
        classifier = refit(classifier.log_scores(deduped))
        prev_log_likelihood = log_likelihood
        log_likelihood = _log_likelihood(classifier)
    return classifier


def assign_clusters(classifier: SmoothedClassifier, records: DataFrame) -> DataFrame:
    """Add each record's ``cluster_id``."""
    scored = classifier.log_scores(records)
    return scored.withColumn("cluster_id", classifier.classes.best("log_scores")).drop(
        "log_scores"
    )


def _seed_similarity(df: DataFrame, n_clusters: int) -> Column:
    """Count the attributes that a record shares with each cluster's seed.

    The seeds are the most frequent feature vectors. Random initial assignment would produce
    increasingly similar clusters as the dataset grows.
    """
    seeds = df.orderBy(F.desc("weight"), F.xxhash64("features")).take(n_clusters)

    def compute_similarity(k: int) -> Column:
        if k >= len(seeds):
            return F.lit(-1)
        seed = F.lit(seeds[k].features).cast("array<string>")
        matches = F.filter(
            F.zip_with("features", seed, lambda a, b: a == b), lambda x: x
        )
        return F.coalesce(F.array_size(matches), F.lit(0))

    return F.array(*map(compute_similarity, range(n_clusters))).cast("array<double>")


def _log_likelihood(classifier: SmoothedClassifier) -> float:
    """Compute the joint log-likelihood of records and their clusters from the counts alone."""
    model = classifier.model
    with_logs = model.values.withColumn("logs", classifier.log_factors)
    (value_term,) = with_logs.agg(
        F.sum(model.classes.total("counts[k] * logs[k]"))
    ).first()
    prior_term = sum(
        n * log_prior for n, log_prior in zip(model.records, model.log_priors) if n
    )
    return prior_term + (value_term or 0.0)
