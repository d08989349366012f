"""Toxicity scores from a sparse logistic regression over hashed word n-grams and skip-grams.

Features are selected and scaled by their counts over all labelled examples. The examples are then
hash-partitioned into shards, a model is fitted to each shard with FTRL-proximal, and Spark averages
each weight over the shards that contain its feature. L1 regularization keeps the model small enough
to ship to every task, so scoring needs no shuffle. A score depends only on the text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.llm.ftrl import SparseExamples, FtrlLearner, sigmoid
from countwise.llm.support.batches import (
    Batches,
    iter_chunks,
    run_start_mask,
    sum_over_texts,
)
from countwise.llm.support.documents import sample_labelled_docs, valid_text
from countwise.llm.support.words import tokenize_lowercase, hash_slots
from countwise.sources.scratch import ScratchTables
from countwise.sources.tables import repartition_small_input

# Word pair distances: 1 for bigrams, 2 for skip-grams that skip one word.
SKIP_GRAM_DISTANCES = (1, 2)
STEM_BYTES = (4, 6)
FILTER_BITS = 20
# Feature hash reserved for the intercept.
BIAS_FEATURE = np.uint64(0)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model stored as sorted feature hashes and their weights."""

    features: np.ndarray
    weights: np.ndarray

    def score(self, text_col: str = "text") -> Column:
        """Return the probability that a whole text is toxic (intercept only if null or empty)."""

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return toxicity(valid_text(text_col))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep rows that score below ``threshold``, preserving duplicates and all columns."""
        return docs.filter(self.score() < threshold)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the toxicity probability of each text in a batch."""
        text_indices, feature_indices, values = _vectorize(self.features, texts)
        weighted_sums = np.bincount(
            text_indices, self.weights[feature_indices] * values, len(texts)
        )
        return sigmoid(
            self.weights[self.features == BIAS_FEATURE].sum() + weighted_sums
        )


def fit_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    max_weights: int = 1 << 20,
    shard_bytes: int = 12 << 20,
    learner: FtrlLearner = FtrlLearner(),
) -> ToxicityModel:
    """Fit a model on the full texts of at most ``max_examples`` ids with a ``label`` of 0 or 1.

    Rows with a null id or label are ignored, and examples are deduplicated. With no examples,
    every score is just under 0.5, so nothing is rejected. If L1 leaves more than ``max_weights``
    weights (16 bytes each), those with the smallest magnitude are pruned.
    """
    with ScratchTables() as scratch:
        labelled_docs = sample_labelled_docs(docs, labels, max_examples)
        sample = scratch.write(
            labelled_docs.select("text", (F.col("label") > 0).alias("toxic")).distinct()
        )
        size_aggs = F.count("*"), F.count_if("toxic"), F.sum(F.octet_length("text"))
        n_rows, n_toxic, n_bytes = sample.agg(*size_aggs).first()
        if not n_rows:
            return ToxicityModel(np.array([BIAS_FEATURE]), np.array([-1e-6]))
        candidates, scales = _compute_feature_scales(
            sample, (n_toxic + 0.5) / (n_rows + 1), learner
        )

        def train_shard(shard: pa.Table) -> pa.Table:
            sorted_shard = shard.sort_by(
                [("text", "ascending"), ("toxic", "ascending")]
            )
            texts = sorted_shard["text"].combine_chunks()
            is_toxic = sorted_shard["toxic"].to_numpy()
            features, weights = _fit_shard(texts, is_toxic, candidates, scales, learner)
            return pa.table(
                {"feature": features.view(np.int64), "weight": weights * len(shard)}
            )

        n_shards = n_bytes // shard_bytes + 1
        shard_id = F.pmod(F.xxhash64("text"), F.lit(n_shards)).cast("int")
        shards = sample.withColumn("shard", shard_id).repartitionById(n_shards, "shard")
        shard_weights = shards.groupBy("shard").applyInArrow(
            train_shard, "feature long, weight double"
        )
        sums = scratch.write(
            shard_weights.groupBy("feature").agg(F.sum("weight").alias("weight"))
        )
        sums_with_counts = sums.join(
            _count_shard_rows_by_feature(shards, _collect_features(sums)), "feature"
        )
        averaged = sums_with_counts.select(
            "feature", (F.col("weight") / F.col("n")).alias("weight")
        )
        rows = (
            averaged.orderBy(F.abs("weight").desc(), "feature")
            .limit(max_weights)
            .collect()
        )
    features = np.array([row.feature for row in rows], np.int64).view(np.uint64)
    order = np.argsort(features)
    return ToxicityModel(features[order], np.array([row.weight for row in rows])[order])


def _compute_feature_scales(
    sample: DataFrame, toxic_rate: float, learner: FtrlLearner
) -> tuple[np.ndarray, ...]:
    """Return the sorted candidate features and their scales, given the base ``toxic_rate``.

    A long text has thousands of neutral features, which would outweigh its few informative ones.
    Each feature is therefore scaled by its log lift, and shrunk further if that lift could arise by
    chance among so many features. Each text contributes its log term frequency to these statistics,
    so a word repeated in a few toxic texts is learned early. Features associated with non-toxic
    texts get no weight, so padding a text with harmless words cannot lower its score.
    """
    toxic_texts = repartition_small_input(sample.filter("toxic").select("text"))
    candidates, n_distinct = _find_recurring_features(toxic_texts)
    toxic_totals = _sum_feature_values(candidates, toxic_texts)
    totals = toxic_totals + _sum_feature_values(
        candidates, repartition_small_input(sample.filter("NOT toxic").select("text"))
    )
    outcomes = (toxic_totals, toxic_rate), (totals - toxic_totals, 1 - toxic_rate)
    log_likelihood_ratio = sum(
        n * np.log(np.maximum(n, 1) / (totals * rate)) for n, rate in outcomes
    )
    shrinkage_factor = np.clip(log_likelihood_ratio / np.log(n_distinct + 2), 0, 1) ** 3
    scales = np.log((toxic_totals + 1) / (totals * toxic_rate + 1)) * shrinkage_factor
    # A feature whose summed gradients cannot exceed the L1 penalty stays at zero in every shard.
    is_selected = scales * totals * learner.epochs > learner.l1
    return candidates[is_selected], scales[is_selected]


def _fit_shard(
    texts: pa.Array,
    is_toxic: np.ndarray,
    candidates: np.ndarray,
    scales: np.ndarray,
    learner: FtrlLearner,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one shard and return its features and their weights, omitting zero weights."""
    text_indices, feature_indices, values = _vectorize(candidates, texts)
    examples = SparseExamples(
        text_indices, feature_indices, values * scales[feature_indices]
    )
    weights = learner.fit(examples, is_toxic, len(candidates)) * np.append(scales, 1)
    return np.append(candidates, BIAS_FEATURE)[weights != 0], weights[weights != 0]


def _count_shard_rows_by_feature(shards: DataFrame, features: np.ndarray) -> DataFrame:
    """Return the total row count ``n`` of the shards that contain each ``feature``.

    The intercept counts as present in every shard.
    """

    def count_rows(shard: pa.Table) -> pa.Table:
        is_present = features == BIAS_FEATURE
        is_present[_vectorize(features, shard["text"].combine_chunks()).feature] = True
        n_rows = np.full(is_present.sum(), len(shard))
        return pa.table({"feature": features[is_present].view(np.int64), "n": n_rows})

    shard_counts = shards.groupBy("shard").applyInArrow(
        count_rows, "feature long, n long"
    )
    return shard_counts.groupBy("feature").agg(F.sum("n").alias("n"))


def _collect_features(df: DataFrame) -> np.ndarray:
    """Collect the ``feature`` column to the driver as sorted hashes."""
    return np.sort(df.select("feature").toArrow()["feature"].to_numpy().view(np.uint64))


def _find_recurring_features(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the sorted features found in at least two texts, and the count of all distinct ones."""

    def count_doc_frequencies(batches: Batches) -> Batches:
        for batch in batches:
            for text_indices, hashes in map(
                _extract_features, iter_chunks(batch.column(0))
            ):
                order = np.lexsort((text_indices, hashes))
                deduped = hashes[order][
                    run_start_mask(hashes[order]) | run_start_mask(text_indices[order])
                ]
                features, n_texts = np.unique(deduped, return_counts=True)
                yield pa.record_batch(
                    {"feature": features.view(np.int64), "n": n_texts}
                )

    partial_counts = texts.mapInArrow(count_doc_frequencies, "feature long, n long")
    with ScratchTables() as scratch:
        counts = scratch.write(
            partial_counts.groupBy("feature").agg(F.sum("n").alias("n"))
        )
        return _collect_features(counts.filter(F.col("n") > 1)), counts.count()


def _sum_feature_values(features: np.ndarray, texts: DataFrame) -> np.ndarray:
    """Sum the values of each of the sorted ``features`` over all texts."""

    def accumulate(total: np.ndarray, chunk: pa.Array) -> None:
        _, feature_indices, values = _vectorize(features, chunk)
        total += np.bincount(feature_indices, values, len(features))

    return sum_over_texts(texts, accumulate, features.shape, np.float64)


def _vectorize(features: np.ndarray, texts: pa.Array) -> SparseExamples:
    """Encode texts as sparse vectors of log-scaled counts over the sorted ``features``."""
    prefilter = np.zeros(2**FILTER_BITS, bool)
    prefilter[hash_slots(features, FILTER_BITS)] = True
    parts = [np.empty((3, 0), np.int32)]
    text_offset = 0
    for chunk in iter_chunks(texts):
        local_indices, hashes = _extract_features(chunk)
        candidates = np.flatnonzero(prefilter[hash_slots(hashes, FILTER_BITS)])
        positions = np.minimum(
            features.searchsorted(hashes[candidates]), len(features) - 1
        )
        packed_pairs = (
            local_indices[candidates].astype(np.int64) + text_offset
        ) << 32 | positions
        pairs, counts = np.unique(
            packed_pairs[features[positions] == hashes[candidates]], return_counts=True
        )
        parts.append(np.array([*np.divmod(pairs, 2**32), counts], np.int32))
        text_offset += len(chunk)
    text_indices, feature_indices, term_counts = np.concatenate(parts, axis=1)
    return SparseExamples(
        text_indices, feature_indices, np.log2(1 + term_counts, dtype=np.float32)
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return text indices and hashes for all words, stems, bigrams and skip-grams."""
    tokens = tokenize_lowercase(texts)
    text_indices, hashes = tokens.grams(SKIP_GRAM_DISTANCES)
    return (
        np.concatenate([text_indices, np.tile(tokens.owners(), len(STEM_BYTES))]),
        np.concatenate([hashes, *map(tokens.stems, STEM_BYTES)]),
    )
