"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

A generative bag-of-n-grams model is fitted to each of the target and raw corpora, using hashed
words, punctuation and their bigrams. A document's importance weight is its likelihood ratio under
the two models. Adding Gumbel noise to the log weights and taking the top k samples k documents
without replacement in proportion to their weights.
"""

from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.support.batches import iter_chunks, sum_over_texts
from countwise.llm.support.documents import (
    doc_id,
    text_bytes,
    hash_to_uniform,
    valid_text,
)
from countwise.llm.support.ranges import constant_array, range_index, sample_splitters
from countwise.llm.support.skew import get_shuffle_partitions
from countwise.llm.support.words import hash_slots, tokenize_with_punctuation
from countwise.sources.scratch import materialize
from countwise.sources.tables import repartition_small_input


def fit_log_ratios(
    target_df: DataFrame,
    raw_df: DataFrame,
    bucket_bits: int = 16,
    prior_count: float = 20.0,
) -> np.ndarray:
    """Return the target-to-raw log probability ratio for each hash bucket.

    Counts cover the full ``text`` of every row in both tables. Both models are smoothed with the
    same prior of ``prior_count`` n-grams per target bucket, so n-grams unseen in a small target
    do not get zero probability. If either table has no text, all ratios are 1 (log ratio 0).
    """

    def accumulate_counts(total: np.ndarray, texts: pa.Array) -> None:
        total += np.bincount(
            _hash_to_buckets(texts, bucket_bits)[1], minlength=len(total)
        )

    target_counts, raw_counts = (
        sum_over_texts(
            df.select(valid_text()), accumulate_counts, (2**bucket_bits,), np.int64
        )
        for df in (target_df, repartition_small_input(raw_df))
    )
    if not raw_counts.any():
        return np.zeros(len(raw_counts))
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log(target_counts + prior_count) - np.log(expected_counts + prior_count)


def resample(
    docs: DataFrame, log_ratios: np.ndarray, k: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, noisy ``score``, ``rank`` and ``selected`` for each row.

    Ranks start at 1 in descending score order, and exactly the top ``k`` rows are selected. Noise
    is derived from a hash of the seed, ID and text, so results are deterministic across retries
    and partitionings. Empty or null text has weight 1. Duplicate rows, including those with null
    IDs, tie on score and receive consecutive ranks. Other columns are ignored, and empty input
    produces an empty result.
    """
    bucket_bits = len(log_ratios).bit_length() - 1

    @F.arrow_udf("double")
    def compute_log_weights(texts: pa.Array) -> pa.Array:
        sums = [np.empty(0)]
        for chunk in iter_chunks(texts):
            text_indices, buckets = _hash_to_buckets(chunk, bucket_bits)
            sums.append(np.bincount(text_indices, log_ratios[buckets], len(chunk)))
        return pa.array(np.concatenate(sums))

    gumbel = -F.log(
        -F.log(hash_to_uniform(F.xxhash64(F.lit(seed), doc_id(), text_bytes())))
    )
    texts_df = repartition_small_input(docs.select("doc_id", "text"))
    weighted_df = texts_df.withColumn("log_weight", compute_log_weights(valid_text()))
    scored_df = weighted_df.select(
        doc_id(), "log_weight", (F.col("log_weight") + gumbel).alias("score")
    )
    return _with_global_rank(materialize(scored_df)).withColumn(
        "selected", F.col("rank") <= k
    )


def _with_global_rank(scored_df: DataFrame) -> DataFrame:
    """Add an exact ``rank``: the row number in a score range plus the size of preceding ranges."""
    score = F.col("score")
    splitters = sample_splitters(
        scored_df, -score, get_shuffle_partitions(scored_df.sparkSession)
    )
    ranged_df = scored_df.withColumn("range", range_index(-score, splitters, "double"))
    range_sizes = dict(ranged_df.groupBy("range").count().collect())
    offsets = [0, *accumulate(range_sizes.get(i, 0) for i in range(len(splitters)))]
    range_window = Window.partitionBy("range").orderBy(
        score.desc(), F.asc_nulls_last("doc_id")
    )
    rank = F.get(constant_array(offsets, "long"), F.col("range")) + F.row_number().over(
        range_window
    )
    return (
        ranged_df.repartitionById(len(offsets), "range")
        .withColumn("rank", rank)
        .drop("range")
    )


def _hash_to_buckets(
    texts: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    text_indices, hashes = tokenize_with_punctuation(texts).grams((1,))
    return text_indices, hash_slots(hashes, bucket_bits)
