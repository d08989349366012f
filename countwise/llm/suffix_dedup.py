"""Remove long duplicate substrings by merging sharded Burrows-Wheeler transforms (BWTs).

The BWT of a whole corpus is too large for one task, and merging it would shuffle every byte on
every pass. The suffixes are therefore partitioned first, in a way that misses no duplicates:

1. Split texts into fragments so that identical windows fall in fragments with the same anchor. Drop
   anchors that occur once, since they cannot contain duplicates. Deduplicate and count fragments.
2. Hash-partition the fragments into small buckets by anchor, and each bucket into shards.
3. Build the BWT of each shard in one stage. In the next, merge each bucket's BWTs and derive the
   duplicate intervals from the common prefixes.

A hot anchor whose distinct fragments exceed the bucket size is split using longer anchors. The
longest anchor is the window itself, which leaves one fragment per anchor.

Texts are processed as UTF-8 bytes, with null treated as empty. Every row is a separate document
regardless of id, so identical rows count as duplicates of each other. Other columns are ignored.
Empty input produces an empty result.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm import bwt
from countwise.llm.fragments import describe_fragments
from countwise.llm.support.batches import get_bytes_and_offsets, run_start_mask
from countwise.llm.support.documents import row_key, text_bytes
from countwise.llm.support.skew import (
    salted_lookup,
    get_shuffle_partitions,
    with_group_aggregates,
)
from countwise.sources.scratch import ScratchTables, materialize_table
from countwise.sources.tables import repartition_small_input

SHARDS_PER_BUCKET = 4


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 400, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for every row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs elsewhere, in
    the same text or another. All occurrences are removed, including the first. Spans are maximal,
    sorted, half-open ``[start, stop)`` ranges and may split a multi-byte character. Merging uses
    about 100 times ``bucket_bytes`` of memory; that setting does not affect the result.
    """
    if window < 1:
        raise ValueError("the window must be at least one byte")
    texts = repartition_small_input(docs.select("doc_id", "text")).select(
        row_key().alias("key"),
        F.lit(1).cast("long").alias("copies"),
        text_bytes().alias("data"),
    )
    max_anchor_offset = 3 * window // 4
    anchor_sizes = sorted(
        {window - max_anchor_offset, window - math.isqrt(max_anchor_offset), window}
    )
    with ScratchTables() as scratch:
        window_starts = _find_repeated_windows(
            texts, window, anchor_sizes, bucket_bytes, scratch
        )
        byte_ranges = window_starts.withColumn("stop", F.col("stop") + (window - 1))
        duplicate_spans = materialize_table(_merge_spans(byte_ranges))
    spans = F.coalesce(
        "spans", F.array().cast(duplicate_spans.schema["spans"].dataType)
    )
    with_spans = texts.join(duplicate_spans, "key", "left").withColumn("spans", spans)

    kept_starts = F.array_prepend("spans.stop", F.lit(0).cast("long"))
    kept_stops = F.array_append("spans.start", F.octet_length("data").cast("long"))
    kept_parts = F.zip_with(
        kept_starts,
        kept_stops,
        lambda start, stop: F.substring("data", start + 1, stop - start).cast("string"),
    )
    n_bytes = F.octet_length("data").cast("long").alias("n_bytes")
    return with_spans.select(
        "key.doc_id",
        n_bytes,
        "spans",
        F.array_join(kept_parts, "").cast("binary").alias("kept"),
    )


def _find_repeated_windows(
    texts: DataFrame,
    window: int,
    anchor_sizes: Sequence[int],
    bucket_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return ``key``, ``start`` and ``stop`` for each run of duplicate-window start offsets."""
    anchor_bytes, *longer_anchors = anchor_sizes
    fragment_metadata = scratch.write(describe_fragments(texts, window, anchor_bytes))
    n_occurrences = F.greatest("copies", "runs")
    with_counts = with_group_aggregates(
        fragment_metadata, "anchor", "key", uses=(F.sum, n_occurrences)
    )
    occurrences = scratch.write(
        with_counts.filter(F.col("uses") > 1).drop("uses", "runs")
    )
    scratch.release(fragment_metadata)
    fragments = scratch.write(_deduplicate_fragments(texts, occurrences))

    is_hot_anchor = F.lit(bool(longer_anchors)) & (F.col("anchor_load") > bucket_bytes)
    bytes_by_hot_flag = dict(
        fragments.groupBy(is_hot_anchor).agg(F.sum("size")).collect()
    )
    n_buckets = bytes_by_hot_flag.get(False, 0) // bucket_bytes + 1
    duplicate_runs = _merge_buckets(fragments.filter(~is_hot_anchor), window, n_buckets)
    if True in bytes_by_hot_flag:
        hot_fragments = fragments.filter(is_hot_anchor).select(
            F.col("fragment").alias("key"), "copies", "data"
        )
        hot_runs = _find_repeated_windows(
            hot_fragments, window, longer_anchors, bucket_bytes, scratch
        )
        duplicate_runs = duplicate_runs.union(hot_runs)
    duplicate_runs = scratch.write(
        duplicate_runs.toDF("fragment", "run_start", "run_stop")
    )
    scratch.release(fragments)
    joined = salted_lookup(
        occurrences, duplicate_runs, "fragment", spread_by="key", how="inner"
    )
    return joined.selectExpr(
        "key", "start + run_start AS start", "start + run_stop + overhang AS stop"
    )


def _deduplicate_fragments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each distinct fragment with its ``data``, ``copies`` and its anchor's total bytes."""
    distinct = occurrences.groupBy("anchor", "fragment", "size").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("key", "start")).alias("source")
    )
    with_anchor_load = with_group_aggregates(
        distinct, "anchor", "fragment", anchor_load=(F.sum, "size")
    )
    columns = ["anchor", "fragment", "size", "copies", "anchor_load"]
    slices_by_text = with_anchor_load.groupBy("source.key").agg(
        F.collect_list(F.struct("source.start", *columns)).alias("cuts")
    )
    data = F.substring("data", F.col("start") + 1, F.col("size"))
    exploded = texts.join(slices_by_text, "key").select("data", F.inline("cuts"))
    return exploded.select(*columns, data.alias("data"))


def _merge_buckets(fragments: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Build and merge each bucket's BWTs to find the runs of duplicate windows per fragment."""

    def build_shard_bwt(shard: pa.Table) -> pa.Table:
        transform = bwt.build_transform(
            *get_bytes_and_offsets(shard["data"].combine_chunks())
        )
        return pa.table(
            {
                "bucket": shard["bucket"][:1],
                "preceding": [transform.preceding.tobytes()],
                "text_rows": [transform.text_rows],
                "fragments": [shard["fragment"].to_pylist()],
                "copies": [shard["copies"].to_numpy()],
            }
        )

    def find_duplicate_runs(bucket: pa.Table) -> pa.Table:
        shards = [
            bwt.BwtShard(
                np.frombuffer(preceding.as_buffer(), np.uint8), rows.values.to_numpy()
            )
            for preceding, rows in zip(
                bucket["preceding"], bucket["text_rows"], strict=True
            )
        ]
        fragment_ids, copies = (
            bucket[c].combine_chunks().flatten() for c in ("fragments", "copies")
        )
        merged = bwt.merge_transforms(shards, window)
        repeated = bwt.find_repeated_rows(merged, window, copies.to_numpy())
        text_ids, starts, stops = _find_consecutive_runs(
            merged.text[repeated], merged.offset[repeated]
        )
        return pa.table(
            {"fragment": fragment_ids.take(text_ids), "start": starts, "stop": stops}
        )

    bucketed = fragments.select(
        F.pmod("anchor", F.lit(n_buckets)).alias("bucket"),
        F.pmod(F.xxhash64("fragment"), F.lit(SHARDS_PER_BUCKET)).alias("shard"),
        *("fragment", "copies", "data"),
    )
    # Both stages are CPU-heavy for their input size, so pin the partition count to stop coalescing.
    n_partitions = get_shuffle_partitions(fragments.sparkSession)
    shards = bucketed.repartition(n_partitions, "bucket", "shard").groupBy(
        "bucket", "shard"
    )
    transforms = shards.applyInArrow(
        build_shard_bwt,
        "bucket long, preceding binary, text_rows array<long>, "
        "fragments array<binary>, copies array<long>",
    )
    buckets = transforms.repartition(n_partitions, "bucket").groupBy("bucket")
    return buckets.applyInArrow(
        find_duplicate_runs, "fragment binary, start long, stop long"
    )


def _find_consecutive_runs(
    text_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text id, start and stop of each run of consecutive offsets."""
    positions = np.sort(text_ids.astype(np.int64) << 32 | offsets)
    run_indices = np.flatnonzero(run_start_mask(positions - np.arange(len(positions))))
    run_text_ids, starts = np.divmod(positions[run_indices], 2**32)
    return run_text_ids, starts, starts + np.diff(run_indices, append=len(positions))


def _merge_spans(byte_ranges: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into ``spans`` for each ``key``.

    Assumes that sorting the ranges by start also sorts them by stop.
    """
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "stop")))
    ranges = F.col("ranges")
    last_index = F.size("ranges") - 1
    span_starts = F.filter(
        ranges, lambda r, i: (i == 0) | (r.start > F.get(ranges, i - 1).stop)
    )
    span_stops = F.filter(
        ranges, lambda r, i: (i == last_index) | (r.stop < F.get(ranges, i + 1).start)
    )
    spans = F.zip_with(
        span_starts,
        span_stops,
        lambda a, b: F.struct(a.start.alias("start"), b.stop.alias("stop")),
    )
    return (
        byte_ranges.groupBy("key")
        .agg(sorted_ranges.alias("ranges"))
        .select("key", spans.alias("spans"))
    )
