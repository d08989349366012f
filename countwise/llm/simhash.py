"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. Each segment is indexed once per bit, with that bit as a
wildcard, so the two fingerprints share a signature. A self-join on signature produces candidate
pairs, which are verified against the full Hamming distance.

Fingerprints are deduplicated before the search. Hot signatures are split recursively by applying
the same scheme to the remaining bits, with no loss of recall. Tasks emit a spanning forest of their
verified matches rather than all pairs.

Null texts and texts with no words get fingerprint 0 and are matched normally. Null ids sort last.
Other columns are ignored. Empty input produces an empty result.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm.support.batches import Batches
from countwise.llm.support.components import connected_components
from countwise.llm.support.documents import row_key, text_bytes
from countwise.llm.support.skew import salted_lookup, with_group_aggregates
from countwise.operators.lookup import LookupTable
from countwise.sources.scratch import ScratchTables, materialize
from countwise.sources.tables import repartition_small_input

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_CHUNK = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    skew_threshold: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row, including duplicates.

    ``component_id`` is the smallest id in the row's connected component. Segment values shared by
    more than ``skew_threshold`` distinct fingerprints are split further; this does not affect the
    result.
    """
    with ScratchTables() as scratch:
        fingerprints = scratch.write(_compute_fingerprints(docs, shingle_words))
        components = _find_component_roots(
            fingerprints, max_distance, skew_threshold, scratch
        )
        with_canonical_keys = with_group_aggregates(
            components, "root", "fingerprint", leader=(F.min, "key")
        )
        component_ids = with_canonical_keys.select(
            "fingerprint", F.col("leader.doc_id").alias("component_id")
        )
        grouped = salted_lookup(
            fingerprints, component_ids, "fingerprint", spread_by="key"
        )
        return materialize(grouped.select("key.doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    skew_threshold: int = 1024,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns."""
    with ScratchTables() as scratch:
        fingerprints = scratch.write(_compute_fingerprints(docs, shingle_words))
        groups = _find_component_roots(
            fingerprints, max_distance, skew_threshold, scratch
        ).groupBy("root")
        canonical_keys = materialize(
            groups.agg(F.min("key").alias("key")).select("key")
        )
    # Use the stored key's exact type and an inner join so the window and the join share a shuffle.
    key = row_key().cast(canonical_keys.schema["key"].dataType)
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated = keyed.withColumn("repeat", row_number).filter(F.col("repeat") == 1)
    return deduplicated.join(canonical_keys.hint("merge"), "key").select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Whitespace splitting
    and lowercasing are ASCII-only. A text shorter than ``shingle_words`` forms a single shingle.
    """
    words = text.lower().split()
    shifted = (islice(words, i, None) for i in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Build a sparse similarity graph over distinct fingerprints.

    It has the same connected components as the graph of all pairs within ``max_distance``.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS - 1}")
    n_segments = max(2, max_distance // 2 + 1)
    pending = fingerprints.select("fingerprint", F.lit(0), "fingerprint")
    remaining_bits, levels = FINGERPRINT_BITS, []
    while True:
        segment_width = -(-remaining_bits // n_segments)
        remaining_bits = segment_width * (n_segments - 1)
        segments = _explode_segments(
            pending.toDF("fingerprint", "scope", "bits"), n_segments, segment_width
        )
        hot_signatures = (
            _find_hot_signatures(segments, segment_width, skew_threshold)
            if segment_width >= n_segments
            else None
        )
        if hot_signatures is None:
            levels.append(
                _explode_wildcard_signatures(segments, segment_width).select(
                    "signature", "fingerprint"
                )
            )
            break
        variants = hot_signatures.attach(
            _explode_wildcard_signatures(segments, segment_width), "crowded"
        )
        levels.append(
            variants.filter(F.isnull("crowded")).select("signature", "fingerprint")
        )
        hot_variants = variants.filter("crowded").select(
            "fingerprint", "signature", "rest"
        )
        pending = scratch.write(hot_variants)

    index = reduce(DataFrame.union, levels)
    buckets = index.repartition("signature").sortWithinPartitions("signature")
    return buckets.mapInArrow(partial(_join_and_verify, max_distance), "a long, b long")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    texts = repartition_small_input(docs.select("doc_id", "text"))
    return texts.select(
        row_key().alias("key"), simhash(text_bytes()).alias("fingerprint")
    )


def _find_component_roots(
    fingerprints: DataFrame,
    max_distance: int,
    skew_threshold: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``key`` and its component ``root``."""
    distinct = scratch.write(
        fingerprints.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    edges = build_similarity_edges(
        repartition_small_input(distinct), max_distance, skew_threshold, scratch
    )
    roots = connected_components(edges, scratch).toDF("fingerprint", "root")
    with_roots = distinct.join(roots, "fingerprint", "left")
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _explode_segments(
    fingerprints: DataFrame, n_segments: int, width: int
) -> DataFrame:
    """Explode ``bits`` into one row per segment, with ``scope``, ``value`` and ``rest``.

    ``rest`` is the concatenation of the bits outside the segment.
    """

    def get_low_bits(value: Column, n: int) -> Column:
        return value if n >= FINGERPRINT_BITS else value.bitwiseAND(2**n - 1)

    def get_bits_from(offset: int) -> Column:
        return (
            F.lit(0).cast("long")
            if offset >= FINGERPRINT_BITS
            else F.shiftrightunsigned("bits", offset)
        )

    def build_segment(offset: int) -> Column:
        high_bits = F.shiftleft(get_bits_from(offset + width), offset)
        return F.struct(
            F.xxhash64("scope", F.lit(offset)).alias("scope"),
            get_low_bits(get_bits_from(offset), width).alias("value"),
            high_bits.bitwiseOR(get_low_bits(F.col("bits"), offset)).alias("rest"),
        )

    segments = F.array(*(build_segment(i * width) for i in range(n_segments)))
    return fingerprints.select("fingerprint", F.inline(segments))


def _explode_wildcard_signatures(segments: DataFrame, width: int) -> DataFrame:
    """Explode each segment into one row per bit, with a ``signature`` that masks that bit."""
    wildcards = F.array(*(F.lit(2**bit).cast("long") for bit in range(width)))
    signature = F.xxhash64(
        "scope", "wildcard", F.col("value").bitwiseOR(F.col("wildcard"))
    )
    return segments.withColumn("wildcard", F.explode(wildcards)).withColumn(
        "signature", signature
    )


def _find_hot_signatures(
    segments: DataFrame, width: int, skew_threshold: int
) -> LookupTable | None:
    """Return the signatures of segment values with more than ``skew_threshold`` rows, or None.

    Every other signature covers two values with at most ``skew_threshold`` rows each.
    """
    counts = segments.groupBy("scope", "value").count()
    hot_values = materialize(counts.filter(F.col("count") > skew_threshold))
    if hot_values.isEmpty():
        return None
    sizes = (
        _explode_wildcard_signatures(hot_values, width)
        .groupBy("signature")
        .agg(F.sum("count").alias("size"))
    )
    return LookupTable.measure(sizes, ["signature"], F.lit(True), F.col("size"))


def _join_and_verify(max_distance: int, batches: Batches) -> Batches:
    """Self-join rows sorted by signature and connect the pairs within ``max_distance``."""
    signatures = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        carryover_mask = signatures == signatures[-1:]
        signatures = np.concatenate(
            [signatures[carryover_mask], batch["signature"].to_numpy()]
        )
        fingerprints = np.concatenate(
            [fingerprints[carryover_mask], batch["fingerprint"].to_numpy()]
        )
        roots = np.arange(len(fingerprints))
        rows = np.arange(len(fingerprints))
        offset = 0
        while len(rows):
            offset += 1
            rows = rows[rows + offset < len(fingerprints)]
            rows = rows[signatures[rows] == signatures[rows + offset]]
            distances = np.bitwise_count(
                (fingerprints[rows] ^ fingerprints[rows + offset]).view(np.uint64)
            )
            matches = rows[distances <= max_distance]
            roots = _union_sets(roots, matches, matches + offset)
        non_root_mask = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[non_root_mask], "b": fingerprints[roots[non_root_mask]]}
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on each pair from ``left`` and ``right`` and return every row's root."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
