"""Split texts into fragments so identical byte windows can be grouped without a global sort.

A window's anchor is its minimizer: the substring with the smallest rolling hash. The anchor depends
only on the window's content, so identical windows have identical anchors. A fragment is a run of
consecutive windows that share an anchor, and each window belongs to exactly one fragment.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from countwise.llm.support.batches import (
    Batches,
    sliding_uint64,
    get_bytes_and_offsets,
    run_start_mask,
)
from countwise.llm.support.words import GOLDEN

WINDOWS_PER_CHUNK = 1 << 17
# Adjacent fragments with the same anchor are merged, but not across multiples of this offset.
JOINED_WINDOWS = 1024
LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def describe_fragments(
    texts_df: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return one metadata row per fragment, given columns ``key``, ``copies`` and ``data``.

    Each row contains the text's ``key`` and ``copies``, the fragment's ``start`` and ``size``, and
    hashes of its ``anchor`` and the full ``fragment``. Texts shorter than a window produce no rows.
    Consecutive identical fragments from periodic text collapse into one row, where ``copies``
    includes every repeat and ``overhang`` is how far the last extends past the first. ``runs``
    counts the row's anchor positions; if there are several, a window may repeat in the fragment.
    """
    schema = (
        f"key {texts_df.schema['key'].dataType.simpleString()}, copies long, "
        "start long, size long, overhang long, anchor long, fragment binary, runs long"
    )
    describe = partial(_describe_batches, window, anchor_bytes)
    return texts_df.select("key", "copies", "data").mapInArrow(describe, schema)


def _describe_batches(window: int, anchor_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["data"])
        for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_CHUNK):
            chunk = data[chunk_start : chunk_start + WINDOWS_PER_CHUNK + window - 1]
            rows, repeat_counts, columns = _describe_chunk(
                chunk, offsets - chunk_start, window, anchor_bytes
            )
            copies = batch["copies"].to_numpy()[rows] * repeat_counts
            yield pa.record_batch(
                {"key": batch["key"].take(rows), "copies": copies, **columns}
            )


def _describe_chunk(
    chunk: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, dict]:
    """Return the text index, repeat count and metadata columns for each fragment."""
    rows, starts, stops, anchor_offsets = _find_fragment_bounds(
        chunk, offsets, window, anchor_bytes
    )
    anchor_texts = _iter_byte_slices(
        chunk, anchor_offsets, anchor_offsets + anchor_bytes
    )
    anchors = np.fromiter(map(xxhash.xxh3_64_intdigest, anchor_texts), np.uint64).view(
        np.int64
    )
    contents = np.fromiter(_iter_byte_slices(chunk, starts, stops), object)
    differs_from_prev = run_start_mask(contents) | run_start_mask(rows)
    is_periodic = ~differs_from_prev | ~np.roll(differs_from_prev, -1)
    # Adjacent fragments overlap almost entirely, so merging those that share an anchor saves space.
    segment_ids = (starts - offsets[rows]) // JOINED_WINDOWS
    is_boundary = (
        run_start_mask(anchors) | run_start_mask(rows) | run_start_mask(segment_ids)
    )
    first_idx = np.flatnonzero(
        differs_from_prev & (is_boundary | is_periodic | np.roll(is_periodic, 1))
    )
    n_runs = np.diff(first_idx, append=len(rows))
    group_stops = stops[first_idx + n_runs - 1]
    starts = starts[first_idx]
    stops = np.where(is_periodic[first_idx], stops[first_idx], group_stops)
    hashes = list(map(xxhash.xxh3_128_digest, _iter_byte_slices(chunk, starts, stops)))
    columns = {
        "start": starts - offsets[rows[first_idx]],
        "size": stops - starts,
        "overhang": group_stops - stops,
        "anchor": anchors[first_idx],
        "fragment": pa.array(hashes, pa.binary()),
        "runs": n_runs,
    }
    return rows[first_idx], np.where(is_periodic[first_idx], n_runs, 1), columns


def _iter_byte_slices(
    chunk: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    data = chunk.tobytes()
    return (
        data[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    )


def _find_fragment_bounds(
    chunk: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return text index, start, stop and anchor offset per run of windows sharing that offset."""
    anchor_offsets = _find_minimizers(chunk, window, anchor_bytes)
    is_start = run_start_mask(anchor_offsets)
    boundaries = np.concatenate([offsets, offsets - window + 1])
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    starts = np.flatnonzero(is_start)
    rows = offsets.searchsorted(starts, "right") - 1
    stops = np.append(starts[1:], len(is_start)) + window - 1
    in_bounds = stops <= offsets[rows + 1]
    return (
        rows[in_bounds],
        starts[in_bounds],
        stops[in_bounds],
        anchor_offsets[starts[in_bounds]],
    )


def _find_minimizers(chunk: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """Return the offset of each window's anchor: the leftmost n-gram with the smallest hash."""
    ngrams = sliding_uint64(chunk)[: len(chunk) - anchor_bytes + 1]
    hashes = (ngrams << np.uint64(8 * max(0, 8 - anchor_bytes))) * GOLDEN
    minima = hashes & ~LOW_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    n_covered = 1
    n_candidates = window - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        minima = np.minimum(minima[:-step], minima[step:])
        n_covered = n_covered + step
    return minima & LOW_32_BITS_MASK
