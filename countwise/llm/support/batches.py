"""Utilities for processing Arrow batches of text with bounded memory."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countwise.llm.support.skew import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a non-null string or binary array."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` without splitting any text."""
    if len(texts):
        _, offsets = get_bytes_and_offsets(texts)
        starts = np.unique(offsets[:-1] // CHUNK_BYTES, return_index=True)[1].tolist()
        for start, stop in zip(starts, [*starts[1:], len(texts)], strict=True):
            yield texts[start:stop]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def indices_within_groups(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within consecutive groups of the given sizes."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def sum_over_texts(
    texts: DataFrame,
    accumulate: Callable[[np.ndarray, pa.Array], None],
    shape: tuple[int, ...],
    dtype: type,
) -> np.ndarray:
    """Aggregate a single-column DataFrame of texts into a fixed-size array.

    ``accumulate(total, chunk)`` adds a chunk of texts to a task's partial sum in place. Partial
    sums are sliced and reduced in a shuffle, so the driver collects only one copy of the array
    regardless of the number of tasks.
    """
    sum_type = np.int64 if np.issubdtype(dtype, np.integer) else np.float64
    n_slices = get_shuffle_partitions(texts.sparkSession)

    def compute_partial_sums(batches: Batches) -> Batches:
        total = np.zeros(shape, dtype)
        for batch in batches:
            for chunk in iter_chunks(batch.column(0)):
                accumulate(total, chunk)
        if total.any():
            yield _slices_to_batch(
                dict(enumerate(np.array_split(total.ravel(), n_slices)))
            )

    def merge_partial_sums(batches: Batches) -> Batches:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for slice_id, values in zip(
                batch["slice"].to_pylist(), batch["values"], strict=True
            ):
                partial_sum = np.frombuffer(values.as_buffer(), dtype).astype(sum_type)
                totals[slice_id] = totals.get(slice_id, 0) + partial_sum
        if totals:
            yield _slices_to_batch(totals)

    schema = "slice long, values binary"
    partial_sums = texts.mapInArrow(compute_partial_sums, schema)
    result = np.zeros(shape, sum_type)
    slices = np.array_split(result.ravel(), n_slices)
    for slice_id, values in (
        partial_sums.repartition("slice")
        .mapInArrow(merge_partial_sums, schema)
        .collect()
    ):
        slices[slice_id][:] = np.frombuffer(values, sum_type)
    return result


def _slices_to_batch(slices: dict[int, np.ndarray]) -> pa.RecordBatch:
    values = [part.tobytes() for part in slices.values()]
    return pa.record_batch({"slice": list(slices), "values": values})
