"""Build Burrows-Wheeler transforms (BWTs) of text collections and merge by interleave refinement.

A BWT has one row per suffix, in sorted order. Each text ends in a unique sentinel that sorts before
all bytes, so matches never cross text boundaries.

The merge follows Holt and McMillan (2014): rows from all shards are grouped into blocks sharing an
``h``-byte prefix, and each pass refines the blocks using the order of their successor rows in the
text. Advancing ``h`` bytes instead of one doubles ``h`` on each pass. Rows from the same shard keep
their relative order, so a pass only interleaves sorted runs.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from countwise.llm.support.batches import run_start_mask

SYMBOL_BITS = 9
FIRST_SORT_SYMBOLS = 7


class BwtShard(NamedTuple):
    """One shard's BWT: the byte preceding each suffix, and the row index of each full text."""

    preceding: np.ndarray
    text_rows: np.ndarray


class MergedBwt(NamedTuple):
    """Interleaved rows of several BWTs. Text ids are global across shards."""

    text: np.ndarray
    offset: np.ndarray
    # The greatest merge depth at which a row still shared its prefix with the previous row.
    common_prefix: np.ndarray


def build_transform(data: np.ndarray, offsets: np.ndarray) -> BwtShard:
    """Build one shard's BWT from the texts in ``data``, delimited by ``offsets``."""
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    rank = _compute_suffix_ranks(symbols)
    preceding = np.empty(len(symbols), np.uint8)
    preceding[rank] = np.maximum(np.roll(symbols, 1) - 1, 0)
    return BwtShard(preceding, rank[offsets[:-1] + np.arange(len(offsets) - 1)])


def merge_transforms(shards: Sequence[BwtShard], depth: int) -> MergedBwt:
    """Interleave the shards' rows by their first ``depth`` bytes, using only the BWTs."""
    first_symbol, successors, text_rows = _build_successor_index(shards)
    position, sizes = _locate_rows(
        np.where(first_symbol > 0, successors, -1), text_rows
    )
    symbol_order = np.argsort(first_symbol, kind="stable")
    # Identify rows by text position, so looking ahead by some number of bytes is an addition.
    order = position[symbol_order]
    symbols = first_symbol[symbol_order]
    is_block_start = run_start_mask(symbols) | (symbols == 0)

    block_by_row, common_prefix = np.zeros((2, len(order)), np.int32)
    rows = order
    sort_positions = np.arange(len(order))
    prefix_len = 1
    while True:
        common_prefix[sort_positions.compress(~is_block_start)] = prefix_len
        rows, sort_positions, block_ids = _split_blocks(
            block_by_row, rows, sort_positions, is_block_start
        )
        if prefix_len >= depth or not len(sort_positions):
            break
        step = min(prefix_len, depth - prefix_len)
        keys = block_ids << 32 | block_by_row[step:].take(rows)
        # Within a block, each shard's keys form a sorted run; the stable sort merges these runs.
        interleave = np.argsort(keys, kind="stable")
        order[sort_positions] = rows = rows.take(interleave)
        is_block_start = run_start_mask(keys.take(interleave))
        prefix_len = prefix_len + step
    text_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes).take(order)
    return MergedBwt(
        text_ids, order - (np.cumsum(sizes) - sizes).take(text_ids), common_prefix
    )


def find_repeated_rows(
    merged: MergedBwt, length: int, copy_counts: np.ndarray
) -> np.ndarray:
    """Return a mask of the rows whose first ``length`` bytes occur at least twice.

    Text ``t`` is counted ``copy_counts[t]`` times. Rows that share a prefix form one contiguous
    interval of the merged order.
    """
    interval_ids = np.cumsum(merged.common_prefix < length)
    occurrences = np.bincount(interval_ids, copy_counts[merged.text])
    text_lengths = np.bincount(merged.text) - 1
    return (occurrences[interval_ids] > 1) & (
        merged.offset + length <= text_lengths[merged.text]
    )


def _compute_suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank all suffixes by prefix doubling. Sentinels (0) are ordered by position."""
    n = len(symbols)
    padded = np.append(symbols, np.zeros(FIRST_SORT_SYMBOLS, np.int64))
    keys = np.zeros(n, np.int64)
    unterminated = np.ones(n, bool)
    for shift in range(FIRST_SORT_SYMBOLS):
        unterminated &= padded[shift : n + shift] > 0
        keys = keys << SYMBOL_BITS | padded[shift : n + shift] * unterminated
    order = np.argsort(keys)
    terminated = np.flatnonzero(~unterminated[order])
    order[terminated] = order[terminated][
        np.lexsort((order[terminated], keys[order[terminated]]))
    ]
    is_block_start = run_start_mask(keys[order])
    is_block_start[terminated] = True

    rank = np.empty(n, np.int64)
    suffixes = order
    sort_positions = np.arange(n)
    prefix_len = FIRST_SORT_SYMBOLS
    while True:
        suffixes, sort_positions, block_ids = _split_blocks(
            rank, suffixes, sort_positions, is_block_start
        )
        if not len(sort_positions):
            return rank
        keys = block_ids << 32 | rank[prefix_len:].take(suffixes)
        key_order = np.argsort(keys, kind="stable")
        suffixes = suffixes.take(key_order)
        is_block_start = run_start_mask(keys.take(key_order))
        prefix_len = 2 * prefix_len


def _split_blocks(
    block_by_row: np.ndarray,
    rows: np.ndarray,
    sort_positions: np.ndarray,
    is_block_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Update ``block_by_row`` in place, using each block's first sort position as its id.

    Return the rows that are still tied, with their sort positions and block ids.
    """
    block_by_row[rows] = block_ids = np.maximum.accumulate(
        sort_positions * is_block_start
    )
    tied = np.flatnonzero(~(is_block_start & np.append(is_block_start[1:], True)))
    return rows.take(tied), sort_positions.take(tied), block_ids.take(tied)


def _build_successor_index(
    shards: Sequence[BwtShard],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's first symbol and successor, and each text's start row, across shards."""
    shard_arrays, row_offset = [], 0
    for preceding, text_rows in shards:
        symbols = preceding.astype(np.uint16) + 1
        symbols[text_rows] = 0
        successors = np.argsort(symbols, kind="stable").astype(np.int32)
        shard_arrays.append(
            (symbols[successors], successors + row_offset, text_rows + row_offset)
        )
        row_offset += len(symbols)
    return tuple(np.concatenate(column) for column in zip(*shard_arrays, strict=True))


def _locate_rows(
    successors: np.ndarray, text_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's position in the concatenated texts, and each text's row count.

    All texts are traversed in lockstep, each stopping at a negative entry in ``successors``.
    """
    packed_locations = np.empty(len(successors), np.int64)
    rows = text_rows
    cursors = np.arange(len(text_rows)) << 32
    while len(rows):
        packed_locations[rows] = cursors
        rows = successors.take(rows)
        rows, cursors = rows[rows >= 0], cursors[rows >= 0] + 1
    text_ids = packed_locations >> 32
    offsets = packed_locations.astype(np.int32)
    sizes = np.bincount(text_ids)
    return (np.cumsum(sizes) - sizes).take(text_ids) + offsets, sizes
