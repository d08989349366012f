"""Latent semantic analysis of passages using a distributed randomised SVD of their TF-IDF matrix.

Texts are split into 16-word blocks. A passage is two adjacent blocks, so passages overlap by half.
Each term is counted once per block to prevent repeated words from dominating. The passage-by-term
matrix ``A`` is never materialized: tasks rebuild their rows from the texts, multiply them locally
and return only fixed-size partial sums.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countwise.llm.support.batches import indices_within_groups, sum_over_texts
from countwise.llm.support.documents import valid_text
from countwise.llm.support.words import TokenizedTexts, tokenize_lowercase, hash_slots
from countwise.sources.tables import repartition_small_input

BLOCK_WORDS = 16
PASSAGE_WORDS = 2 * BLOCK_WORDS
# Frequencies are counted in 2**SLOT_BITS hash slots. Slot 0 also pads a text's last block.
SLOT_BITS = 20
# Weighted terms are mapped to this many matrix columns by signed feature hashing.
COLUMNS = 4096
ROWS_PER_CHUNK = 128
# Whitening prevents a few dominant components (such as language) from making all passages look
# similar. It is capped at this factor so a heavily duplicated passage retains its own component.
MAX_WHITENING_FACTOR = 4.0


class Passages(NamedTuple):
    """Text ``blocks`` stored as rows of hash slots, with the two block indices of each passage.

    A single-block text has one passage, whose second block is the empty last row of ``blocks``.
    """

    blocks: np.ndarray
    first: np.ndarray
    second: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> "Passages":
        """Split full texts into passages, each with a ``text`` index and ``start`` word offset."""
        n_blocks, blocks = _pad_groups(word_slots(words.hashes), np.diff(words.offsets))
        blocks.sort(axis=1)
        blocks[:, 1:] *= blocks[:, 1:] != blocks[:, :-1]
        text_idx = np.repeat(np.arange(len(n_blocks)), n_blocks)
        block_idx = indices_within_groups(n_blocks)
        has_next = block_idx + 1 < n_blocks[text_idx]
        first = np.flatnonzero(has_next | (block_idx == 0))
        second = np.where(has_next[first], first + 1, len(blocks))
        blocks = np.pad(blocks, ((0, 1), (0, 0)))
        return cls(
            blocks, first, second, text_idx[first], block_idx[first] * BLOCK_WORDS
        )

    def times(self, weights: np.ndarray, dense: np.ndarray) -> np.ndarray:
        """Compute ``A @ dense``, where ``weights`` holds the signed IDF of each slot."""
        by_block = _weighted_sums(weights[self.blocks], self.blocks % COLUMNS, dense)
        return by_block[self.first] + by_block[self.second]

    def add_transposed(
        self, weights: np.ndarray, dense: np.ndarray, total: np.ndarray
    ) -> None:
        """Add ``A.T @ dense`` to ``total`` in place."""
        by_block = np.zeros((len(self.blocks), dense.shape[1]), np.float32)
        by_block[self.first] = dense
        by_block[self.second] += dense
        columns = (self.blocks.ravel() % COLUMNS).astype(np.uint16)
        order = np.argsort(columns, kind="stable")
        sizes = np.bincount(columns, minlength=COLUMNS)
        n_rows, values = _pad_groups(weights[self.blocks.ravel()[order]], sizes)
        sums = _weighted_sums(
            values, _pad_groups(order // BLOCK_WORDS, sizes)[1], by_block
        )
        row_offsets = np.cumsum(n_rows) - n_rows
        for n in np.unique(n_rows):
            column_indices = np.flatnonzero(n_rows == n)
            total[column_indices] += sums[
                row_offsets[column_indices, None] + np.arange(n)
            ].sum(axis=1)


@dataclass(frozen=True)
class LatentSpace:
    """Signed IDF weights per slot and right singular vectors scaled for similarity search."""

    weights: np.ndarray
    projection: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return unit-length embeddings (so dot products are cosines) and their original norms."""
        vectors = passages.times(self.weights, self.projection)
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        norms = np.maximum(norms, np.finfo(np.float32).tiny)
        return vectors / norms[:, None], norms

    def rarity(self, hashes: np.ndarray) -> np.ndarray:
        """Return the IDF of each word, which is always positive."""
        return np.abs(self.weights[word_slots(hashes)])


def fit_space(
    docs: DataFrame, rank: int = 192, passes: int = 1, seed: int = 0
) -> LatentSpace:
    """Fit a truncated SVD of the full passage-by-term matrix with at most ``rank`` components.

    An initial pass counts terms, then ``passes`` power iterations multiply a random basis by
    ``A.T @ A``. The singular vectors are recovered from the final product using the Nystrom
    method (Halko et al., 2011).
    """
    texts = repartition_small_input(docs.select("text")).select(valid_text())
    counts = sum_over_texts(texts, _count_blocks, (2**SLOT_BITS,), np.int64)
    rng = np.random.default_rng(seed)
    signs = rng.choice([-1, 1], len(counts))
    weights = (signs * np.log((counts[0] + 2) / (counts + 1))).astype(np.float32)
    weights[0] = 0

    sketch = rng.standard_normal((COLUMNS, rank + 8))
    for _ in range(max(passes, 1)):
        basis = np.linalg.qr(sketch)[0]
        multiply = partial(_accumulate_gram_product, weights, basis.astype(np.float32))
        sketch = sum_over_texts(texts, multiply, basis.shape, np.float32)
    vectors, singular_values = _svd_from_sketch(basis, sketch)
    vectors = vectors[:, :rank]
    singular_values = singular_values[:rank]
    whitening_scales = np.minimum(
        singular_values, MAX_WHITENING_FACTOR * singular_values.min(initial=np.inf)
    )
    return LatentSpace(
        weights,
        np.ascontiguousarray(vectors / whitening_scales, np.float32),
        singular_values,
    )


def word_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each word hash to a non-zero slot."""
    return np.maximum(hash_slots(hashes, SLOT_BITS), 1)


def _count_blocks(total: np.ndarray, texts: pa.Array) -> None:
    """Accumulate the number of blocks containing each slot. Slot 0 holds the total block count."""
    blocks = Passages.of(tokenize_lowercase(texts)).blocks[:-1]
    np.add.at(total, blocks[blocks > 0], 1)
    total[0] += len(blocks)


def _accumulate_gram_product(
    weights: np.ndarray, basis: np.ndarray, total: np.ndarray, texts: pa.Array
) -> None:
    passages = Passages.of(tokenize_lowercase(texts))
    passages.add_transposed(weights, passages.times(weights, basis), total)


def _svd_from_sketch(
    basis: np.ndarray, sketch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the right singular vectors and values of ``A`` from ``sketch = A.T @ A @ basis``."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = sketch @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return np.linalg.svd(factor, full_matrices=False)[:2]


def _pad_groups(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zero-pad each group into block-sized rows. Return the per-group row counts and the rows."""
    n_rows = -(-sizes // BLOCK_WORDS)
    padding = n_rows * BLOCK_WORDS - sizes
    padded = np.zeros(n_rows.sum() * BLOCK_WORDS, values.dtype)
    padded[np.arange(len(values)) + np.repeat(np.cumsum(padding) - padding, sizes)] = (
        values
    )
    return n_rows, padded.reshape(-1, BLOCK_WORDS)


def _weighted_sums(
    values: np.ndarray, indices: np.ndarray, dense: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``dense`` selected by each row of ``indices``, weighted by ``values``."""
    sums = np.empty((len(values), 1, dense.shape[1]), np.float32)
    for chunk_start in range(0, len(values), ROWS_PER_CHUNK):
        rows = slice(chunk_start, chunk_start + ROWS_PER_CHUNK)
        np.matmul(values[rows, None], dense.take(indices[rows], axis=0), out=sums[rows])
    return sums[:, 0]
