"""Vectorized tokenization of texts into 64-bit word hashes, one chunk at a time."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from countwise.llm.support.batches import (
    sliding_uint64,
    indices_within_groups,
    get_bytes_and_offsets,
    run_start_mask,
)

SPACE, LETTER, MARK = 0, 1, 2
# Smallest UTF-8 lead bytes of two-, three- and four-byte characters.
UTF8_LEAD_BYTES = (0xC0, 0xE0, 0xF0)

# Odd multipliers that mix bits well: the golden ratio constant and a SplitMix64 constant.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """Word hashes for a batch of texts. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    # The first eight bytes of each word, packed into a uint64.
    openings: np.ndarray

    def of(self, text_index: int) -> np.ndarray:
        """Return the word hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int32), np.diff(self.offsets)
        )

    def stems(self, n_bytes: int) -> np.ndarray:
        """Hash each word's first ``n_bytes`` (at most eight) as a stem shared by its inflections."""
        return mix64(
            (self.openings << np.uint64(64 - 8 * n_bytes)) + np.uint64(n_bytes)
        )

    def grams(self, distances: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and hashes for unigrams and for word pairs at each of ``distances``.

        Distance 1 gives bigrams; larger ones give skip-grams. No pair spans two texts.
        """
        text_indices = self.owners()
        index_parts = [text_indices]
        hash_parts = [self.hashes]
        for distance in distances:
            same_text = text_indices[:-distance] == text_indices[distance:]
            left = self.hashes[:-distance]
            right = self.hashes[distance:]
            pairs = (left + np.uint64(distance)) * GOLDEN + right
            index_parts.append(text_indices[distance:][same_text])
            hash_parts.append(mix64(pairs[same_text]))
        return np.concatenate(index_parts), np.concatenate(hash_parts)


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into lowercase alphanumeric runs, treating all other characters as separators."""
    return _tokenize(pc.utf8_lower(texts), punctuation=SPACE)


def tokenize_with_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into alphanumeric runs and punctuation runs, preserving case."""
    return _tokenize(texts, punctuation=MARK)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that any subset of the output bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(32))) * SCRAMBLE
    values = (values ^ (values >> np.uint64(29))) * GOLDEN
    return values ^ (values >> np.uint64(32))


def hash_slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map ``hashes`` to slots in a hash table of ``2 ** bits`` entries."""
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _tokenize(texts: pa.Array, punctuation: int) -> TokenizedTexts:
    data, offsets = get_bytes_and_offsets(texts)
    byte_windows = sliding_uint64(data)
    char_classes = _classify_bytes(data, byte_windows, punctuation)
    is_boundary = np.append(run_start_mask(char_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(char_classes[boundaries[:-1]] != SPACE)
    starts = boundaries[token_runs]
    hashes, prefixes = _hash_spans(
        byte_windows, starts, boundaries[token_runs + 1] - starts
    )
    return TokenizedTexts(hashes, starts.searchsorted(offsets), prefixes)


def _classify_bytes(
    data: np.ndarray, byte_windows: np.ndarray, punctuation: int
) -> np.ndarray:
    """Return the character class of each byte, looking up each distinct character only once."""

    def classify_char(packed: int) -> int:
        character = packed.to_bytes(4, "little").decode()[0]
        category = unicodedata.category(character)[0]
        return (
            LETTER if category in "LMN" else punctuation if category in "PS" else SPACE
        )

    ascii_classes = bytes(map(classify_char, range(128))).ljust(256, bytes([LETTER]))
    char_classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    multibyte_starts = np.flatnonzero(data >= UTF8_LEAD_BYTES[0])
    sizes = np.searchsorted(UTF8_LEAD_BYTES, data[multibyte_starts], "right") + 1
    characters = _leading_bytes(byte_windows[multibyte_starts], sizes)
    distinct_chars = np.unique(characters)
    distinct_classes = np.array(
        [classify_char(packed) for packed in distinct_chars.tolist()]
    )
    for char_class in (SPACE, MARK):
        mask = np.isin(characters, distinct_chars[distinct_classes == char_class])
        char_classes[
            np.repeat(multibyte_starts[mask], sizes[mask])
            + indices_within_groups(sizes[mask])
        ] = char_class
    return char_classes


def _leading_bytes(byte_windows: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Keep the first ``sizes`` bytes of each eight-byte window and zero the rest."""
    return byte_windows & (
        ~np.uint64(0) >> (8 * np.maximum(8 - sizes, 0)).view(np.uint64)
    )


def _hash_spans(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each byte span in eight-byte blocks. Return the hashes and each span's first block."""
    prefixes = _leading_bytes(byte_windows[starts], lengths)
    hashes = mix64(prefixes)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_words] - 1) // 8
    word_indices = np.repeat(long_words, n_extra_blocks)
    offsets = 8 * (indices_within_groups(n_extra_blocks) + 1)
    blocks = _leading_bytes(
        byte_windows[starts[word_indices] + offsets], lengths[word_indices] - offsets
    )
    np.add.at(hashes, word_indices, mix64(blocks + offsets.view(np.uint64) * GOLDEN))
    return hashes, prefixes
