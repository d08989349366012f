"""Detect verbatim and paraphrased benchmark items in a corpus using latent semantic retrieval.

Each document passage is compared with the benchmark passages by cosine similarity in a latent
space. Windows around each similar passage (the item length plus a margin on either side) are then
verified with two exact checks:

* the IDF-weighted longest common subsequence (LCS) of the item and document words, as a fraction
  of the item's total weight;
* whether the window also contains the item's answer, in which case a lower overlap is sufficient.

Unrelated words in a passage dilute its similarity to a short item, so the cosine threshold is
scaled by the item's fraction of the passage weight.

Matching ignores case and punctuation. Texts and items that are null or have no words never match.
Duplicate rows each produce a result, regardless of ID. Other columns are ignored, and either table
may be empty.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from countwise.llm.latent_space import PASSAGE_WORDS, LatentSpace, Passages, fit_space
from countwise.llm.support.batches import (
    iter_chunks,
    indices_within_groups,
    run_start_mask,
)
from countwise.llm.support.documents import valid_text
from countwise.llm.support.words import TokenizedTexts, tokenize_lowercase, hash_slots
from countwise.sources.scratch import materialize
from countwise.sources.tables import repartition_small_input

MATCH = "struct<item_id: long, cosine: double, overlap: double, has_answer: boolean>"
MATCH_TYPE = pa.struct(
    {
        "item_id": pa.int64(),
        "cosine": pa.float64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
    }
)
# Number of trailing words treated as the answer when an item has no explicit answer.
CLOSING_WORDS = 5
# Skip lookups for an item's most frequent words and assume they are present, up to this fraction
# of the minimum overlap. Affects performance only.
ASSUMED_SHARE = 0.5
# Tolerance that exceeds any rounding error in an overlap score.
ROUNDING = 1e-5
COSINES_AT_ONCE = 1 << 20
HITS_AT_ONCE = 1 << 20
FILTER_BITS = 22


class Match(NamedTuple):
    """A benchmark item found in a document, with its match scores."""

    item_id: int | None
    cosine: float
    overlap: float
    has_answer: bool


@dataclass(frozen=True)
class Thresholds:
    """Minimum match overlap (without and with the answer) and minimum candidate similarity.

    ``cosine`` applies to passages that weigh no more than the item's passage. For heavier
    passages it is scaled down by the ratio of the weights. The default approximates the fraction
    of an item that falls in one passage when the weakest valid match spans an entire window.
    """

    overlap: float = 0.75
    overlap_with_answer: float = 0.55
    cosine: float = 0.2


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``matches`` (one per matched item) for each row.

    ``benchmark`` has columns ``item_id``, ``text`` and optionally ``answer``. It is sent to tasks
    in blocks of about ``block_bytes`` of text. Each match contains ``item_id``, ``cosine``,
    ``overlap`` and ``has_answer``.
    """
    matches_df = _find_matches(
        repartition_small_input(docs.select("doc_id", "text")),
        benchmark,
        thresholds,
        block_bytes,
    )
    return matches_df.select(
        "row.doc_id", (F.size("matches") > 0).alias("contaminated"), "matches"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: Thresholds = Thresholds(),
    block_bytes: int = 2 << 20,
) -> DataFrame:
    """Drop rows flagged by :func:`find_contamination`, preserving all columns."""
    matches_df = _find_matches(
        repartition_small_input(docs), benchmark, thresholds, block_bytes
    )
    return matches_df.filter(F.size("matches") == 0).select("row.*")


def subsequence_overlap(
    item_words: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> float:
    """Return the weighted LCS score as a fraction of the item's total weight."""
    scores = np.zeros(len(region) + 1)
    for word, weight in zip(item_words, weights, strict=True):
        extended = (scores[:-1] + weight) * (region == word)
        np.maximum.accumulate(np.maximum(scores[1:], extended), out=scores[1:])
    return scores[-1] / weights.sum(dtype=float)


class _Candidates(NamedTuple):
    """Candidate intervals for ``items``, with sorted bounds as ``item * n_words + position``."""

    items: np.ndarray
    starts: np.ndarray
    stops: np.ndarray

    def cover(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions (encoded like the bounds) that fall in any interval."""
        return self.starts.searchsorted(positions, "right") > self.stops.searchsorted(
            positions, "right"
        )


class _MatchWindow(NamedTuple):
    """A verified word range from ``start`` to ``stop``. Higher ``evidence`` is a better match."""

    evidence: tuple[float, bool]
    start: int
    stop: int


class _BenchmarkBlock:
    """A block of benchmark items, embedded and indexed for search."""

    def __init__(self, items: list[Row], space: LatentSpace, thresholds: Thresholds):
        self._space, self._thresholds = space, thresholds
        self._ids = [item.item_id for item in items]
        self._words = tokenize_lowercase(pa.array([item.text for item in items]))
        self._answers = tokenize_lowercase(pa.array([item.answer for item in items]))
        queries = Passages.of(self._words)
        self._queries, self._query_weights = space.embed(queries)
        self._query_items = queries.text
        lengths = np.diff(self._words.offsets)
        self._spans = lengths + 2 * (PASSAGE_WORDS + lengths // 4)
        anchors, min_weights = zip(
            *map(self._anchors_of, range(len(items))), strict=True
        )
        self._anchors = np.concatenate(anchors)
        self._needed = np.array(min_weights)
        self._anchor_items = np.repeat(np.arange(len(items)), list(map(len, anchors)))
        self._may_be_anchor = np.zeros(2**FILTER_BITS, bool)
        self._may_be_anchor[hash_slots(self._anchors, FILTER_BITS)] = True

    def search(self, texts: pa.Array) -> list[list[Match]]:
        """Return the best match for each benchmark item found in each text."""
        words = tokenize_lowercase(texts)
        best: list[dict[int, _MatchWindow]] = [{} for _ in range(len(texts))]
        positions = np.flatnonzero(
            self._may_be_anchor[hash_slots(words.hashes, FILTER_BITS)]
        )
        positions = positions[np.argsort(words.hashes[positions])]
        for candidates in self._candidates(words):
            for hits in self._hits(words, positions, candidates):
                for text_idx, item_idx, start, stop in self._regions(words, hits):
                    if window := self._best_window(
                        item_idx, words, start, stop, best[text_idx].get(item_idx)
                    ):
                        best[text_idx][item_idx] = window
        return [
            [self._match(item_idx, words, windows[item_idx]) for item_idx in windows]
            for windows in best
        ]

    def _candidates(self, words: TokenizedTexts) -> Iterator[_Candidates]:
        """Yield intervals around passages whose embeddings are similar to an item passage."""
        passages = Passages.of(words)
        vectors, weights = self._space.embed(passages)
        batch_size = COSINES_AT_ONCE // max(len(vectors), 1) + 1
        for offset in range(0, len(self._queries), batch_size):
            batch = slice(offset, offset + batch_size)
            min_cosine = np.minimum(self._query_weights[batch, None], weights)
            min_cosine *= self._thresholds.cosine / weights
            similar_pairs = np.flatnonzero(
                self._queries[batch] @ vectors.T >= min_cosine
            )
            if len(similar_pairs):
                query_idx, passage_idx = np.divmod(similar_pairs, len(vectors))
                item_idx = self._query_items[offset + query_idx]
                text_idx = passages.text[passage_idx]
                position = words.offsets[text_idx] + passages.start[passage_idx]
                span = self._spans[item_idx]
                start = np.maximum(position - span, words.offsets[text_idx])
                stop = np.minimum(
                    position + PASSAGE_WORDS + span, words.offsets[text_idx + 1]
                )
                item_offset = item_idx * len(words.hashes)
                yield _Candidates(
                    item_idx, np.sort(item_offset + start), np.sort(item_offset + stop)
                )

    def _anchors_of(self, item_idx: int) -> tuple[np.ndarray, float]:
        """Return the item's anchors (high-IDF words) and the anchor weight a match requires."""
        unique_words, counts = np.unique(self._words.of(item_idx), return_counts=True)
        idf = self._space.rarity(unique_words)
        order = np.argsort(idf, kind="stable")
        weights = (idf * counts)[order]
        min_overlap = (
            min(self._thresholds.overlap, self._thresholds.overlap_with_answer)
            - ROUNDING
        )
        min_weight = min_overlap * weights.sum()
        assumed_present = np.cumsum(weights) <= ASSUMED_SHARE * min_weight
        return (
            unique_words[order][~assumed_present],
            min_weight - weights[assumed_present].sum(),
        )

    def _hits(
        self, words: TokenizedTexts, positions: np.ndarray, candidates: _Candidates
    ) -> Iterator[np.ndarray]:
        """Yield sorted anchor hits in candidate intervals as ``item * n_words + position``.

        An item is never split across batches. ``positions`` holds the positions of potential
        anchor words, sorted by word hash.
        """
        is_candidate = np.isin(self._anchor_items, candidates.items)
        anchors = self._anchors[is_candidate]
        items = self._anchor_items[is_candidate]
        hashes = words.hashes[positions]
        hit_starts = hashes.searchsorted(anchors)
        hit_counts = hashes.searchsorted(anchors, "right") - hit_starts
        batch_ids = (np.cumsum(np.bincount(items, hit_counts)) // HITS_AT_ONCE)[items]
        for batch in (
            np.flatnonzero(batch_ids == batch_id)
            for batch_id in np.unique(batch_ids[hit_counts > 0])
        ):
            anchor_idx = np.repeat(batch, hit_counts[batch])
            position = positions[
                hit_starts[anchor_idx] + indices_within_groups(hit_counts[batch])
            ]
            hits = np.sort(items[anchor_idx] * len(words.hashes) + position)
            yield hits[candidates.cover(hits)]

    def _regions(self, words: TokenizedTexts, hits: np.ndarray) -> Iterator[tuple]:
        """Return (text, item, start, stop) regions covering windows with enough anchor weight."""
        item_idx, position = np.divmod(hits, len(words.hashes))
        text_idx, span = (
            words.offsets.searchsorted(position, "right") - 1,
            self._spans[item_idx],
        )
        start = np.maximum(position + 1 - span, words.offsets[text_idx])
        stop = np.minimum(position + span, words.offsets[text_idx + 1])
        # Shifting a window to start at its first anchor loses no anchors, so only check those.
        prefix_sums = np.append(
            0, np.cumsum(self._space.rarity(words.hashes[position]), dtype=float)
        )
        anchor_weight = (
            prefix_sums[hits.searchsorted(hits + stop - position)] - prefix_sums[:-1]
        )
        meets_threshold = anchor_weight >= self._needed[item_idx]
        text_idx, item_idx, start, stop = (
            column[meets_threshold] for column in (text_idx, item_idx, start, stop)
        )
        is_start = run_start_mask(item_idx) | (start >= np.roll(stop, 1))
        columns = (
            text_idx[is_start],
            item_idx[is_start],
            start[is_start],
            stop[np.roll(is_start, -1)],
        )
        return zip(*(column.tolist() for column in columns), strict=True)

    def _best_window(
        self,
        item_idx: int,
        words: TokenizedTexts,
        start: int,
        stop: int,
        best: _MatchWindow | None,
    ) -> _MatchWindow | None:
        """Return the region's best matching window, or ``best`` if none improves on it.

        Uses branch and bound: a region's evidence is an upper bound for every window in it, so a
        region is only bisected if it passes verification and exceeds the current best.
        """
        span = int(self._spans[item_idx])
        stack = [_MatchWindow((np.inf, True), start, stop)]
        while stack:
            upper_bound, start, stop = stack.pop()
            if best and upper_bound <= best.evidence:
                continue
            evidence = self._verify(item_idx, words.hashes[start:stop])
            if not evidence or best and evidence <= best.evidence:
                continue
            if stop - start <= span:
                best = _MatchWindow(evidence, start, stop)
            else:
                middle = (start + stop - span) // 2
                stack.append(_MatchWindow(evidence, middle + 1, stop))
                stack.append(_MatchWindow(evidence, start, middle + span))
        return best

    def _verify(self, item_idx: int, region: np.ndarray) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the region meets the threshold, otherwise None."""
        item_words = self._words.of(item_idx)
        thresholds = self._thresholds
        answer = (
            self._answers.of(item_idx)
            if len(self._answers.of(item_idx))
            else item_words[-CLOSING_WORDS:]
        )
        has_answer = answer.tobytes() in region.tobytes()
        min_overlap = (
            thresholds.overlap_with_answer if has_answer else thresholds.overlap
        )
        weights = self._space.rarity(item_words)
        if item_words.tobytes() in region.tobytes():
            overlap = 1.0
        elif (
            weights[np.isin(item_words, region)].sum()
            < (min_overlap - ROUNDING) * weights.sum()
        ):
            return None
        else:
            overlap = round(subsequence_overlap(item_words, weights, region), 6)
        return (overlap, has_answer) if overlap >= min_overlap else None

    def _match(
        self, item_idx: int, words: TokenizedTexts, window: _MatchWindow
    ) -> Match:
        """Build a match using the highest cosine similarity between item and window passages."""
        item_vectors = self._embed(
            self._words, *self._words.offsets[item_idx : item_idx + 2]
        )
        window_vectors = self._embed(words, window.start, window.stop)
        return Match(
            self._ids[item_idx],
            float((item_vectors @ window_vectors.T).max()),
            *window.evidence,
        )

    def _embed(self, words: TokenizedTexts, start: int, stop: int) -> np.ndarray:
        offsets = np.array([0, stop - start])
        segment = TokenizedTexts(
            words.hashes[start:stop], offsets, words.openings[start:stop]
        )
        return self._space.embed(Passages.of(segment))[0]


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, thresholds: Thresholds, block_bytes: int
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its benchmark ``matches``."""
    answer = valid_text("answer") if "answer" in benchmark.columns else F.lit("")
    items_df = benchmark.select(F.col("item_id").cast("long"), valid_text(), answer)
    items_df = items_df.toDF("item_id", "text", "answer").distinct()
    n_bytes = (
        items_df.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_blocks = -(-n_bytes // block_bytes)
    matches_df = docs.select(F.struct("*").alias("row"))
    matches_df = matches_df.withColumn("matches", F.array().cast(f"array<{MATCH}>"))
    space = fit_space(docs) if n_blocks else None
    for block_idx in range(n_blocks):
        in_block = F.pmod(F.xxhash64(*items_df.columns), F.lit(n_blocks)) == block_idx
        if block_items := items_df.filter(in_block).collect():
            # Materialize the previous block's results so only one block is in memory at a time.
            matches_df = materialize(matches_df) if block_idx else matches_df
            matches_df = _with_matches(
                matches_df, _BenchmarkBlock(block_items, space, thresholds)
            )
    return matches_df


def _with_matches(matches_df: DataFrame, block: _BenchmarkBlock) -> DataFrame:
    @F.arrow_udf(f"array<{MATCH}>")
    def find_block_matches(texts: pa.Array) -> pa.Array:
        results = [
            text_matches
            for chunk in iter_chunks(texts)
            for text_matches in block.search(chunk)
        ]
        return pa.array(results, pa.list_(MATCH_TYPE))

    all_matches = F.concat("matches", find_block_matches(valid_text("row.text")))
    return matches_df.withColumn("matches", F.sort_array(all_matches))
