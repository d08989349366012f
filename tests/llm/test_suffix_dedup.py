"""Test substring dedup against brute-force window counts, and the BWT against suffix sorting."""

import os
import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countwise.llm import bwt, fragments
from countwise.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

TEXT = st.lists(st.sampled_from([0, 97, 255]), max_size=30).map(bytes)
TEXTS = st.lists(TEXT, min_size=1, max_size=4)


def build_bwt(texts: list[bytes]) -> bwt.BwtShard:
    offsets = np.array([0, *accumulate(map(len, texts))])
    return bwt.build_transform(np.frombuffer(b"".join(texts), np.uint8), offsets)


def dedup_brute_force(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                removed[i : i + window] = True
        n_spans = sum(is_removed for is_removed, _ in groupby(removed.tolist()))
        results[
            doc_id,
            len(text),
            n_spans,
            np.frombuffer(text, np.uint8)[~removed].tobytes(),
        ] += 1
    return results


def dedup_with_spark(spark, rows: list[tuple], **options) -> Counter:
    results = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, len(row.spans), bytes(row.kept)) for row in results
    )


@given(TEXTS)
@settings(deadline=None)
def test_bwt_lists_byte_preceding_each_sorted_suffix(texts):
    suffixes = sorted(
        (t[i:], n, i) for n, t in enumerate(texts) for i in range(len(t) + 1)
    )
    assert build_bwt(texts).preceding.tolist() == [
        i and texts[n][i - 1] for _, n, i in suffixes
    ]


@given(st.lists(TEXTS, min_size=1, max_size=4), st.integers(1, 21))
@settings(deadline=None, max_examples=200)
def test_merge_sorts_suffixes_and_bounds_common_prefix_lengths(shards, depth):
    texts = [text for shard in shards for text in shard]
    merged = bwt.merge_transforms([build_bwt(shard) for shard in shards], depth)
    prefixes = [
        texts[n][i : i + depth] for n, i in zip(merged.text, merged.offset, strict=True)
    ]
    assert prefixes == sorted(
        t[i : i + depth] for t in texts for i in range(len(t) + 1)
    )
    for row in range(1, len(prefixes)):
        lcp_length = len(os.path.commonprefix(prefixes[row - 1 : row + 1]))
        assert lcp_length / 2 <= merged.common_prefix[row] <= lcp_length
        assert (merged.common_prefix[row] == depth) == (lcp_length == depth)


@given(
    st.lists(st.builds(bytes.__mul__, TEXT, st.integers(1, 9)), min_size=1),
    st.integers(1, 20),
)
@settings(deadline=None)
def test_fragments_cover_each_window_once_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    batch = pa.record_batch(
        {"key": range(len(texts)), "copies": [1] * len(texts), "data": texts}
    )
    covered, anchors = [], {}
    for metadata in fragments._describe_batches(20, anchor_bytes, [batch]):
        for key, copies, start, size, overhang, anchor, *_ in zip(
            *metadata.to_pydict().values()
        ):
            assert overhang == (copies - 1) * (size - 19)
            for i in range(start, start + size + overhang - 19):
                assert anchors.setdefault(texts[key][i : i + 20], anchor) == anchor
                covered.append((key, i))
    assert covered == [
        (key, i) for key, text in enumerate(texts) for i in range(len(text) - 19)
    ]


def test_removes_all_long_duplicate_substrings_and_keeps_short_ones(spark):
    passage = generate_text(1, 200).replace("ñé", "ny")
    rows = [
        *make_edge_case_rows(),
        (1, f"<{passage[:400]}>"),
        (2, f"({passage[:400]})"),
        (3, f"<{passage[500:899]}>"),
        (4, f"({passage[500:899]})"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "né" * 3000),
        (8, generate_text(8, 120) + " | " + generate_text(8, 120)),
        *((20 + n, (f"w{n:02} " * 100 + "end\n") * 2) for n in range(40)),
        (9, generate_text(9004, 30_000)[100_000:140_000]),
    ]
    assert dedup_with_spark(spark, rows) == dedup_brute_force(rows, 400)


@pytest.mark.parametrize(("window", "bucket_bytes"), [(40, 2000), (7, 1 << 20)])
def test_skewed_anchors_are_split_without_missing_duplicates(
    spark, window, bucket_bytes
):
    rng = random.Random(0)
    shared_text = generate_text(2, 9)

    def make_noise() -> str:
        return "".join(rng.choices("abcd", k=rng.randrange(50)))

    rows = [
        (i, make_noise() + shared_text[rng.randrange(20) :] + make_noise())
        for i in range(200)
    ]
    actual = dedup_with_spark(spark, rows, window=window, bucket_bytes=bucket_bytes)
    assert actual == dedup_brute_force(rows, window)


def test_empty_input_returns_no_rows(spark):
    assert not dedup_with_spark(spark, [])
