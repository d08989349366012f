"""Test SimHash clustering against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import pytest
import xxhash

from countwise.llm import simhash
from countwise.llm.support.components import connected_components
from countwise.sources.scratch import ScratchTables
from countwise.sources.tables import create_literal_df
from tests.comparing import physical_plan
from tests.llm.corpus import documents, nulls_last, make_edge_case_rows, generate_text

ROWS = [
    *make_edge_case_rows(),
    *((i, f"{generate_text(i % 5, 400)} {generate_text(i, i % 7)}") for i in range(40)),
    *((i, generate_text(i, 30)) for i in range(40, 60)),
    (60, "One"),
    (61, "one  TWO"),
    (62, "ONE two"),
]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints: set[int], distance: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for fp in fingerprints:
        neighbors = {
            other
            for other in fingerprints
            if ((fp ^ other) % 2**64).bit_count() <= distance
        }
        connected = [group for group in groups if group & neighbors]
        groups = [group for group in groups if group not in connected] + [
            {fp}.union(*connected)
        ]
    return groups


def expected_rows() -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in ROWS]
    return [
        (
            doc_id,
            fp,
            min((i for i, other in doc_fingerprints if other in group), key=nulls_last),
        )
        for group in reference_clusters({fp for _, fp in doc_fingerprints}, 3)
        for doc_id, fp in doc_fingerprints
        if fp in group
    ]


def test_fingerprints_and_groups_match_brute_force(spark):
    actual = simhash.find_near_duplicate_groups(documents(spark, ROWS)).collect()
    assert Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in actual
    ) == Counter(expected_rows())


def test_dedup_keeps_one_full_row_per_group(spark):
    docs = documents(spark, ROWS)
    deduped_df = simhash.drop_near_duplicates(docs)
    canonical_ids = {fp: canonical_id for _, fp, canonical_id in expected_rows()}
    expected = Counter(
        canonical_ids[min(group)] for group in reference_clusters(set(canonical_ids), 3)
    )
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == expected
    assert physical_plan(deduped_df).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize(("distance", "crowd"), [(3, 1024), (3, 12), (5, 40)])
def test_skewed_signature_buckets_preserve_connectivity(spark, distance, crowd):
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(3)]
    for i in range(300):
        flipped_bits = rng.sample(
            range(64 if i % 3 == 0 else 20), rng.randint(1, distance + 2)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = {fp - 2**63 for fp in fingerprints}
    df = create_literal_df(
        spark, [(fp,) for fp in signed_fingerprints], "fingerprint long"
    )
    with ScratchTables() as scratch:
        edges = simhash.build_similarity_edges(df, distance, crowd, scratch)
        roots = dict(connected_components(edges, scratch).collect())
    groups = reference_clusters(signed_fingerprints, distance)
    assert roots == {fp: min(group) for group in groups for fp in group - {min(group)}}


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
