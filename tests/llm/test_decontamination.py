"""Test decontamination on a synthetic benchmark, and its components against reference results."""

import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countwise.llm import decontamination, queries
from countwise.llm.latent_space import COLUMNS, Passages, fit_space
from countwise.llm.support.words import tokenize_lowercase
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, table

ITEMS = [
    (number, generate_text(-number - 10**6, 15 + 25 * number)) for number in range(6)
]
CLEAN = [(i, generate_text(i, 300)) for i in range(100, 400)]
ITEM_SCHEMA = "item_id long, text string"


def hidden(doc_id: int, passage: str) -> tuple:
    return (
        doc_id,
        f"{generate_text(doc_id, 100 + doc_id)} {passage} {generate_text(doc_id + 50, 100)}",
    )


def perturb_text(text: str, interval: int) -> str:
    return " ".join(
        f"other{i}" if i % interval == 1 else w for i, w in enumerate(text.split())
    )


def test_detects_injected_items_and_keeps_clean_documents(spark):
    shuffled_text = " ".join(random.Random(0).sample(ITEMS[2][1].split(), 65))
    contaminated = [
        *(hidden(item_id, text) for item_id, text in ITEMS),
        hidden(11, "“" + ITEMS[1][1].upper().replace(" ", "!! — ")),
        hidden(13, perturb_text(ITEMS[3][1], 8)),
        (14, generate_text(14, 30_000) + " " + ITEMS[4][1]),
    ]
    clean_rows = [
        *CLEAN,
        *make_edge_case_rows(),
        hidden(20, shuffled_text),
        hidden(21, ITEMS[5][1][:100]),
    ]
    docs = documents(spark, [*contaminated, contaminated[0], *clean_rows])
    benchmark = table(spark, [*ITEMS, ITEMS[0], (7, None), (None, "?!")], ITEM_SCHEMA)
    rows = decontamination.find_contamination(docs, benchmark).collect()
    actual = Counter(
        (row.doc_id, match.item_id) for row in rows for match in row.matches
    )
    assert actual == Counter(
        (doc_id, doc_id % 10) for doc_id, _ in [*contaminated, contaminated[0]]
    )

    clean_df = decontamination.drop_contaminated(docs, benchmark, block_bytes=2000)
    assert clean_df.columns == docs.columns
    assert Counter(map(tuple, clean_df.select("doc_id", "text").collect())) == Counter(
        clean_rows
    )


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question, answer = ITEMS[2][1], "Forty two"
    paraphrase = perturb_text(question, 3)
    docs = documents(
        spark, [*CLEAN, hidden(1, f"{paraphrase}: forty-two"), hidden(2, paraphrase)]
    )
    benchmark = table(spark, [(2, question, answer)], f"{ITEM_SCHEMA}, answer string")
    (flagged,) = (
        decontamination.find_contamination(docs, benchmark)
        .filter("contaminated")
        .collect()
    )
    assert flagged.doc_id == 1 and flagged.matches[0].has_answer


def test_detects_short_items_in_prose_and_repetitive_text(spark):
    items = [
        (n, generate_text(-n - 2 * 10**6, (5, 8, 10, 15)[n % 4])) for n in range(24)
    ]
    # Synthetic noise: pad each item with repetitions of a single rare word.
    noisy_rows = [
        (100 + n, f"{f'junk{n} ' * 45}{text}{f' junk{n}' * 45}") for n, text in items
    ]
    docs = documents(
        spark, [*CLEAN[50:], *noisy_rows, *(hidden(*item) for item in items)]
    )
    rows = decontamination.find_contamination(
        docs, table(spark, items, ITEM_SCHEMA)
    ).collect()
    actual = {
        (row.doc_id, m.item_id) for row in rows for m in row.matches if m.overlap == 1
    }
    assert actual >= {(id_offset + n, n) for n, _ in items for id_offset in (0, 100)}


def test_candidate_passages_are_filtered_by_latent_similarity(spark, monkeypatch):
    docs = documents(spark, [*CLEAN, hidden(*ITEMS[2])])
    benchmark = table(spark, ITEMS, ITEM_SCHEMA)

    def get_contaminated_ids(**overrides: float) -> list[int]:
        thresholds = decontamination.Thresholds(**overrides)
        flagged_df = decontamination.find_contamination(
            docs, benchmark, thresholds
        ).filter("contaminated")
        return [row.doc_id for row in flagged_df.collect()]

    space = fit_space(docs)
    monkeypatch.setattr(decontamination, "fit_space", lambda _: space)
    assert get_contaminated_ids() == [2]
    assert get_contaminated_ids(cosine=np.inf) == []
    space = replace(space, projection=np.zeros_like(space.projection))
    assert get_contaminated_ids() == []


def test_results_match_brute_force_sliding_window_search(spark):
    def add_noise(seed: int, text: str) -> str:
        """Randomly drop words from an item and insert synthetic filler between the rest."""
        rng = random.Random(seed)
        words = [word for word in text.split() if rng.random() > 0.15]
        fillers = (
            generate_text(rng.getrandbits(30), rng.randint(0, seed % 24)) for _ in words
        )
        return " ".join(
            f"{word} {filler}" for word, filler in zip(words, fillers, strict=True)
        )

    items = [
        (n, generate_text(-n - 3 * 10**6, 6 + 5 * n), f"answer{n}") for n in range(3)
    ]
    texts = [(i, f"{add_noise(i, items[i % 3][1])} answer{i % 6}") for i in range(72)]
    docs, expected = documents(spark, texts), {}
    space = fit_space(docs)
    for doc_id, text in texts:
        for item_id, item, answer in items:
            doc_tokens, item_tokens, (answer_token,) = map(
                tokenize_lowercase(pa.array([text, item, answer])).of, range(3)
            )
            span = len(item_tokens) + 2 * (32 + len(item_tokens) // 4)
            for window in (
                doc_tokens[i : i + span]
                for i in range(max(len(doc_tokens) - span, 0) + 1)
            ):
                overlap = decontamination.subsequence_overlap(
                    item_tokens, space.rarity(item_tokens), window
                )
                if overlap >= (0.55 if answer_token in window else 0.75):
                    expected[doc_id, item_id] = max(
                        overlap, expected.get((doc_id, item_id), 0)
                    )
    benchmark = table(spark, items, f"{ITEM_SCHEMA}, answer string")
    rows = decontamination.find_contamination(docs, benchmark).collect()
    actual = {
        (row.doc_id, match.item_id): match.overlap
        for row in rows
        for match in row.matches
    }
    assert expected and actual == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("n_clean", [0, 300])
def test_detects_item_in_heavily_duplicated_documents(spark, n_clean):
    duplicates = [
        (i, f"{ITEMS[0][1]} {generate_text(1, 16)}") for i in range(1000, 3000)
    ]
    docs = documents(spark, CLEAN[:n_clean] + duplicates)
    benchmark = table(spark, ITEMS, ITEM_SCHEMA)
    assert decontamination.drop_contaminated(docs, benchmark).count() == n_clean


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark = table(spark, ITEMS, ITEM_SCHEMA)
    empty_benchmark = table(spark, [], ITEM_SCHEMA)
    assert (
        decontamination.find_contamination(documents(spark, []), benchmark).collect()
        == []
    )
    assert (
        decontamination.drop_contaminated(
            documents(spark, [(1, None)]), benchmark
        ).count()
        == 1
    )
    assert decontamination.drop_contaminated(
        documents(spark, CLEAN), empty_benchmark
    ).count() == len(CLEAN)


def test_retrieval_recalls_all_exhaustive_search_matches(spark, larger_sample_dir):
    def read_normalized_texts(table_name: str) -> dict[int, str]:
        rows = queries.read_table(spark, larger_sample_dir, table_name).collect()
        return {row[0]: re.sub(r"[\W_]+", " ", f" {row.text} ".lower()) for row in rows}

    items = read_normalized_texts("benchmark")
    texts = read_normalized_texts("documents")
    expected = {
        (d, i) for d, text in texts.items() for i, item in items.items() if item in text
    }
    rows = queries.contaminated_documents(spark, larger_sample_dir).collect()
    actual = {(row.doc_id, item) for row in rows for item in row.item_ids}
    assert len(rows) == len(texts) and expected
    assert expected <= actual and len(actual) <= 1.1 * len(expected)


def test_randomized_svd_approximates_exact_svd(spark):
    space = fit_space(documents(spark, CLEAN[:20]), rank=100, passes=3)
    passages = Passages.of(
        tokenize_lowercase(pa.array([text for _, text in CLEAN[:20]]))
    )
    matrix = passages.times(space.weights, np.eye(COLUMNS, dtype=np.float32))
    exact = np.linalg.svd(matrix, compute_uv=False)
    assert space.singular_values[:10] == pytest.approx(exact[:10], rel=0.01)


@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=8),
    st.lists(st.integers(1, 5), max_size=9),
)
def test_overlap_matches_maximum_weight_common_subsequence(item, region):
    def compute_weighted_lcs(a: list[int], b: list[int]) -> int:
        if not a or not b:
            return 0
        if a[0] == b[0]:
            return a[0] + compute_weighted_lcs(a[1:], b[1:])
        return max(compute_weighted_lcs(a[1:], b), compute_weighted_lcs(a, b[1:]))

    actual = decontamination.subsequence_overlap(
        np.array(item), np.array(item), np.array(region)
    )
    assert actual == pytest.approx(compute_weighted_lcs(item, region) / sum(item))
