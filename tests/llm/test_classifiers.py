"""Toxicity and quality classifier tests: held-out accuracy and edge cases."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countwise.llm import importance, queries
from countwise.llm.support.words import (
    tokenize_lowercase,
    hash_slots,
    tokenize_with_punctuation,
)
from countwise.llm.toxicity import fit_model
from countwise.sources.tables import create_literal_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, label int"


def generate_comment(seed: int, is_toxic: bool) -> str:
    """Generate a synthetic comment whose toxicity depends on the word order of a skip-gram."""
    first, last = ("grumble", "snark") if is_toxic else ("snark", "grumble")
    return f"{generate_text(seed, 30)} {first} filler{seed} {last} {generate_text(seed + 5000, 30)}"


def held_out(spark, data_dir: str, result_df) -> list:
    labels_df = queries.read_table(spark, data_dir, "labels")
    return result_df.join(labels_df, "doc_id").filter(queries.is_held_out()).collect()


@given(st.lists(st.text("abÉ7 _,—\n中🙂", max_size=40), max_size=5))
def test_tokens_map_one_to_one_to_hashes(texts):
    tokens = tokenize_lowercase(pa.array(["unused", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\W_]+", text.lower()) for text in texts]
    assert np.diff(tokens.offsets).tolist() == [len(words) for words in expected]
    pairs = set(zip(sum(expected, []), tokens.hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_learns_skip_gram_across_shards_with_sparse_weights(spark):
    docs_df = documents(
        spark,
        [(i, generate_comment(i, i % 4 == 0)) for i in range(600)]
        + make_edge_case_rows(),
    )
    labels = [(i, int(i % 4 == 0)) for i in range(600)]
    labels += [(None, 1), (9002, None), (0, 0), (9001, 0)]
    model = fit_model(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), shard_bytes=100_000
    )
    assert len(model.weights) < 200

    long_toxic_row = (1, f"{generate_text(1, 300)} {generate_comment(1, True)}")
    clean_rows = [(i, generate_comment(i, False)) for i in range(700, 720)] + [
        (9001, None),
        (None, ""),
    ] * 2
    test_df = documents(
        spark,
        [
            *clean_rows,
            long_toxic_row,
            *((i, generate_comment(i, True)) for i in range(800, 820)),
        ],
    )
    filtered_df = model.drop_toxic(test_df)
    assert filtered_df.columns == test_df.columns
    assert Counter(
        map(tuple, filtered_df.select("doc_id", "text").collect())
    ) == Counter(clean_rows)
    assert model.drop_toxic(documents(spark, make_edge_case_rows())).count() == len(
        make_edge_case_rows()
    )


def test_learns_rare_terms_spread_across_many_shards(spark):
    # Each of the ten synthetic toxic terms appears in 12 texts.
    toxic_terms = [f"{letter}xqgrr" for letter in "abcdefghij"]
    texts = [
        f"{generate_text(i, 30)} {toxic_terms[i % 10] if i < 120 else ''}"
        for i in range(2400)
    ]
    docs_df = documents(spark, enumerate(texts))
    labels_df = create_literal_df(
        spark, [(i, int(i < 120)) for i in range(2400)], LABEL_SCHEMA
    )
    model = fit_model(docs_df, labels_df, shard_bytes=22_000)
    test_texts = [
        f"{generate_text(5000 + i, 30)} {word}"
        for i, word in enumerate(toxic_terms + [""] * 100)
    ]
    assert (model.probabilities(pa.array(test_texts)) >= 0.5).tolist() == [
        True
    ] * 10 + [False] * 100


@pytest.mark.parametrize("labels", [[], [(9001, 0), (9004, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = documents(spark, make_edge_case_rows())
    model = fit_model(docs_df, create_literal_df(spark, labels, LABEL_SCHEMA))
    assert model.drop_toxic(docs_df).count() == len(make_edge_case_rows())
    assert model.drop_toxic(documents(spark, [])).collect() == []


def test_toxicity_is_accurate_on_held_out_documents(spark, larger_sample_dir):
    rows = held_out(
        spark, larger_sample_dir, queries.toxicity_scores(spark, larger_sample_dir)
    )
    assert np.mean([row.predicted for row in rows if row.toxic]) >= 0.8
    assert np.mean([row.predicted for row in rows if not row.toxic]) <= 0.03


def test_resampling_prefers_high_quality_held_out_documents(spark, larger_sample_dir):
    rows = held_out(
        spark, larger_sample_dir, queries.quality_sample(spark, larger_sample_dir)
    )
    assert np.mean([row.selected for row in rows if row.quality]) >= 0.9
    assert np.mean([row.selected for row in rows if not row.quality]) <= 0.3


def test_log_ratios_use_corpus_wide_counts(spark):
    def count_by_bucket(texts: list[str]) -> np.ndarray:
        return np.bincount(
            hash_slots(tokenize_with_punctuation(pa.array(texts)).grams((1,))[1], 6),
            minlength=64,
        )

    texts = [generate_text(i, 50) + "!!" * (i % 2) for i in range(60)]
    raw_df, target_df = (
        documents(spark, enumerate(corpus)) for corpus in (texts, texts[::2])
    )
    actual = importance.fit_log_ratios(
        target_df, raw_df, bucket_bits=6, prior_count=1e-9
    )
    probs = [
        counts / counts.sum()
        for counts in (count_by_bucket(texts[::2]), count_by_bucket(texts))
    ]
    assert actual == pytest.approx(np.log(probs[0] / probs[1]))


def test_samples_documents_in_proportion_to_weight(spark):
    log_ratios = np.zeros(2**8)
    log_ratios[hash_slots(tokenize_with_punctuation(pa.array(["good"])).hashes, 8)] = (
        np.log(3)
    )
    docs_df = documents(
        spark, [(i, "good" if i % 2 else "plain") for i in range(20_000)]
    )
    sampled = importance.resample(docs_df, log_ratios, 800).filter("selected").collect()
    assert len(sampled) == 800
    assert np.mean([row.doc_id % 2 for row in sampled]) == pytest.approx(0.75, abs=0.05)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_ranks_are_exact_with_ties_and_empty_target(spark, rows):
    docs_df = documents(spark, rows)
    log_ratios = importance.fit_log_ratios(documents(spark, []), docs_df)
    ranked = sorted(
        importance.resample(docs_df, log_ratios, 4).collect(), key=lambda row: row.rank
    )
    expected = [(n + 1, n < 4) for n in range(len(rows))]
    assert [(row.rank, row.selected) for row in ranked] == expected
    assert [row.score for row in ranked] == sorted(
        (row.score for row in ranked), reverse=True
    )
    assert all(row.log_weight == 0 for row in ranked)
