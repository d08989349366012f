"""Tests for attribute-pair jobs: results on edge-case records and shuffle behavior."""

import math
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from countwise import queries
from countwise.operators import association
from countwise.operators.association import conditional_mutual_information, count_pairs
from countwise.operators.count_model import find_classes
from countwise.operators.dependence_models import OneDependenceClassifier
from tests.comparing import assert_same_rows, physical_plan

# Synthetic test data: variable-length and duplicate records, with nulls in every column.
TRAIN = [
    *(
        ([f"a{n % 2}", f"b{n % 3}", f"c{n % 11}"], "yes" if n % 5 else "no")
        for n in range(40)
    ),
    *[(["a0", "b0", "c0"], "no")] * 30,
    (["a0", None, "c1", "d"], "rare"),
    (["", "b1"], ""),
    (["a1"], "yes"),
    ([], "yes"),
    (None, "no"),
    (["unlabeled", "b0", "c0"], None),
]
TEST = [
    (1, ["a0", "b0", "c0"]),
    (2, ["a1", "b1", "c7", "d", "beyond"]),
    (3, ["unlabeled", "b0", "c0"]),
    (4, ["", None, "c1"]),
    (5, ["new", "new"]),
    (6, []),
    (7, None),
    *[(8, ["a0", "b0", "c6"])] * 2,
    (None, ["a1", "b2"]),
    (None, ["a0", "b1", "c4"]),
]
SOME_PAIRS_FIT, ALL_PAIRS_FIT = 3000, 10**9


@pytest.fixture(scope="module")
def train(spark):
    return spark.createDataFrame(TRAIN, "features array<string>, label string")


@pytest.fixture(scope="module")
def unseen(spark):
    return spark.createDataFrame(TEST, "id bigint, features array<string>")


def get_non_null_cells(features):
    return {cell for cell in enumerate(features or []) if cell[1] is not None}


def predict_one_dependence(record_id):
    """Return the prediction and its posterior, multiplying estimates across rows with this ID."""
    examples = [
        (get_non_null_cells(features), label)
        for features, label in TRAIN
        if label is not None
    ]
    vocabulary = set().union(*(cells for cells, _ in examples))
    labels = sorted({label for _, label in examples})

    def count(label, *required):
        return sum(
            row_label == label and cells.issuperset(required)
            for cells, row_label in examples
        )

    def count_values(cell):
        return sum(pos == cell[0] for pos, _ in vocabulary)

    def score(label):
        estimates = defaultdict(lambda: 1.0)
        for known in (
            get_non_null_cells(row) & vocabulary
            for key, row in TEST
            if key == record_id
        ):
            for a in known:
                p_parent = (count(label, a) + 1) / (
                    len(examples) + len(labels) * count_values(a)
                )
                p_children = (
                    (count(label, a, b) + 1) / (count(label, a) + count_values(b))
                    for b in known - {a}
                )
                estimates[a[0]] *= p_parent * math.prod(p_children)
        return sum(estimates.values()) or count(label) / len(examples)

    best_label = max(labels, key=score)
    return best_label, score(best_label) / sum(map(score, labels))


@pytest.mark.parametrize("budget", [0, SOME_PAIRS_FIT, ALL_PAIRS_FIT])
def test_one_dependence_handles_edge_case_records(
    train, unseen, limit_broadcasts, budget
):
    limit_broadcasts(budget)
    classifier = OneDependenceClassifier.fit(train)
    expected = [(key, *predict_one_dependence(key)) for key in dict(TEST)]
    assert_same_rows(classifier.predict(unseen, "id"), expected)
    assert_same_rows(classifier.predict(unseen.filter("id < 0"), "id"), [])


@pytest.mark.parametrize("budget", [SOME_PAIRS_FIT, ALL_PAIRS_FIT])
def test_one_dependence_sums_terms_without_extra_shuffle(
    train, unseen, limit_broadcasts, budget
):
    limit_broadcasts(budget)
    classifier = OneDependenceClassifier.fit(train)
    assert not classifier.pairs.head.isEmpty()
    assert (classifier.pairs.tail is None) == (budget == ALL_PAIRS_FIT)
    plan = physical_plan(classifier.predict(unseen, "id"))
    assert not re.search(
        r"Exchange hashpartitioning\(record.*ENSURE_REQUIREMENTS", plan
    )


@pytest.mark.parametrize("most_counters", [0, association.MOST_COUNTERS])
def test_pair_counts_are_independent_of_counter_limit(
    train, monkeypatch, most_counters
):
    monkeypatch.setattr(association, "MOST_COUNTERS", most_counters)
    counts = Counter(
        (*a, *b, label)
        for features, label in TRAIN
        if label is not None
        for a, b in combinations(sorted(get_non_null_cells(features)), 2)
    )
    assert_same_rows(count_pairs(train), [(*key, n) for key, n in counts.items()])
    classes = find_classes(train)
    pairs = {key[:-1] for key in counts}
    pivoted_rows = [
        (*pair, [float(counts[(*pair, c)]) for c in classes.labels]) for pair in pairs
    ]
    assert_same_rows(count_pairs(train, classes), pivoted_rows)


def test_count_pairs_shuffles_once(train):
    plan = physical_plan(count_pairs(train, find_classes(train)))
    assert plan.count("Exchange hashpartitioning") == 1


def information(pos_a, pos_b):
    """Return the co-occurrence count and class-conditional mutual information in bits."""
    by_position = [
        (dict(get_non_null_cells(row)), label)
        for row, label in TRAIN
        if label is not None
    ]
    rows = [
        (row[pos_a], row[pos_b], c)
        for row, c in by_position
        if pos_a in row and pos_b in row
    ]
    n_ac = Counter((a, c) for a, _, c in rows)
    n_bc = Counter((b, c) for _, b, c in rows)
    n_abc = Counter(rows)
    n_c = Counter(c for _, _, c in rows)
    bits = sum(
        math.log2(n_abc[a, b, c] * n_c[c] / (n_ac[a, c] * n_bc[b, c]))
        for a, b, c in rows
    )
    return len(rows), bits / len(rows)


def test_mutual_information_handles_edge_case_records(train):
    expected = [
        (*pair, *information(*pair))
        for pair in [(0, 1), (0, 2), (0, 3), (1, 2), (2, 3)]
    ]
    assert_same_rows(conditional_mutual_information(count_pairs(train)), expected)
    assert_same_rows(
        conditional_mutual_information(count_pairs(train.filter("label IS NULL"))), []
    )


def test_mutual_information_scans_input_once(spark, sample_dir):
    plan = physical_plan(queries.get_query("attribute_dependence")(spark, sample_dir))
    assert plan.count("FileScan") == 1
    assert "Union" not in plan and "ReusedExchange" not in plan
