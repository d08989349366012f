"""Tests for training and scoring on examples small enough to verify by hand."""

import math

import pytest
from pyspark.sql import functions as F

from countwise import (
    ProductClassifier,
    SmoothedClassifier,
    fit_smoothed,
    load_classifier,
)
from countwise.functions import formulas
from countwise.operators import count_model
from countwise.operators.counting import build_word_count_table
from countwise.operators.evaluation import mark_correct, tally
from countwise.operators.long_form import LongFormClassifier
from countwise.operators.long_smoothed import LongFormSmoothedClassifier
from countwise.operators.probabilities import fit_probabilities, compute_word_rates
from countwise.operators.validation import leave_one_out
from countwise.plans.training import save_smoothed
from tests import brute_force, made_up
from tests.comparing import assert_same_rows

TRAIN = [
    *["low high buy", "low low buy", "high low skip"] * 2,
    "high high buy",
    "mid low skip",
]
HELD_OUT = [
    "low high buy",
    "high low skip",
    "high low buy",
    "mid low skip",
    "new new buy",
]


@pytest.fixture(scope="module")
def train(spark):
    return made_up.records(spark, *TRAIN)


@pytest.fixture(scope="module")
def held_out(spark):
    return made_up.records(spark, *HELD_OUT)


@pytest.fixture(scope="module")
def plain(train):
    return ProductClassifier.fit(train)


def predictions(predicted):
    return [row.prediction for row in sorted(predicted.collect())]


def test_likelihoods_are_normalized_by_class_cell_count(train):
    expected = [
        (-1, "CLASS", "buy", 5, 5 / 8),
        (-1, "CLASS", "skip", 3, 3 / 8),
        (0, "high", "buy", 1, 1 / 10),
        (0, "low", "buy", 4, 4 / 10),
        (1, "high", "buy", 3, 3 / 10),
        (1, "low", "buy", 2, 2 / 10),
        (0, "high", "skip", 2, 2 / 6),
        (0, "mid", "skip", 1, 1 / 6),
        (1, "low", "skip", 3, 3 / 6),
    ]
    assert_same_rows(fit_probabilities(train), expected)


def test_word_rates_ignore_position_and_can_exceed_one(train):
    expected = [
        (-1, "CLASS", "buy", 5, 5 / 8),
        (-1, "CLASS", "skip", 3, 3 / 8),
        (0, "high", "buy", 4, 4 / 5),
        (0, "low", "buy", 6, 6 / 5),
        (0, "high", "skip", 2, 2 / 3),
        (0, "low", "skip", 3, 3 / 3),
        (0, "mid", "skip", 1, 1 / 3),
    ]
    assert_same_rows(compute_word_rates(build_word_count_table(train)), expected)


def test_product_rule_skips_unseen_values_per_class(plain, held_out):
    expected = [
        (0, "buy", 0.075, 0),
        (0, "skip", 0.375, 2),
        (1, "buy", 0.0125, 0),
        (1, "skip", 0.0625, 0),
        (2, "buy", 0.0125, 0),
        (2, "skip", 0.0625, 0),
        (3, "buy", 0.125, 1),
        (3, "skip", 0.03125, 0),
        (4, "buy", 0.625, 2),
        (4, "skip", 0.375, 2),
    ]
    assert_same_rows(plain.class_scores(held_out).drop("features", "label"), expected)


def test_product_rule_predictions_and_accuracy_counts(plain, held_out):
    predicted = plain.predict(held_out)
    assert predicted.columns == [*held_out.columns, "prediction", "score"]
    assert predictions(predicted) == ["skip", "skip", "skip", "buy", "buy"]
    assert_same_rows(tally(mark_correct(predicted), "correct"), [(True, 2), (False, 3)])


def test_smoothing_penalizes_unseen_values(plain, held_out):
    predicted = SmoothedClassifier(plain.model).predict(held_out.drop("label"))
    assert predicted.columns == ["line_id", "features", "prediction", "posterior"]
    assert predictions(predicted) == ["buy", "skip", "skip", "skip", "buy"]


def test_predict_preserves_extra_columns_with_common_names(
    plain, held_out, limit_broadcasts
):
    limit_broadcasts(1)
    extra = {
        name: F.lit(name)
        for name in ("k", "i", "pos", "value", "entry", "weight", "counts")
    }
    predicted = plain.predict(held_out.withColumns(extra))
    assert predictions(predicted) == ["skip", "skip", "skip", "buy", "buy"]
    assert_same_rows(predicted.select(*extra).distinct(), [tuple(extra)])


@pytest.mark.parametrize("alpha", [0, -1, math.nan])
def test_smoothing_alpha_must_be_positive(plain, alpha):
    with pytest.raises(ValueError, match="above zero"):
        SmoothedClassifier(plain.model, alpha)


@pytest.mark.parametrize(("width", "prediction"), [(1, "a"), (148, "a"), (149, None)])
def test_ties_resolve_to_smallest_label_unless_product_underflows(
    spark, width, prediction
):
    records = made_up.records(spark, "v " * width + "b", "v " * width + "a")
    predicted = ProductClassifier.fit(records).predict_wide(records, "line_id").first()
    assert (predicted.prediction, predicted.stable_prediction) == (prediction, "a")
    assert predicted.log_score == pytest.approx(math.log(0.5) - width * math.log(width))


@pytest.mark.parametrize("width", [20, 60])
def test_score_exactly_matches_product_in_position_order(spark, width):
    texts = [
        " ".join(str(row % (pos + 2)) for pos in range(width)) + " a"
        for row in range(37)
    ]
    expected = 1.0
    for pos in range(width):
        expected *= len(range(0, 37, pos + 2)) / (37 * width)
    classifier = ProductClassifier.fit(made_up.records(spark, *texts))
    assert (
        classifier.predict(made_up.records(spark, texts[0])).first().score == expected
    )


def test_leave_one_out_excludes_class_with_no_remaining_records(spark):
    records = made_up.records(spark, "x only", "x other", "y other")
    assert predictions(leave_one_out(records))[0] == "other"
    assert predictions(leave_one_out(made_up.records(spark, "x only"))) == [None]


def test_scoring_when_class_count_exceeds_unroll_limit(spark):
    n_classes = formulas.MOST_WRITTEN_OUT + 12
    records = made_up.records(
        spark, *(f"{n % 7} {n % 20} class{n % n_classes}" for n in range(200))
    )
    rows = [brute_force.Record(*row) for row in records.collect()]
    model = brute_force.SmoothedModel(rows)
    expected = [(row.id, *brute_force.decision(model.log_scores(row))) for row in rows]
    predicted = SmoothedClassifier.fit(records).predict(records)
    assert_same_rows(predicted.drop("features", "label"), expected)


def test_product_rule_supports_over_ten_thousand_labels(spark):
    labels = spark.range(10_003).selectExpr("least(id, 10000) AS n")
    records = labels.selectExpr(
        "array(string(n)) AS features", "format_string('%05d', n) AS label"
    )
    test_df = made_up.records(spark, "10000 ?", "5 ?", "unseen ?")
    predicted = (
        ProductClassifier.fit(records).predict(test_df).select("prediction", "score")
    )
    assert predicted.collect() == [("10000", 3 / 10_003)] * 3


def test_long_form_scores_exactly_match_wide_form(train, monkeypatch):
    def fit_and_score():
        classifier = ProductClassifier.fit(train)
        tables = classifier.predict(train), classifier.class_scores(train)
        return type(classifier), [
            sorted(map(repr, table.collect())) for table in tables
        ]

    wide_form_results = fit_and_score()
    monkeypatch.setattr(count_model, "MOST_POSITIONS", 1)
    assert fit_and_score() == (LongFormClassifier, wide_form_results[1])


def test_smoothing_supports_over_ten_thousand_labels(spark):
    labels = spark.range(10_003).selectExpr("id", "least(id, 10000) AS n")
    records = labels.selectExpr(
        "id", "array(string(n)) features", "lpad(n, 5, '0') label"
    )
    test_df = made_up.records(spark, "10000 ?", "5 ?", "unseen ?")
    model = brute_force.SmoothedModel(
        [brute_force.Record(*row) for row in records.collect()]
    )
    rows = [brute_force.Record(*row) for row in test_df.collect()]
    expected = [(row.id, *brute_force.decision(model.log_scores(row))) for row in rows]
    assert_same_rows(
        fit_smoothed(records).predict(test_df).drop("features", "label"), expected
    )


def test_smoothed_long_form_matches_wide_form(
    spark, train, held_out, monkeypatch, tmp_path
):
    records = train.union(
        made_up.records(spark, "odd low twin", "odd low clone", "a b c d wide")
    )
    features_sql = (
        "array(NULL, array(), array(NULL, 'low'), array('odd', 'low', 'c', NULL, 'e'))"
    )
    edge_cases = spark.range(1).selectExpr("-1", f"explode({features_sql})", "NULL")
    test_df = held_out.union(edge_cases).union(edge_cases)
    wide_form = SmoothedClassifier.fit(records, 0.01)
    monkeypatch.setattr(count_model, "MOST_POSITIONS", 1)
    saved_df = save_smoothed(fit_smoothed(records, 0.01), str(tmp_path))
    loaded = load_classifier(spark, str(tmp_path))
    assert isinstance(loaded, LongFormSmoothedClassifier)
    assert_same_rows(saved_df, wide_form.probability_table().collect())
    for method in ("predict", "posteriors"):
        actual, expected = (
            getattr(classifier, method)(test_df).withColumn(
                "features", F.to_json("features")
            )
            for classifier in (loaded, wide_form)
        )
        assert actual.dtypes == expected.dtypes
        assert_same_rows(actual, expected.collect())
