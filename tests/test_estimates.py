"""Tests that approximate queries meet their error bounds and held-out accuracy targets."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from countwise.operators.records import cells
from countwise.operators.sketches import (
    CountSketch,
    estimate_model_size,
    find_frequent_words,
)
from countwise.plans import variants as jobs
from countwise.queries import evaluation, inputs, training, variants
from countwise.queries.classification_sql import TRAIN_CLASSIFY_TALLY
from tests import made_up
from tests.brute_force import Record, SmoothedModel, read_records, read_rows
from tests.comparing import assert_same_rows, run_sql


@pytest.fixture(params=["awkward_dir", "larger_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def long_tail(spark):
    """Return 90,000 words: a third are ``the``, 0.6% are ``often``, and all others occur once."""
    word = F.expr(
        "CASE WHEN id % 3 = 0 THEN 'the' WHEN id < 810 THEN 'often' ELSE string(id) END"
    )
    return spark.range(90_000).select(
        F.array(word).alias("features"), F.lit("a").alias("label")
    )


def word_counts(records):
    return Counter(
        (word, record.label) for record in records for word in record.features
    )


def test_approx_model_size_is_within_tolerance(spark, data_dir):
    by_pos = defaultdict(list)
    for record in read_records(data_dir, "train_lines"):
        for pos, value in record.cells:
            by_pos[pos].append((value, record.label))
    rows = training.approx_model_size(spark, data_dir).collect()
    assert {row.pos: row.n_cells for row in rows} == {
        pos: len(by_pos[pos]) for pos in by_pos
    }
    for row in rows:
        assert row.n_values == pytest.approx(
            len(dict(by_pos[row.pos])), rel=0.05, abs=2
        )
        assert row.n_likelihoods == pytest.approx(
            len(set(by_pos[row.pos])), rel=0.05, abs=2
        )


def test_model_size_when_cardinality_exceeds_sketch_registers(long_tail):
    assert estimate_model_size(long_tail).first().n_values == pytest.approx(
        59_462, rel=0.05
    )


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(long_tail):
    estimates = {
        row.value: row.n_estimate
        for row in find_frequent_words(long_tail, 0.005, 0.001).collect()
    }
    assert estimates == pytest.approx({"the": 30_000, "often": 540}, abs=90)


def test_merging_saved_sketch_matches_sketch_of_combined_input(
    spark, awkward_dir, tmp_path
):
    messages_df = inputs.read_messages(spark, awkward_dir)
    train_sketch, test_sketch, full_sketch = (
        CountSketch.build(df, error=0.1, confidence=0.9)
        for df in (*inputs.split_train_test(messages_df), messages_df)
    )
    jobs.save_sketch(train_sketch, str(tmp_path))
    merged = jobs.load_sketch(spark, str(tmp_path)).merge(test_sketch)
    assert_same_rows(merged.counters, full_sketch.counters.collect())
    assert merged.counters.count() <= merged.depth * merged.width
    with pytest.raises(ValueError, match="same depth and width"):
        merged.merge(CountSketch.build(messages_df, error=0.2, confidence=0.9))


def test_sketch_with_hash_collisions_never_underestimates(spark, awkward_dir):
    messages_df = inputs.read_messages(spark, awkward_dir)
    counts = word_counts(read_records(awkward_dir, "token_lines"))
    rows = (
        CountSketch.build(messages_df, 0.5, 0.9)
        .estimate(cells(messages_df, "label"))
        .collect()
    )
    assert all(row.n_estimate >= counts[row.value, row.label] for row in rows)


def test_sampled_accuracy_is_within_error_bounds(spark, data_dir):
    tally = Counter(dict(run_sql(TRAIN_CLASSIFY_TALLY, data_dir)[1]))
    n_test, n_sampled, accuracy, std_error = evaluation.sampled_accuracy(
        spark, data_dir
    ).first()
    assert n_test == tally.total()
    assert abs(n_sampled - n_test / 10) <= 1.5 * math.sqrt(n_test)
    assert abs(accuracy - tally[True] / n_test) <= 2.5 / math.sqrt(n_sampled)
    assert std_error == pytest.approx(math.sqrt(accuracy * (1 - accuracy) / n_sampled))


def test_hashed_model_stores_fixed_buckets_instead_of_words(spark, long_tail, tmp_path):
    jobs.train_hashed(long_tail, str(tmp_path), n_buckets=16, alpha=1)
    stored_rows = (
        spark.read.parquet(str(tmp_path / "counts")).filter("pos >= 0").collect()
    )
    assert sorted(int(row.value) for row in stored_rows) == list(range(16))


def test_logistic_regression_is_at_least_as_accurate_as_naive_bayes(
    spark, larger_sample_dir
):
    naive_bayes = SmoothedModel(read_records(larger_sample_dir, "train_lines"))
    held_out = read_records(larger_sample_dir, "test_lines")
    rows = variants.discriminative_baseline(spark, larger_sample_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(record.id, record.label) for record in held_out]
    )
    assert sum(row.prediction == row.label for row in rows) >= naive_bayes.n_right(
        held_out
    )


def test_saved_logistic_regression_handles_unseen_and_ragged_records(spark, tmp_path):
    model_path = str(tmp_path / "model")
    jobs.train_logistic(
        made_up.records(spark, *["a x yes"] * 40, *["b  no"] * 30), model_path
    )
    held_out_df = made_up.records(spark, "a x ?", "b ?", "b  extra ?", "new new ?")
    classifier = jobs.load_logistic(held_out_df.sparkSession, model_path)
    predictions_df = classifier.predict(held_out_df).select("line_id", "prediction")
    assert_same_rows(predictions_df, enumerate(["yes", "no", "no", "yes"]))
