"""Tests for output sort order, saved model types, class lists and scratch table cleanup."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from countwise import SmoothedClassifier, load_classifier
from countwise.operators.boosting import BoostedClassifier
from countwise.operators.hidden_labels import fit_semi_supervised
from countwise.plans import classification, training, variants, workflow
from countwise.sources.scratch import ScratchTables, get_checkpoint_dir
from tests import made_up
from tests.comparing import read_output_lines

COALESCE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.enabled"
NINE_RECORDS = [f"{n} {'ab'[n % 2]} {['no', 'yes'][n % 2]}" for n in range(9)]


@pytest.fixture
def several_parts(spark):
    spark.conf.set(COALESCE_PARTITIONS_SETTING, False)
    yield
    spark.conf.unset(COALESCE_PARTITIONS_SETTING)


def list_scratch_tables(spark) -> set[Path]:
    return set(Path(urlparse(get_checkpoint_dir(spark)).path).glob("step-*"))


def test_keys_are_globally_sorted_across_part_files(spark, tmp_path, several_parts):
    lines = ["\t".join([f"v{n % 7}", *"z" * (n % 12), f"c{n % 5}"]) for n in range(200)]
    source = made_up.write_text(tmp_path / "records.txt", *lines)
    output = tmp_path / "out"
    workflow.train_classify_tally(spark, source, source, str(output), ordered=True)
    for name in ("class_counts", "attribute_counts", "verdicts", "tally"):
        keys = [line.rsplit("\t", 1)[0] for line in read_output_lines(output / name)]
        assert keys == sorted(keys) and len(list((output / name).glob("part-*"))) > 1


def test_saved_model_uses_its_scoring_rule_or_is_rejected(spark, tmp_path):
    source = made_up.write_text(tmp_path / "records.txt", "x\tdog\tA", "dog\tx\tB")
    model_path = str(tmp_path / "model")
    training.train_smoothed(spark, source, model_path, alpha=0.25)
    loaded = load_classifier(spark, model_path)
    assert isinstance(loaded, SmoothedClassifier) and loaded.alpha == 0.25
    training.train_position_free(spark, source, model_path)
    with pytest.raises(ValueError, match="position-free"):
        classification.classify(spark, source, model_path, str(tmp_path / "verdicts"))


def test_class_list_defines_candidates_and_breaks_ties(spark, tmp_path):
    priors = ["CLASS\ta\t0.25", "CLASS\tb\t0.25", "CLASS\tunlisted\t0.5"]
    classes = [
        "CLASS\tunlisted\t0",
        "CLASS\tnew\t1",
        "CLASS\tb\t1",
        "CLASS\ta\t9",
        "CLASS\tb\t1",
    ]
    texts = {"test": ["x\tb"], "model": priors, "classes": classes}
    paths = [
        made_up.write_text(tmp_path / name, *lines) for name, lines in texts.items()
    ]
    classification.classify_listed(spark, *paths, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out" / "verdicts") == ["x\ttrue"]
    assert read_output_lines(tmp_path / "out" / "without_prior") == ["new"]


def test_logistic_regression_fits_small_dataset_and_overwrites_saved_model(
    spark, tmp_path
):
    records = made_up.records(spark, *NINE_RECORDS)
    model_path = str(tmp_path / "model")
    variants.train_logistic(
        made_up.records(spark, "0 a other", "1 b another"), model_path
    )
    variants.train_logistic(records, model_path)
    predicted = variants.load_logistic(spark, model_path).predict(records).collect()
    assert [row.prediction for row in predicted] == [row.label for row in predicted]


@pytest.mark.parametrize("fit", [fit_semi_supervised, BoostedClassifier.fit])
def test_iterative_training_retains_only_final_scratch_table(spark, fit):
    records = made_up.records(spark, *NINE_RECORDS, "0 a yes")
    before = list_scratch_tables(spark)
    classifier = fit(records, 3)
    assert len(list_scratch_tables(spark) - before) == 1
    assert classifier.predict(records).dropna().count() == 10


def test_scratch_cleanup_deletes_only_owned_tables(spark):
    external_df = ScratchTables().write(spark.range(3))
    before = list_scratch_tables(spark)
    with ScratchTables() as scratch:
        scratch.write(external_df)
        scratch.release(external_df)
    assert list_scratch_tables(spark) == before and external_df.count() == 3
