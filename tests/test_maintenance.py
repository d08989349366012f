"""Tests that maintenance jobs are idempotent and match a full recomputation."""

from datetime import datetime

import pytest

from countwise.operators.counting import build_count_table
from countwise.operators.probabilities import fit_probabilities
from countwise.plans import maintenance
from countwise.plans.classification import load_classifier
from countwise.plans.release import release_if_better
from countwise.sources import files, releases
from tests import made_up
from tests.comparing import assert_same_rows


def test_import_and_delivery_merge_are_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "counts")
    export_path = made_up.write_text(
        tmp_path / "export.txt", "CLASS\tyes\t2", "a\tattr0\tyes\t2"
    )
    delivery_path = made_up.write_text(tmp_path / "delivery.txt", "b\tyes")
    expected = [
        (-1, "CLASS", "yes", 2, 3, "updated"),
        (0, "a", "yes", 2, 2, "unchanged"),
        (0, "b", "yes", 0, 1, "inserted"),
    ]
    for _ in range(2):
        maintenance.import_counts(spark, export_path, table_path)
        assert_same_rows(
            maintenance.merge_delivery(spark, delivery_path, table_path), expected
        )
    recomputed = fit_probabilities(
        made_up.records(spark, "a yes", "a yes", "b yes")
    ).collect()
    assert_same_rows(
        maintenance.export_model(spark, table_path, str(tmp_path / "model")), recomputed
    )


def test_later_label_fixes_override_earlier_ones(spark, tmp_path):
    lines = [(1, "a\tyes"), (1, "a\tyes"), (2, "b\tno")]
    source = made_up.write_rows(tmp_path / "in.parquet", "train_lines", lines)
    table_path, fix_log = str(tmp_path / "counts"), []

    def apply_and_verify(fixes, *expected_records):
        fix_log.extend(fixes)
        path = made_up.write_rows(
            tmp_path / f"fixes{len(fix_log)}.parquet", "label_fixes", fix_log
        )
        for _ in range(2):
            maintenance.apply_fixes(spark, source, path, table_path)
        expected = build_count_table(
            made_up.records(spark, *expected_records)
        ).collect()
        assert_same_rows(
            maintenance.open_count_table(spark, table_path).read(), expected
        )

    apply_and_verify([(1, 1, datetime(2025, 1, 1), "withdraw")], "b no")
    apply_and_verify(
        [(2, 1, datetime(2025, 1, 2), "relabel", "no")], "a no", "a no", "b no"
    )
    assert maintenance.open_count_table(spark, table_path).version == 3


def test_rescoring_writes_only_changes_and_retains_previous_model(spark, tmp_path):
    model_path = made_up.write_text(tmp_path / "model.txt", "CLASS\tyes\t1.0")
    train_path = made_up.write_text(
        tmp_path / "train.txt", *["a\tyes", "b\tno"] * 2, "a\tno", "b\tyes"
    )
    test_path = made_up.write_rows(
        tmp_path / "in.parquet", "test_lines", [(1, "a\t?"), (2, "b\t?")]
    )
    output = tmp_path / "out"
    for _ in range(2):
        changes_df = maintenance.retrain_and_rescore(
            spark, model_path, train_path, test_path, str(output)
        )
        assert_same_rows(changes_df, [(2, "yes", "no")])
    predictions = maintenance.open_prediction_table(spark, f"{output}/predictions")
    assert_same_rows(predictions.read(), [(1, "yes"), (2, "no")])
    _, update_path = sorted((output / "predictions").glob("[0-9]*/*"))
    assert spark.read.parquet(str(update_path)).count() == 1
    models = maintenance.open_models(spark, f"{output}/models")
    assert [models.read(version).count() for version in (1, 2)] == [1, 6]

    made_up.write_rows(
        tmp_path / "in.parquet", "test_lines", [(2, "b\t?"), (3, "b\t?")]
    )
    changes_df = maintenance.retrain_and_rescore(
        spark, model_path, train_path, test_path, str(output)
    )
    assert_same_rows(changes_df, [(3, None, "no")])
    predictions = maintenance.open_prediction_table(spark, f"{output}/predictions")
    assert_same_rows(predictions.read(), [(1, "yes"), (2, "no"), (3, "no")])


def run_with_commit_failure(monkeypatch, path_fragment: str, job) -> None:
    """Interrupt ``job`` just before it commits a version whose path contains ``path_fragment``."""
    original_touch = files.touch

    def touch_or_interrupt(spark, path):
        if path_fragment in path:
            raise KeyboardInterrupt
        original_touch(spark, path)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(files, "touch", touch_or_interrupt)
        job()


def test_incremental_import_counts_each_file_once(spark, tmp_path, monkeypatch):
    def import_and_get_total():
        return (
            maintenance.import_counts(spark, f"{tmp_path}/in", f"{tmp_path}/counts")
            .first()
            .n
        )

    made_up.write_text(tmp_path / "in" / "monday.txt", "CLASS\tyes\t2")
    assert import_and_get_total() == 2
    made_up.write_text(tmp_path / "in" / "tuesday.txt", "CLASS\tyes\t3")
    run_with_commit_failure(monkeypatch, "counts", import_and_get_total)
    assert (
        maintenance.open_count_table(spark, f"{tmp_path}/counts").read().first().n == 2
    )
    assert import_and_get_total() == import_and_get_total() == 5


def test_duplicate_delivery_is_ignored(spark, tmp_path):
    def ingest(*lines):
        delivery_path = made_up.write_text(tmp_path / "delivery.txt", *lines)
        merged_df = maintenance.merge_delivery(
            spark, delivery_path, str(tmp_path / "counts")
        )
        return merged_df.filter("pos = -1").first().n_after

    assert [ingest("a\tyes"), ingest("a\tyes"), ingest("b\tyes"), ingest()] == [
        1,
        1,
        2,
        2,
    ]


def test_candidate_model_is_released_only_if_more_accurate(
    spark, tmp_path, monkeypatch
):
    model_path = made_up.write_text(tmp_path / "model.txt", "CLASS\tyes\t1.0")
    test_path = made_up.write_text(
        tmp_path / "test.txt", "a\tno", "a\tno", "a\tmaybe", "a\tmaybe"
    )
    release_path = str(tmp_path / "release")

    def run_release(baseline_path: str, label: str):
        train_path = made_up.write_text(tmp_path / "train.txt", f"a\t{label}")
        return release_if_better(
            spark, train_path, test_path, baseline_path, release_path
        )

    def predict_with_released_model() -> str:
        predictions_df = load_classifier(spark, release_path).predict(
            made_up.records(spark, "a ?")
        )
        return predictions_df.first().prediction

    run_with_commit_failure(
        monkeypatch, "decisions/00000002", lambda: run_release(model_path, "no")
    )
    assert predict_with_released_model() == "yes"
    for _ in range(2):
        expected = [("stored", 1, 4, 0, False), ("fresh", 2, 4, 2, True)]
        assert_same_rows(run_release(model_path, "no"), expected)
    assert releases.open_decisions(spark, release_path).version == 2
    expected = [("stored", 2, 4, 2, True), ("fresh", 3, 4, 2, False)]
    assert_same_rows(run_release(release_path, "maybe"), expected)
    assert predict_with_released_model() == "no"
