"""Check that streaming results match batch results regardless of file splits or restarts."""

import os
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException

from countwise.queries import streams_sql
from countwise.sources import files
from countwise.streaming import classification, training, verification
from countwise.streaming.arrivals import LineStreamSource
from tests import made_up
from tests.brute_force import read_rows
from tests.comparing import assert_same_rows, run_sql

N_FILES = 3


def write_input_file(input_dir, index, table, rows):
    """Write an input file with a modification time ordered by index and return its source."""
    path = made_up.write_rows(input_dir / f"{index}.parquet", table, rows)
    os.utime(path, (index + 1, index + 1))
    return LineStreamSource(str(input_dir), files_per_batch=1)


@pytest.fixture
def arrivals(awkward_dir, tmp_path):
    """Return a helper that splits a table into one file per micro-batch, in arrival order."""

    def split_into_files(table):
        rows = sorted(
            read_rows(awkward_dir, table), key=lambda row: row.get("arrived_at", 0)
        )
        batch_size = len(rows) // N_FILES + 1
        for index in range(N_FILES):
            batch = [
                row.values()
                for row in rows[index * batch_size : (index + 1) * batch_size]
            ]
            source = write_input_file(tmp_path / table, index, table, batch)
        return source

    return split_into_files


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a stream runner that injects one failure just before a commit and one just after."""
    original_touch, commit_attempts = files.touch, []

    def flaky_touch(spark, path):
        commit_attempts.append(path)
        if len(commit_attempts) != 2:
            original_touch(spark, path)
        if len(commit_attempts) in (2, 3):
            raise OSError("the machine went down")

    def run(start_query):
        monkeypatch.setattr(files, "touch", flaky_touch)
        for _ in range(2):
            with pytest.raises(StreamingQueryException, match="the machine went down"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_training_recovers_from_failures(
    spark, awkward_dir, arrivals, output, run_with_stops
):
    source = arrivals("train_lines")
    run_with_stops(lambda: training.start_training(spark, source, output))
    models = training.open_published_models(spark, output)
    assert models.version == N_FILES
    assert_same_rows(
        models.read(), run_sql(streams_sql.STREAM_TRAIN_MODEL, awkward_dir)[1]
    )


def test_prequential_evaluation_recovers_from_failures(
    spark, awkward_dir, arrivals, output, run_with_stops
):
    source = arrivals("train_lines")
    run_with_stops(lambda: training.start_test_then_train(spark, source, output))
    _, expected = run_sql(streams_sql.STREAM_TEST_THEN_TRAIN, awkward_dir)
    assert_same_rows(training.open_daily_results(spark, output).read(), expected)


def test_classification_recovers_from_failures(
    spark, awkward_dir, arrivals, output, run_with_stops
):
    source = arrivals("test_lines")
    model_path = f"{awkward_dir}/model_lines.parquet"
    run_with_stops(
        lambda: classification.start_classifying(spark, source, model_path, output)
    )
    _, expected = run_sql(streams_sql.STREAM_CLASSIFY_RECORDS, awkward_dir)
    assert_same_rows(classification.open_results(spark, output).read(), expected)


def test_daily_tally_recovers_from_failures(
    spark, awkward_dir, arrivals, output, run_with_stops
):
    source = arrivals("test_lines")
    model_path = f"{awkward_dir}/model_lines.parquet"
    run_with_stops(
        lambda: classification.start_daily_tally(spark, source, model_path, output)
    )
    _, expected = run_sql(streams_sql.STREAM_DAILY_TALLY, awkward_dir)
    assert_same_rows(classification.open_daily_tally(spark, output).read(), expected)


def test_verification_recovers_from_failures(
    spark, awkward_dir, arrivals, output, run_with_stops
):
    ground_truth = arrivals("test_lines")
    predicted = arrivals("predicted_lines")
    run_with_stops(
        lambda: verification.start_verifying(spark, ground_truth, predicted, output)
    )
    _, expected = run_sql(streams_sql.STREAM_VERIFY_PREDICTIONS, awkward_dir)
    assert_same_rows(verification.verdicts(spark, output).read(), expected)
    assert spark.conf.get(verification.STATE_STORE_SETTING, None) is None


def test_stream_with_late_records_matches_batch_result(
    spark, sample_dir, tmp_path, output
):
    to_tuple = itemgetter(*made_up.SCHEMAS["train_lines"])
    rows = [to_tuple(row) for row in read_rows(sample_dir, "train_lines")]
    for index, batch in enumerate([rows[100:379], rows[379:], rows[:100]]):
        source = write_input_file(tmp_path / "inbox", index, "train_lines", batch)
        training.start_test_then_train(spark, source, output).awaitTermination()
    _, expected = run_sql(streams_sql.STREAM_TEST_THEN_TRAIN, sample_dir)
    assert_same_rows(training.open_daily_results(spark, output).read(), expected)


def test_small_batch_writes_only_changed_keys(spark, tmp_path):
    source = LineStreamSource(str(tmp_path / "texts"), "text")
    output = tmp_path / "out"
    for index, lines in enumerate([[f"{n}\tyes" for n in range(100)], ["7\tyes"]]):
        before = set(output.rglob("*.parquet"))
        made_up.write_text(tmp_path / "texts" / f"{index}.txt", *lines)
        training.start_training(spark, source, str(output)).awaitTermination()
    assert (
        spark.read.parquet(*map(str, set(output.rglob("*.parquet")) - before)).count()
        == 2
    )


def test_models_are_published_concurrently_with_classification(spark, tmp_path, output):
    def write_training_batch(version: int) -> LineStreamSource:
        rows = [(n, f"a\tv{version}") for n in range(version)]
        return write_input_file(tmp_path / "lessons", version, "train_lines", rows)

    model_dir = str(tmp_path / "training")
    training.start_training(
        spark, write_training_batch(1), model_dir
    ).awaitTermination()
    train_sources = [write_training_batch(version) for version in (2, 3)]
    test_sources = [
        write_input_file(tmp_path / "inbox", n, "test_lines", [(n, "a\t?")])
        for n in range(5)
    ]
    streams = [
        classification.start_live_classifying(
            spark, test_sources[0], model_dir, output
        ),
        training.start_training(spark, train_sources[0], model_dir),
    ]
    for stream in streams:
        stream.awaitTermination()
    results = sorted(classification.open_live_results(spark, output).read().collect())
    versions = [row.model_version for row in results]
    assert len(results) == 5 and versions == sorted(versions)
    assert [row.prediction for row in results] == [
        f"v{version}" for version in versions
    ]


def test_each_batch_is_classified_with_latest_model(spark, tmp_path, output):
    model_dir = str(tmp_path / "training")
    train_source = LineStreamSource(str(tmp_path / "texts"), "text")
    with pytest.raises(FileNotFoundError):
        classification.start_live_classifying(
            spark, LineStreamSource(str(tmp_path)), model_dir, output
        )
    for index, train_lines in enumerate([["a\tyes"], ["a\tno", "a\tno"]]):
        made_up.write_text(tmp_path / "texts" / f"{index}.txt", *train_lines)
        training.start_training(spark, train_source, model_dir).awaitTermination()
        test_source = write_input_file(
            tmp_path / "inbox", index, "test_lines", [(index, "a\tno")]
        )
        classification.start_live_classifying(
            spark, test_source, model_dir, output
        ).awaitTermination()
    expected = [(0, "no", "yes", False, 1), (1, "no", "no", True, 2)]
    assert_same_rows(classification.open_live_results(spark, output).read(), expected)
