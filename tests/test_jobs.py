"""End-to-end CLI tests for the batch jobs, from text input to text output."""

from pathlib import Path

import pytest

from countwise import SmoothedClassifier, cli, load_counts
from countwise.plans import classification, training
from countwise.plans.preparation import MalformedLineError
from countwise.sources.model_files import load_model
from countwise.streaming.training import open_published_models
from tests import made_up
from tests.comparing import assert_same_rows, read_output_lines

pytestmark = pytest.mark.usefixtures("spark")

TRAIN = ["a\tx\tyes", "a\ty\tyes\t", "a\ty\tyes", "b\ty\tno", "", "broken"]
HELD_OUT = ["b\ty\tyes", "b\ty\tno", "new\t\tyes"]
CLASS_COUNTS = ["CLASS\tno\t1", "CLASS\tyes\t3"]
VERDICTS = ["b\ty\tfalse", "b\ty\ttrue", "new\t\ttrue"]
TALLY = ["false\t1", "true\t2"]


@pytest.fixture
def train(tmp_path):
    return made_up.write_text(tmp_path / "train.txt", *TRAIN)


@pytest.fixture
def held_out(tmp_path):
    return made_up.write_text(tmp_path / "test.txt", *HELD_OUT)


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def run(command: str, *flags: str, **options: object) -> None:
    argv = [command, *flags]
    for name, value in options.items():
        values = value if isinstance(value, list) else [value]
        argv += [f"--{name.replace('_', '-')}", *map(str, values)]
    cli.main(argv)


def read_sorted_lines(output_dir: Path) -> list[str]:
    return sorted(read_output_lines(output_dir))


def test_five_job_pipeline_end_to_end(train, held_out, out):
    run("count-classes", source=train, output=out / "counts" / "classes")
    run("count-attributes", source=train, output=out / "counts" / "attributes")
    run("probabilities", source=out / "counts" / "*", output=out / "model")
    run("classify", source=held_out, model=out / "model", output=out / "verdicts")
    run("tally", source=out / "verdicts" / "*", output=out / "tally")
    assert read_sorted_lines(out / "counts" / "classes") == CLASS_COUNTS
    assert read_sorted_lines(out / "counts" / "attributes") == [
        "a\tattr0\tyes\t3",
        "b\tattr0\tno\t1",
        "x\tattr1\tyes\t1",
        "y\tattr1\tno\t1",
        "y\tattr1\tyes\t2",
    ]
    assert read_sorted_lines(out / "model") == [
        "CLASS\tno\t0.25",
        "CLASS\tyes\t0.75",
        "a\tattr0\tyes\t0.5",
        "b\tattr0\tno\t0.5",
        f"x\tattr1\tyes\t{1 / 6}",
        "y\tattr1\tno\t0.5",
        f"y\tattr1\tyes\t{2 / 6}",
    ]
    assert read_sorted_lines(out / "verdicts") == VERDICTS
    assert read_sorted_lines(out / "tally") == TALLY


def test_rerun_overwrites_previous_output(train, held_out, out):
    run("train", source=held_out, model=out / "model")
    run("train", source=train, model=out / "model")
    assert read_sorted_lines(out / "model" / "class_counts") == CLASS_COUNTS
    for model_path in (out / "model", out / "model" / "text"):
        run("classify", source=held_out, model=model_path, output=out / "verdicts")
        assert read_sorted_lines(out / "verdicts") == VERDICTS


def test_workflow_resumes_from_interrupted_stage(train, held_out, out, monkeypatch):
    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(classification, "classify", raise_interrupt)
        run("run", train=train, test=held_out, output=out)
    with monkeypatch.context() as patched:
        patched.setattr(training, "count_records", raise_interrupt)
        patched.setattr(training, "build_probabilities", raise_interrupt)
        run("run", train=train, test=held_out, output=out)
        assert (
            read_sorted_lines(out / "verdicts"),
            read_sorted_lines(out / "tally"),
        ) == (VERDICTS, TALLY)
        run(
            "run",
            train=train,
            test=made_up.write_text(Path(held_out), "b\ty\tno"),
            output=out,
        )
        assert read_sorted_lines(out / "tally") == ["false\t1"]
    run(
        "run",
        train=made_up.write_text(Path(train), "b\ty\tno"),
        test=held_out,
        output=out,
    )
    assert read_sorted_lines(out / "tally") == ["true\t1"]


def test_converted_lines_are_sorted_across_files(spark, tmp_path, out):
    lines = [f"{n * 37 % 101}, x,label{n}" for n in range(101)] + [
        "\U0001f600,a",
        "\uff5e,b",
    ]
    source = made_up.write_text(tmp_path / "commas.txt", *lines, "no comma")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        run("convert", source=source, output=out)
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(list(out.glob("part-*"))) > 1
    assert read_output_lines(out) == sorted(
        "\t".join(line.rsplit(",", 1)) for line in lines
    )


def test_load_quarantines_malformed_lines_or_raises_in_strict_mode(spark, train, out):
    run("load", source=train, output=out)
    with pytest.raises(MalformedLineError):
        run("load", "--strict", source=train, output=out)
    assert spark.read.parquet(str(out / "records")).count() == 4
    quarantine_df = spark.read.parquet(str(out / "quarantine")).drop("line_id")
    assert_same_rows(quarantine_df, [("blank", ""), ("one_field", "broken")])


def test_audit_evaluates_external_predictions(tmp_path, out):
    truth = ["a\tyes", "b\tno", "c\tyes", "d\tyes", "d\tno", "\tno", "\tno"]
    predicted = ["a\tyes", "b\tyes", "d\tyes", "\tno"]
    run(
        "audit",
        truth=made_up.write_text(tmp_path / "truth.txt", *truth),
        predicted=made_up.write_text(tmp_path / "predicted.txt", *predicted),
        output=out,
    )
    assert read_sorted_lines(out / "verdicts") == [
        "\ttrue",
        "a\ttrue",
        "b\tfalse",
        "c\ttrue",
        "d\tfalse",
    ]
    assert read_sorted_lines(out / "tally") == ["false\t2", "true\t3"]


def test_smoothed_model_round_trips(spark, train, out):
    run("train-smoothed", source=train, model=out, alpha=0.5)
    model_df = load_model(spark, str(out))
    assert_same_rows(
        model_df.filter("value = 'b' AND label = 'yes'"), [(0, "b", "yes", 0, 0.5 / 4)]
    )
    classifier = SmoothedClassifier(load_counts(spark, str(out)), alpha=0.5)
    assert sorted(classifier.probability_table().collect()) == sorted(
        model_df.collect()
    )


def test_predict_appends_prediction_or_replaces_label(tmp_path, out):
    entries = ["CLASS\tyes\t0.6", "CLASS\tno\t0.4", "\tattr1\tyes\t0.1"]
    underflow = [
        f"tiny\tattr{pos}\t{label}\t1E-200" for pos in (0, 1) for label in ("yes", "no")
    ]
    model_path = made_up.write_text(tmp_path / "model.txt", *entries, *underflow)
    source = made_up.write_text(
        tmp_path / "new.txt", "a\tb", "a\t", "", "tiny\ttiny\tc"
    )
    run("predict", source=source, model=model_path, output=out)
    assert read_sorted_lines(out) == ["a\t\tno", "a\tb\tyes", "tiny\ttiny\tc\t<none>"]
    run("predict", "--labeled", source=source, model=model_path, output=out)
    assert read_sorted_lines(out) == ["a\tyes", "tiny\ttiny\t<none>"]
    run("audit", truth=source, predicted=out, output=tmp_path / "audit")
    assert read_sorted_lines(tmp_path / "audit" / "tally") == ["false\t2"]


def test_position_free_training_saves_stage_snapshots(spark, train, out):
    run("train-position-free", "--snapshots", source=train, model=out)
    for stage, n_rows in {"lines": 6, "pairs": 8, "counts": 7}.items():
        assert spark.read.parquet(f"{out}/snapshots/{stage}").count() == n_rows
    assert read_output_lines(out / "classes") == ["no", "yes"]
    assert_same_rows(
        load_model(spark, str(out)).filter("value = 'x'"), [(0, "x", "yes", 1, 1 / 3)]
    )


def test_label_table_preserves_input_columns(spark, awkward_dir, out):
    table_path = f"{awkward_dir}/respondents.parquet"
    run("label-table", table=table_path, attributes=["sector", "members"], output=out)
    labeled_df = spark.read.parquet(str(out))
    assert labeled_df.columns == [
        *made_up.SCHEMAS["respondents"],
        "prediction",
        "score",
    ]
    assert_same_rows(
        labeled_df.selectExpr("label", "prediction IS NOT NULL"), [(None, True)] * 75
    )


def test_stream_train_processes_one_text_file_per_micro_batch(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    for name in ("monday.txt", "tuesday.txt"):
        made_up.write_text(input_dir / name, "a\tyes")
    run(
        "stream-train",
        source=input_dir,
        output=out,
        file_format="text",
        files_per_batch=1,
    )
    models = open_published_models(spark, str(out))
    assert [models.read(version).first().n for version in (1, 2)] == [1, 2]


def test_query_prints_and_saves_results(spark, awkward_dir, out, capsys):
    run("query", name="accuracy_ceiling", data_dir=awkward_dir, output=out, show=5)
    assert "best_accuracy" in capsys.readouterr().out
    assert spark.read.parquet(str(out)).count() == 2
    with pytest.raises(ValueError, match="choose from .*accuracy_ceiling"):
        run("query", name="misspelt", data_dir=awkward_dir)


@pytest.mark.parametrize("command", cli.JOBS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run(command, "--help")
    assert (
        exc_info.value.code == 0 and f"countwise {command}" in capsys.readouterr().out
    )
