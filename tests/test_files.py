"""Tests for reading and writing lines, counts and models, including overwrite protection."""

import gzip
import re

import pytest
from pyspark.sql import functions as F

from countwise.layout import PROBABILITY_SCHEMA
from countwise.sources import files, model_files
from countwise.sources.lines import read_lines, write_lines
from countwise.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    cached,
    new_scratch_path,
    get_checkpoint_dir,
)
from countwise.sources.tables import create_literal_df, write_table
from tests import made_up
from tests.comparing import assert_same_rows, read_output_lines


def test_read_lines_supports_files_directories_globs_gzip_and_parquet(spark, tmp_path):
    made_up.write_text(tmp_path / "folder" / "one.txt", "in folder")
    made_up.write_text(tmp_path / "day1.log", "in glob", "in glob")
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"packed\r\n"))
    paths = [
        made_up.write_text(tmp_path / "file.txt", "in file"),
        made_up.write_rows(
            tmp_path / "table.parquet", "comma_lines", [(1, "in table")]
        ),
        *(str(tmp_path / name) for name in ("folder", "day*.log", "packed.gz")),
    ]
    actual = sorted(row.line for row in read_lines(spark, paths).collect())
    assert actual == [
        "in file",
        "in folder",
        "in glob",
        "in glob",
        "in table",
        "packed",
    ]


def test_lines_round_trip_unchanged(spark, tmp_path):
    lines = [
        "\ufeffopens the file",
        ' "quoted", padded ',
        "a\t\tb\t",
        "\ufeffagain",
        "\\N",
    ]
    write_lines(made_up.lines(spark, *lines), str(tmp_path))
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == lines


def test_model_round_trip_preserves_doubles_in_both_formats(spark, tmp_path):
    rows = [
        (-1, "CLASS", "CLASS", 3, 1 / 3),
        (0, "CLASS", "CLASS", 2**40, 1.5e-4),
        (11, "", " ", 1, 5e-324),
        (2, "attr2", "é", 1, 1.0),
    ]
    model_files.save_model(
        create_literal_df(spark, rows, PROBABILITY_SCHEMA), str(tmp_path)
    )
    assert sorted(model_files.load_model(spark, str(tmp_path)).collect()) == sorted(
        rows
    )
    text_rows = model_files.load_model(spark, str(tmp_path / "text")).collect()
    assert sorted(text_rows) == sorted((*row[:3], row[4]) for row in rows)
    assert "CLASS\tattr0\tCLASS\t1.5E-4" in read_output_lines(tmp_path / "text")


def test_load_model_keeps_last_valid_probability_per_key_across_files(spark, tmp_path):
    # Synthetic model entries, some intentionally invalid.
    made_up.write_text(
        tmp_path / "a.txt", "CLASS\tx\t0.1", "CLASS\ty\t0.3", "CLASS\ty\t0.2"
    )
    invalid_lines = ["CLASS\tx\tNaN", "CLASS\ty\t1.7"] * 5
    made_up.write_text(tmp_path / "b.txt", "CLASS\tx\t0.4\t", *invalid_lines)
    expected = [(-1, "CLASS", "x", 0.4), (-1, "CLASS", "y", 0.2)]
    assert_same_rows(model_files.load_model(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("value", ["a\tb", "a\nb", "a\rb", None])
def test_format_entries_rejects_delimiters_and_nulls(spark, value):
    model_df = create_literal_df(spark, [(0, value, "x", 1, 1.0)], PROBABILITY_SCHEMA)
    with pytest.raises(Exception, match="cannot be written as text"):
        model_files.format_entries(model_df, "p").collect()


@pytest.mark.parametrize("write", [write_lines, write_table])
@pytest.mark.parametrize("name", ["notes.txt", "_notes", "part-time.txt"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write, name):
    existing_file = made_up.write_text(tmp_path / name, "keep me")
    for output_path in (existing_file, str(tmp_path)):
        with pytest.raises(FileExistsError, match="other than earlier job output"):
            write(made_up.lines(spark, "new"), output_path)
    assert (tmp_path / name).read_text() == "keep me\n"


def test_write_refuses_to_overwrite_its_input(spark, tmp_path):
    write_lines(made_up.lines(spark, "old"), str(tmp_path))
    with pytest.raises(FileExistsError, match="both input and output"):
        write_lines(read_lines(spark, str(tmp_path)), str(tmp_path))
    assert read_output_lines(tmp_path) == ["old"]


def test_overwritten_output_is_archived_and_hidden_from_readers(spark, tmp_path):
    for text in ("first", "second", "third"):
        write_lines(made_up.lines(spark, text), str(tmp_path / "text"))
        table_df = write_table(made_up.lines(spark, text), str(tmp_path / "table"))
    for df in (
        table_df,
        *(read_lines(spark, f"{tmp_path}/{path}") for path in ("text", "text/*")),
    ):
        assert [row.line for row in df.collect()] == ["third"]
    archive_dir = tmp_path / "text" / files.EARLIER_OUTPUT
    assert [read_output_lines(archive_dir / version) for version in "01"] == [
        ["first"],
        ["second"],
    ]


def test_failed_rerun_preserves_old_output_and_retry_ignores_partial_files(
    spark, tmp_path
):
    write_lines(made_up.lines(spark, "old"), str(tmp_path))
    with pytest.raises(Exception, match="stopped on purpose"):
        error_expr = F.raise_error("stopped on purpose").cast("string")
        write_lines(spark.range(1).select(error_expr.alias("line")), str(tmp_path))
    assert read_output_lines(tmp_path / files.EARLIER_OUTPUT / "0") == ["old"]
    made_up.write_text(
        tmp_path / "_temporary/0/task_0/part-00000-c000.txt", "unfinished"
    )
    write_lines(made_up.lines(spark, "new"), str(tmp_path))
    assert read_output_lines(tmp_path) == ["new"]


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    fingerprints = set()
    for name, text in [("a.txt", "first"), ("b.txt", "second"), ("a.txt", "rewritten")]:
        made_up.write_text(tmp_path / name, text)
        fingerprints |= {files.fingerprint(spark, str(tmp_path)) for _ in range(2)}
    assert len(fingerprints) == 3


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or get_checkpoint_dir(
        spark
    )
    paths = {new_scratch_path(spark, "job") for _ in range(2)}
    assert len(paths) == 2 and all(path.startswith(checkpoint_dir) for path in paths)


def test_cluster_requires_explicit_checkpoint_dir():
    class FakeClusterSession:
        master, conf = "yarn", {}

        @property
        def sparkContext(self):
            return self

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match=re.escape(CHECKPOINT_DIR_SETTING)):
        get_checkpoint_dir(FakeClusterSession())


def test_cached_dataframe_is_unpersisted_on_error(spark):
    df = spark.range(3).select(F.lit("released"))
    with pytest.raises(ZeroDivisionError), cached(df):
        assert df.storageLevel.useDisk
        raise ZeroDivisionError
    assert not df.storageLevel.useDisk
