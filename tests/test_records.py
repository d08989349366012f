"""Tests for converting text lines and typed rows into records."""

import pytest
from pyspark.sql import functions as F

from countwise.operators import records
from tests import made_up
from tests.comparing import assert_same_rows

# Each case is an input line followed by its expected status, features and label.
LINES = [
    ("a\tb\tyes", "ok", ["a", "b"], "yes"),
    ("a\tb\t\t", "ok", ["a"], "b"),
    ("a\t\tyes", "ok", ["a", ""], "yes"),
    ("\tyes", "ok", [""], "yes"),
    (' "a" \t ', "ok", [' "a" '], " "),
    ("CLASS\tx\tCLASS", "ok", ["CLASS", "x"], "CLASS"),
    ("\U0001f600é\t\U0001f600", "ok", ["\U0001f600é"], "\U0001f600"),
    ("yes\t", "one_field", None, None),
    ("\t\t", "blank", None, None),
    ("", "blank", None, None),
    (None, "null_line", None, None),
]
RECORDS = [(features, label) for _, status, features, label in LINES if status == "ok"]


@pytest.fixture
def lines(spark):
    return made_up.lines(spark, *(line for line, *_ in LINES))


def test_parse_lines_with_status_preserves_all_lines(lines):
    assert_same_rows(records.parse_lines_with_status(lines).drop("line_id"), LINES)


def test_parse_records_returns_only_valid_records(lines):
    assert_same_rows(records.parse_records(lines).drop("line_id"), RECORDS)


def test_parse_vectors_returns_tab_delimited_features(lines):
    expected = [("\t".join(features), label) for features, label in RECORDS]
    assert_same_rows(records.parse_vectors(lines).drop("line_id"), expected)


@pytest.mark.parametrize("separator", list(",|.\\^]§"))
def test_accepts_any_single_character_separator(spark, separator):
    lines = made_up.lines(spark, separator.join(["a", "", "b", "yes", ""]))
    assert_same_rows(
        records.parse_records(lines, separator), [(0, ["a", "", "b"], "yes")]
    )


def test_rejects_multi_character_separator(lines):
    with pytest.raises(ValueError, match="one character"):
        records.parse_records(lines, ", ")


def test_split_label_splits_on_last_comma(spark):
    texts = [
        "a,b,yes",
        "a,b,yes",
        "a, b, no",
        ",yes",
        "a,b,",
        ",,",
        ",",
        "x",
        "nocomma",
        "",
        None,
    ]
    expected = [
        *[("a,b", "yes")] * 2,
        ("a, b", " no"),
        ("", "yes"),
        ("a,b", ""),
        (",", ""),
    ]
    assert_same_rows(
        records.split_label(made_up.lines(spark, *texts)).drop("line_id"), expected
    )


def test_cells_skips_null_features_and_preserves_positions(spark):
    df = spark.sql("SELECT 'a' AS text, CAST(NULL AS int) AS missing, 40 AS age")
    features_df = records.with_features(
        df, ["text", "missing", "age", F.col("age") > 18]
    )
    assert_same_rows(records.cells(features_df), [(0, "a"), (2, "40"), (3, "true")])
