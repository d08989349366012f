"""Test that backtests are independent of model size and shuffle only data needed for scoring."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from countwise import parse_records
from countwise.operators import cell_lookup
from countwise.operators.counting import build_count_table
from countwise.operators.lookup import with_salt
from countwise.operators.scoped_rule import ScopedClassifier, earlier_scopes
from countwise.operators.validation import backtest_monthly
from countwise.sources.scratch import materialize
from tests.comparing import assert_same_rows, physical_plan


@pytest.mark.parametrize("budget", [0, 1500, 10**9])
def test_backtest_handles_edge_case_records(spark, limit_broadcasts, budget):
    january, february, march, december = (
        date(2025, month, 1) for month in (1, 2, 3, 12)
    )
    # Synthetic data. Unseen values are skipped, so they favour the class that lacks them.
    rows = [
        *[(1, january, ["x", "old"], "a")] * 3,
        *[(2, january, ["x", ""], "b")] * 2,
        (3, february, ["x", "old"], "b"),
        (4, february, ["x", "new"], "a"),
        (5, february, [None, ""], "b"),
        (6, february, [], "a"),
        (None, march, None, "a"),
        (7, march, ["x", "new"], "b"),
        (8, march, ["x", "newer"], "b"),
        (9, march, ["x", "old"], None),
        (10, None, ["x", "old"], "b"),
        (11, december, ["x", "old"], "a"),
    ]
    records = spark.createDataFrame(
        rows, "id int, day date, features array<string>, label string"
    )
    limit_broadcasts(budget)
    expected = [(february, 5, 4, 3, 3 / 4), (march, 9, 3, 2, 2 / 3)]
    assert_same_rows(backtest_monthly(records, "day", months=3), expected)


@pytest.mark.parametrize("budget", [10_000, 10**9])
def test_pooled_likelihoods_are_precomputed_and_empty_entries_are_not_shuffled(
    spark, limit_broadcasts, budget
):
    value_expr = "CASE WHEN id < 300 THEN 'common' WHEN id < 302 THEN 'twice' ELSE string(id) END"
    columns = (
        "int(id % 3) AS scope",
        f"array({value_expr}) AS features",
        "string(id % 2) AS label",
    )
    records = spark.range(600).selectExpr(*columns)
    limit_broadcasts(budget)
    counts = materialize(build_count_table(records, by=["scope"]))
    classifier = ScopedClassifier.from_counts(counts, earlier_scopes(3))
    table = classifier.factors.table
    head = table.head.select("scope", "value")
    if budget == 10**9:
        assert_same_rows(head, [(1, "common"), (2, "common"), (1, "twice")])
    else:
        assert_same_rows(head, [(0, "common"), (1, "common"), (2, "common")])
        assert_same_rows(table.tail.select("scope", "value"), [(1, "twice")])
        assert "Window" not in physical_plan(classifier.predict(records))


def test_only_records_with_a_model_enter_rare_value_join(
    spark, limit_broadcasts, monkeypatch
):
    captured_dfs = []

    def spy_with_salt(df):
        captured_dfs.append(df)
        return with_salt(df)

    monkeypatch.setattr(cell_lookup, "with_salt", spy_with_salt)
    lines = spark.range(300).selectExpr(
        "int(id % 3) AS scope", "concat(id, '\tyes') AS line"
    )
    records = parse_records(lines)
    limit_broadcasts(10_000)
    counts = materialize(build_count_table(records, by=["scope"]))
    predictions = ScopedClassifier.from_counts(counts, earlier_scopes(3)).predict(
        records
    )
    (join_input_df,) = captured_dfs
    assert {row.scope for row in join_input_df.collect()} == {1, 2}
    assert not re.search(r"Filter .*split\(", physical_plan(join_input_df))
    expected = [
        (n % 3, [str(n)], "yes", n % 3 * 100, "yes" if n % 3 else None)
        for n in range(300)
    ]
    assert_same_rows(predictions, expected)
