"""Property-based tests for invariants that hold for arbitrary input lines."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countwise import parse_records
from countwise.layout import ENTRY_KEY
from countwise.operators.counting import build_count_table, build_word_count_table
from countwise.operators.probabilities import fit_probabilities
from countwise.sources import model_files
from tests import made_up
from tests.comparing import assert_same_rows

FIELDS = st.sampled_from(["", "a", "b", " ", "CLASS", "attr0", "1", "é", '"', "\\"])
LINES = st.lists(st.none() | st.lists(FIELDS, max_size=5).map("\t".join), max_size=30)

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def records(spark, texts):
    return parse_records(made_up.lines(spark, *texts))


@few_examples
@given(first=LINES, second=LINES)
def test_partial_counts_sum_to_full_dataset_counts(spark, first, second):
    partials = build_count_table(records(spark, first)).union(
        build_count_table(records(spark, second))
    )
    expected = build_count_table(records(spark, second + first).repartition(3))
    assert_same_rows(partials.groupBy(*ENTRY_KEY).sum("n"), expected.collect())


@few_examples
@given(texts=LINES)
def test_word_counts_are_attribute_counts_summed_over_positions(spark, texts):
    totals = Counter()
    for pos, value, label, n in build_count_table(records(spark, texts)).collect():
        totals[min(pos, 0), value, label] += n
    assert_same_rows(
        build_word_count_table(records(spark, texts)),
        [(*k, n) for k, n in totals.items()],
    )


@few_examples
@given(texts=LINES)
def test_probabilities_sum_to_one_and_round_trip_through_text(spark, texts):
    table = fit_probabilities(records(spark, texts))
    sums = Counter()
    rows = table.collect()
    for row in rows:
        sums[row.label if row.pos >= 0 else None] += row.p
    assert all(total == pytest.approx(1) for total in sums.values())
    lines = model_files.format_entries(table, "p").selectExpr("0 AS line_id", "line")
    loaded = model_files.parse_probabilities(lines).collect()
    assert sorted(loaded) == sorted((*row[:3], row.p) for row in rows)
