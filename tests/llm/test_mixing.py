"""Test the distribution, source proportions and output order of Poisson replication."""

import math
import re
from collections import Counter
from itertools import count

import pytest
from pyspark.sql import functions as F

from countwise.llm.mixing import poisson_quantile, compute_sampling_rates, replicate
from countwise.sources.tables import create_literal_df
from tests.llm.corpus import make_edge_case_rows, get_physical_plan, table

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["web"] * 16 + ["books", "books", "spam", None]
ROWS = [(i, f"{i:010}", SOURCES[i % 20]) for i in range(6000)]


def reference_poisson_quantile(probability: float, mean: float) -> int:
    cdf = 0.0
    for k in count():
        cdf += math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
        if cdf >= probability:
            return k


def test_poisson_quantile_matches_reference(spark):
    cases = [
        (p, m)
        for p in (1e-9, 0.1, 0.37, 0.5, 0.9, 1 - 1e-7)
        for m in (0.01, 1, 7.5, 2000)
    ]
    df = create_literal_df(
        spark, [*cases, (0.9, 0.0), (0.9, None)], "p double, mean double"
    )
    actual = [
        row[0]
        for row in df.select(poisson_quantile(F.col("p"), F.col("mean"))).collect()
    ]
    assert actual == [*(reference_poisson_quantile(*case) for case in cases), 0, 0]


def test_mix_has_target_proportions_and_deterministic_shuffle_order(spark):
    docs = table(spark, ROWS, SCHEMA)
    rates = compute_sampling_rates(
        docs, {"web": 5, "books": 4, None: 1, "absent": 9}, epochs=2
    )
    mixed_df = replicate(docs, rates)
    rows = mixed_df.collect()
    source_counts = Counter(row.source for row in rows)
    assert source_counts == pytest.approx(
        {"web": 6000, "books": 4800, None: 1200}, rel=0.08
    )
    assert [row.shuffle_key for row in rows] == sorted(
        {row.shuffle_key for row in rows}
    )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    assert len({row.source for row in rows[:60]}) == 3
    assert rows == replicate(docs.repartition(7), rates).collect()
    assert rows != replicate(docs, rates, seed=1).collect()
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mixed_df))


def test_temperature_upsamples_small_sources(spark):
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(table(spark, ROWS, SCHEMA)).collect()
    }
    assert rates["spam"] / rates["web"] == pytest.approx(4)


def test_mix_of_edge_cases_and_many_sources_is_independent_of_broadcast_limit(
    spark, limit_broadcasts
):
    docs = table(
        spark, [(*row, f"source {row[0]}") for row in make_edge_case_rows()], SCHEMA
    )
    rates = compute_sampling_rates(docs, epochs=3)
    rows = replicate(docs, rates).collect()
    assert {row.doc_id for row in rows} >= {9003, 9005, None, 9009}
    assert all(row.text and row.rate == "theirs" and row.copy >= 0 for row in rows)
    limit_broadcasts(200)
    assert replicate(docs, rates).collect() == rows


def test_handles_empty_input_and_rejects_negative_weights(spark):
    docs = table(spark, [], SCHEMA)
    assert replicate(docs, compute_sampling_rates(docs)).collect() == []
    with pytest.raises(ValueError, match="negative"):
        compute_sampling_rates(docs, {"web": -1})
