"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from countwise.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tests.comparing import physical_plan
from tests.llm.corpus import (
    documents,
    nulls_last,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
)

SHARED_PREFIX = generate_text(1, 40)
ROWS = [
    *make_edge_case_rows(),
    *((i, "the same\tform") for i in range(100, 400)),
    *((i, f"{SHARED_PREFIX} {i % 50}") for i in range(400, 500)),
    *((i, generate_text(i, 5)) for i in range(500, 700)),
    (7, "the \r\n same\x0b\x0cform"),
    (8, "the same form "),
    (9, "The same form"),
    (10, "the\u00a0same form"),
]


def expected_rows() -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub("[ \t-\r]+", " ", text or "").encode()].append(doc_id)
    return [
        (
            doc_id,
            min(ids, key=nulls_last),
            len(ids),
            not rank,
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, key=nulls_last))
    ]


@pytest.mark.parametrize("n_ranges", [1, 23])
def test_duplicate_groups_are_independent_of_range_boundaries(spark, n_ranges):
    marked_df = mark_exact_copies(documents(spark, ROWS), n_ranges)
    assert Counter(map(tuple, marked_df.collect())) == Counter(expected_rows())


def test_dedup_keeps_one_unchanged_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduped_df = drop_exact_copies(docs, 9)
    rows = deduped_df.collect()
    assert deduped_df.columns == docs.columns
    assert Counter(row.doc_id for row in rows) == Counter(
        r[0] for r in expected_rows() if r[3]
    )
    assert all(
        (row.doc_id, row.text) in ROWS and row.content == "theirs" for row in rows
    )


def test_skewed_duplicate_group_is_spread_across_partitions(spark):
    marked_df = mark_exact_copies(documents(spark, ROWS), 12)
    partition_sizes = marked_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(row["count"] for row in partition_sizes) < len(ROWS) / 6
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(marked_df))


@pytest.mark.parametrize("operator", [mark_exact_copies, drop_exact_copies])
def test_input_is_scanned_once(spark, sample_dir, operator):
    plan = physical_plan(
        operator(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert plan.count("FileScan") == 1


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_copies(documents(spark, [])).collect() == []
    assert drop_exact_copies(documents(spark, [])).collect() == []
