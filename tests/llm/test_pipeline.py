"""Test each corpus pipeline stage, and compare queries with their SQL equivalents."""

import pytest

import corpus_pipeline
from countwise.llm import queries, queries_sql
from countwise.sources.scratch import materialize_table
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import make_edge_case_rows, generate_text, table

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus with ten synthetic toxic documents and one case per downstream filter."""
    item = generate_text(777, 40)
    rows = [
        *((i, f"{generate_text(i, 200)} you grumblesnark") for i in range(10)),
        *((i, generate_text(i, 800)) for i in range(10, 80)),
        (100, generate_text(10, 800).replace(" ", "\n ")),
        (101, generate_text(11, 800).replace("ba", "BA") + " more"),
        (102, f"{generate_text(102, 200)} {item}"),
        *make_edge_case_rows(),
    ]
    rows_with_source = [(*row, None if n % 9 else "rare") for n, row in enumerate(rows)]
    tables = {
        "documents": table(spark, rows_with_source, SCHEMA),
        "labels": table(
            spark, [(i, int(i < 10)) for i in range(80)], "doc_id long, toxic int"
        ),
        "benchmark": table(spark, [(0, item)], "item_id long, text string"),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_filter_drops_only_expected_documents(spark, folder):
    docs = queries.read_table(spark, folder, "documents")
    cases = [set(range(10)), {100, 9002, 9009, None}, {101, 9003}, {102}]
    for (_, stage), expected in zip(
        corpus_pipeline.PIPELINE_STAGES[:-1], cases, strict=True
    ):
        filtered_df = materialize_table(stage(spark, docs, folder))
        assert filtered_df.dtypes == docs.dtypes
        dropped_ids = [row.doc_id for row in docs.exceptAll(filtered_df).collect()]
        assert set(dropped_ids) == expected and len(dropped_ids) == len(expected)
        docs = filtered_df


def test_mix_excludes_dropped_documents(spark, folder):
    ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    ]
    assert len(ids) > len(set(ids)) > 30
    assert not set(ids) & {*range(10), 100, 101, 102}


def test_every_stage_handles_empty_input(spark, folder):
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        assert stage(spark, table(spark, [], SCHEMA), folder).collect() == []


@pytest.mark.parametrize("name", ["exact_duplicates", "archived_pages"])
def test_queries_match_reference_sql(spark, larger_sample_dir, name):
    result = getattr(queries, name)(spark, larger_sample_dir)
    columns, expected = run_sql(getattr(queries_sql, name.upper()), larger_sample_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)
