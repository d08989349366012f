"""Check every query that has a SQL equivalent against the DuckDB reference result."""

from importlib import import_module

import pytest

from countwise import queries
from countwise.functions import formulas
from countwise.operators import count_model, product_rule
from tests import made_up
from tests.comparing import assert_same_rows, run_sql

STATEMENTS = {
    name: sql
    for name, query in queries.get_catalog().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def assert_query_matches_sql(spark, name, data_dir):
    columns, expected = run_sql(STATEMENTS[name], data_dir)
    result = queries.get_query(name)(spark, data_dir)
    assert result.columns == columns
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize(
    "name", ["leave_one_out_predictions", "attribute_ablation", "explain_predictions"]
)
def test_matches_sql_with_many_classes_and_wide_records(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(formulas, "MOST_WRITTEN_OUT", 2)
    monkeypatch.setattr(count_model, "MOST_JOINS", 2)
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    ["train_classify_tally", "class_scores", "check_input_lines", "accuracy_ceiling"],
)
def test_matches_sql_with_empty_training_set(spark, tmp_path, name):
    tables = made_up.generate_edge_case_tables() | {"train_lines": []}
    assert_query_matches_sql(spark, name, made_up.write_tables(tables, tmp_path))


@pytest.mark.parametrize(
    "name", ["class_precision_recall", "roc_auc_by_class", "pruning_sweep"]
)
def test_matches_sql_with_empty_test_set(spark, tmp_path, name):
    tables = made_up.generate_edge_case_tables() | {"test_lines": []}
    assert_query_matches_sql(spark, name, made_up.write_tables(tables, tmp_path))


@pytest.mark.parametrize("name", ["classify_with_class_list", "classify_wide_records"])
def test_matches_sql_when_classes_exceed_wide_form_limit(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(product_rule, "MOST_SIDE_BY_SIDE", 0)
    assert_query_matches_sql(spark, name, awkward_dir)
