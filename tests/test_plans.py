"""Check physical plans for the scan, shuffle and join patterns needed to scale."""

import re

import pytest

from countwise import ProductClassifier, SmoothedClassifier, parse_records
from countwise.operators.association import explode_cell_pairs, find_top_evidence
from countwise.operators.corrections import get_latest_fixes
from countwise.operators.count_model import CountModel
from countwise.operators.counting import class_counts, build_count_table
from countwise.queries import inputs
from countwise.sources.scratch import ScratchTables
from tests.comparing import physical_plan

SHUFFLE = "Exchange hashpartitioning"


@pytest.fixture(scope="module")
def records(spark, sample_dir):
    return parse_records(inputs.read_table(spark, sample_dir, "train_lines"))


@pytest.fixture(scope="module")
def model(records):
    return CountModel.fit(records)


def test_training_uses_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    records,
):
    plan = physical_plan(build_count_table(records))
    assert plan.count("FileScan") == plan.count(SHUFFLE) == 1
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_" in plan.split(SHUFFLE)[1]


def test_class_counts_does_not_split_lines(records):
    assert "split(" not in physical_plan(class_counts(records))


@pytest.mark.parametrize("rule", [ProductClassifier.from_model, SmoothedClassifier])
def test_scoring_broadcasts_model_once_without_shuffle(records, model, rule):
    plan = physical_plan(rule(model).predict(records))
    assert plan.count("FileScan") == plan.count("+- BroadcastExchange") == 1
    for expensive_operator in (
        SHUFFLE,
        "SinglePartition",
        "Python",
        "NestedLoop",
        "Cartesian",
    ):
        assert expensive_operator not in plan


def test_filter_on_predictions_is_pushed_down_to_scan(records, model):
    plan = physical_plan(
        SmoothedClassifier(model).predict(records).filter("line_id = 7")
    )
    assert "EqualTo(line_id,7)" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, model):
    fixes = spark.read.parquet(inputs.path(sample_dir, "label_fixes"))
    for top_rows in (find_top_evidence(model, 10), get_latest_fixes(fixes)):
        assert "WindowGroupLimit" in physical_plan(top_rows).split(SHUFFLE)[1]


def test_refitted_model_has_realistic_size_estimate(records, model, capsys):
    scored = ProductClassifier.from_model(model).scores(records)
    weighted = scored.withColumnRenamed("scores", "counts")
    CountModel.fit_weighted(weighted, model.classes, ScratchTables()).rows.explain(
        "cost"
    )
    assert re.search(r"sizeInBytes=[0-9.]+ KiB", capsys.readouterr().out)


def test_wide_records_use_one_shuffle_without_materialization(spark, sample_dir):
    wide_df = inputs.read_table(spark, sample_dir, "wide_records")
    plan = physical_plan(
        ProductClassifier.fit(wide_df).predict_wide(wide_df, "record_id")
    )
    assert plan.count(SHUFFLE) == plan.count("FileScan") == 1
    assert "SortMergeJoin" not in plan


def test_rare_values_use_sort_merge_join_without_exploding_records(
    spark, limit_broadcasts
):
    columns = (
        "id",
        "array(string(id % 3), string(id % 700)) AS features",
        "string(id % 2) AS label",
    )
    high_cardinality_df = spark.range(1000).selectExpr(*columns)
    classifier = ProductClassifier.fit(high_cardinality_df)
    broadcast_scores = sorted(classifier.scores(high_cardinality_df).collect())
    limit_broadcasts(10_000)
    plan = physical_plan(classifier.scores(high_cardinality_df))
    assert "SortMergeJoin" in plan and not re.search("collect_list|Generate", plan)
    assert sorted(classifier.scores(high_cardinality_df).collect()) == broadcast_scores


def test_cell_pairs_are_generated_without_position_filter(records):
    assert not re.search(
        r"Filter .*pos\w*#\d+ <", physical_plan(explode_cell_pairs(records.limit(5)))
    )
