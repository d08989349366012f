"""Estimate model accuracy on held-out records.

Records are scanned twice regardless of the number of models: once to count and once to score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.operators import product_rule
from countwise.operators.count_model import CountModel
from countwise.operators.counting import build_count_table, labeled
from countwise.operators.evaluation import is_correct
from countwise.operators.product_rule import ProductClassifier
from countwise.operators.records import count_cells
from countwise.operators.scoped_rule import (
    Pooling,
    ScopedClassifier,
    earlier_scopes,
    other_scopes,
)
from countwise.sources.scratch import materialize


def cross_validate(records: DataFrame, fold: Column) -> DataFrame:
    """Compute accuracy for each non-null ``fold`` using a model trained on all other folds."""
    scoped_df = labeled(records).withColumn("scope", fold)
    return _accuracy_per_scope(scoped_df, other_scopes).withColumnRenamed(
        "scope", "fold"
    )


def backtest_monthly(records: DataFrame, time_col: str, months: int) -> DataFrame:
    """Compute accuracy per calendar month using a model trained on the preceding ``months``.

    Records with a null timestamp and months with no training data are excluded.
    """
    dated_df = labeled(records).filter(F.col(time_col).isNotNull())
    scoped_df = dated_df.withColumn("scope", _month_index(time_col))
    results = _accuracy_per_scope(scoped_df, earlier_scopes(months)).filter(
        F.col("n_train") > 0
    )
    month_start = F.add_months(F.make_date(F.lit(0), F.lit(1), F.lit(1)), "scope")
    return results.select(month_start.alias("month_start"), *results.columns[1:])


def sweep_training_window(
    train: DataFrame, test: DataFrame, time_col: str, months: Sequence[int]
) -> DataFrame:
    """Compute test accuracy for each training window length in ``months``.

    Windows are measured in calendar months back from the latest training record. Training records
    with a null timestamp are excluded.
    """
    monthly_counts = materialize(
        build_count_table(
            train.withColumn("month", _month_index(time_col)), by=["month"]
        )
    )
    (latest_month,) = monthly_counts.agg(F.max("month")).first()
    window_length = F.explode(constants.integer_array(months)).alias("scope")
    counts = monthly_counts.select("*", window_length).filter(
        F.col("month") + F.col("scope") > F.lit(latest_month)
    )
    results = evaluate_scopes(
        ScopedClassifier.from_counts(counts),
        labeled(test).select("features", "label", window_length),
    )
    return _with_accuracy(results).withColumnRenamed("scope", "months")


def leave_one_out(records: DataFrame) -> DataFrame:
    """Add a ``prediction`` to each record from a model trained on all other records.

    That model is derived by subtracting the record's contribution from its class's counts in the
    full model.
    """
    records = labeled(records)
    model = CountModel.fit(records)
    classes = model.classes
    n_train = sum(model.records) - 1
    helper_cols = {
        "_records": constants.double_array(model.records),
        "_cells": constants.double_array(model.cells),
        "_own_cells": count_cells(),
        "_own": classes.place_of(),
    }
    prior_expr = f"try_divide(_records[k] - int(_own = k), {n_train}D)"
    count_expr = "(entry[k] - int(_own = k))"
    cells_expr = "(_cells[k] - if(_own = k, _own_cells, 0))"
    return (
        model.lookup(F.col("counts"))
        .gather(records)
        .withColumns(helper_cols)
        .withColumn(
            "scores",
            model.multiply(
                prior_expr, f"if({count_expr} > 0, {count_expr} / {cells_expr}, NULL)"
            ),
        )
        .select(
            *records.columns, product_rule.argmax_label(classes).alias("prediction")
        )
    )


def compare_group_models(
    train: DataFrame, test: DataFrame, group_col: str
) -> DataFrame:
    """Count correct test predictions per group for the per-group model and the shared model.

    Null is treated as a separate group.
    """
    scope = F.struct(group_col).alias("scope")
    counts = materialize(build_count_table(train, by=[group_col])).withColumn(
        "scope", scope
    )
    group_classifier = ScopedClassifier.from_counts(counts)
    shared_classifier = ProductClassifier.from_model(
        CountModel.from_parts(
            group_classifier.model.rows, group_classifier.model.classes
        )
    )
    shared_results = shared_classifier.predict(labeled(test)).select(
        scope, "features", "label", is_correct().alias("shared_right")
    )
    return (
        group_classifier.predict(shared_results)
        .groupBy(F.col("scope")[group_col].alias(group_col))
        .agg(
            F.max("n_train").alias("n_train"),
            F.count("*").alias("n_test"),
            F.count_if(is_correct()).alias("n_right_own"),
            F.count_if("shared_right").alias("n_right_shared"),
        )
    )


def evaluate_scopes(classifier: ScopedClassifier, records: DataFrame) -> DataFrame:
    """Return the training set size, test set size and number of correct predictions per scope."""
    verdicts = classifier.predict(records).select(
        "scope", "n_train", is_correct().alias("correct")
    )
    return verdicts.groupBy("scope").agg(
        F.max("n_train").alias("n_train"),
        F.count("*").alias("n_test"),
        F.count_if("correct").alias("n_right"),
    )


def _accuracy_per_scope(records: DataFrame, pooling: Pooling) -> DataFrame:
    counts = materialize(build_count_table(records, by=["scope"]))
    return _with_accuracy(
        evaluate_scopes(ScopedClassifier.from_counts(counts, pooling), records)
    )


def _with_accuracy(results: DataFrame) -> DataFrame:
    return results.withColumn("accuracy", F.col("n_right") / F.col("n_test"))


def _month_index(time_col: str) -> Column:
    """Return the number of calendar months since January of year 0."""
    return F.year(time_col) * 12 + F.month(time_col) - 1
