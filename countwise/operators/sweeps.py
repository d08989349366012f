"""Evaluate variants of a model on the same test set.

Variants are not trained separately. All derive from one set of counts and are scored in a single
pass over the test records. Every variant has a row in the result even if the test set is empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.operators import product_rule, smoothed_rule
from countwise.operators.count_model import CountModel
from countwise.operators.counting import labeled
from countwise.operators.evaluation import is_correct, tally
from countwise.operators.product_rule import ProductClassifier
from countwise.operators.smoothed_rule import SmoothedClassifier, with_posteriors
from countwise.sources.scratch import cached
from countwise.sources.tables import create_literal_df


def compare_rules(model: CountModel, test_df: DataFrame) -> DataFrame:
    """Count test records by label and by whether the unsmoothed and smoothed rules are correct."""
    classes = model.classes
    factors = [
        ProductClassifier.from_model(model).factors,
        SmoothedClassifier(model).log_factors,
    ]
    score_cols = {
        "scores": model.multiply("_priors[k]"),
        "log_scores": model.add_up("ln(_priors[k])", f"entry[{len(classes)} + k]"),
    }
    outcomes = (
        model.lookup(F.concat(*factors), len(factors))
        .gather(labeled(test_df))
        .withColumn("_priors", constants.double_array(model.priors))
        .withColumns(score_cols)
        .select(
            "label",
            is_correct(product_rule.argmax_label(classes)).alias("plain_correct"),
            is_correct(smoothed_rule.winner(classes)).alias("smoothed_correct"),
        )
    )
    return tally(outcomes, *outcomes.columns)


def sweep_smoothing(
    model: CountModel, test_df: DataFrame, alphas: Sequence[float]
) -> DataFrame:
    """Return the correct prediction count and mean ``log_loss`` for each smoothing strength.

    Records with a label unknown to the model count as incorrect and are excluded from the loss.
    """
    classes = model.classes
    factors = [SmoothedClassifier(model, alpha).log_factors for alpha in alphas]
    exploded_alphas = F.posexplode(constants.double_array(alphas)).alias(
        "variant", "alpha"
    )
    scored = (
        model.lookup(F.concat(*factors), len(factors))
        .gather(labeled(test_df))
        .select("label", "_entries", exploded_alphas)
        .withColumn("priors", constants.double_array(model.log_priors))
        .withColumn(
            "log_scores",
            model.add_up("priors[k]", f"entry[variant * {len(classes)} + k]"),
        )
    )
    outcomes = with_posteriors(scored, classes).select(
        "alpha",
        is_correct(smoothed_rule.winner(classes)).alias("correct"),
        (F.col("log_total") - F.get("log_scores", classes.place_of())).alias("loss"),
    )
    grid = create_literal_df(
        test_df.sparkSession, [[float(alpha)] for alpha in alphas], "alpha double"
    )
    return (
        outcomes.unionByName(grid, allowMissingColumns=True)
        .groupBy("alpha")
        .agg(*_accuracy_aggregates(), F.avg("loss").alias("log_loss"))
    )


def pruning_sweep(
    model: CountModel, test_df: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Return model size and correct predictions after pruning values rarer than each ``min_count``.

    Priors and denominators are those of the unpruned model.
    """
    with_total = F.array_append(
        ProductClassifier.from_model(model).factors, model.value_total
    )
    factor = f"if(entry[{len(model.classes)}] >= min_count, entry[k], NULL)"
    exploded_min_counts = F.explode(constants.integer_array(min_counts)).alias(
        "min_count"
    )
    outcomes = (
        model.lookup(with_total, per_class=2)
        .gather(labeled(test_df))
        .select("label", "_entries", exploded_min_counts)
        .withColumn("priors", constants.double_array(model.priors))
        .withColumn("scores", model.multiply("priors[k]", factor))
        .select(
            "min_count",
            is_correct(product_rule.argmax_label(model.classes)).alias("correct"),
        )
    )
    sizes = (
        model.values.select("counts", exploded_min_counts)
        .filter(model.value_total >= F.col("min_count"))
        .select("min_count", F.array_size(F.array_remove("counts", 0.0)).alias("size"))
    )
    grid = create_literal_df(
        test_df.sparkSession, [(n, 0) for n in min_counts], sizes.schema.toDDL()
    )
    return (
        outcomes.unionByName(sizes.unionByName(grid), allowMissingColumns=True)
        .groupBy("min_count")
        .agg(F.sum("size").alias("n_likelihoods"), *_accuracy_aggregates())
    )


def attribute_ablation(model: CountModel, test_df: DataFrame) -> DataFrame:
    """Return the unsmoothed rule's correct predictions and ``gain`` with each position removed.

    Removing a position also subtracts its cells from every denominator, so the lookup holds raw
    counts and each variant normalises them separately.
    """
    classes, cell_totals = model.classes, model.cells
    remaining_cells = constants.double_matrix(
        [total - removed for total, removed in zip(cell_totals, position.totals)]
        for position in model.positions.values()
    )
    positions = constants.integer_array(model.positions)
    correct_flag = is_correct(product_rule.argmax_label(classes)).cast("int")
    outcomes = (
        model.lookup(classes.each("nullif(counts[k], 0D)"))
        .gather(labeled(test_df).select("features", "label"))
        .withColumn("priors", constants.double_array(model.priors))
        .withColumn("cells", constants.double_array(cell_totals))
        .withColumn("scores", model.multiply("priors[k]", "entry[k] / cells[k]"))
        .withColumn("with_all", correct_flag)
        .select(
            "*",
            F.inline(
                F.arrays_zip(positions.alias("pos"), remaining_cells.alias("rest"))
            ),
        )
        .withColumn(
            "scores",
            model.multiply("priors[k]", "if(pos = i, NULL, entry[k] / rest[k])"),
        )
        .select("pos", "with_all", correct_flag.alias("without"))
    )
    default_rows = [(pos, 0, 0) for pos in model.positions]
    n_correct = F.sum("without")
    return (
        outcomes.unionByName(
            create_literal_df(
                test_df.sparkSession, default_rows, outcomes.schema.toDDL()
            )
        )
        .groupBy("pos")
        .agg(n_correct.alias("n_right"), (n_correct - F.sum("with_all")).alias("gain"))
    )


def forward_selection(classifier: SmoothedClassifier, test_df: DataFrame) -> DataFrame:
    """Greedily select positions, adding the one that most improves accuracy at each step.

    The records' factors are looked up once. Each step then evaluates all remaining positions in a
    single pass. The search stops when none of them improves accuracy.
    """
    classes = classifier.classes
    records = test_df.select("features", classes.place_of().alias("own"))
    selected, steps = set(), []
    with cached(classifier.evidence(records).drop("features")) as evidence:
        n_correct = evidence.filter(classes.best("_priors") == F.col("own")).count()
        while best := _find_best_next_feature(classifier.model, evidence, selected):
            n_correct += best.gain
            selected.add(best.pos)
            steps.append((len(selected), best.pos, n_correct))
    return create_literal_df(
        test_df.sparkSession, steps, "step int, pos int, n_right bigint"
    )


def _find_best_next_feature(
    model: CountModel, evidence: DataFrame, selected: set[int]
) -> Row | None:
    """Return the ``pos`` with the largest positive ``gain`` in correct predictions, or None."""
    classes = model.classes
    mask = constants.double_array(pos in selected for pos in range(model.width))

    def correct_flag(scores: str) -> Column:
        return (classes.best(scores) == F.col("own")).cast("int")

    return (
        evidence.withColumn("used", constants.parameter_array(mask, "_entries"))
        .withColumn("so_far", model.add_up("_priors[k]", "entry[k] * get(used, i)"))
        .withColumn("before", correct_flag("so_far"))
        .select("*", F.posexplode_outer("_entries").alias("pos", "added"))
        .filter("added IS NOT NULL AND get(used, pos) = 0")
        .withColumn("tried", classes.each("so_far[k] + added[k]"))
        .groupBy("pos")
        .agg(F.sum(correct_flag("tried") - F.col("before")).alias("gain"))
        .filter("gain > 0")
        .orderBy(F.desc("gain"), "pos")
        .first()
    )


def _accuracy_aggregates() -> list[Column]:
    return [F.count("correct").alias("n_test"), F.count_if("correct").alias("n_right")]
