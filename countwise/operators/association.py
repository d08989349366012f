"""Measures of association between attributes and the class, and between pairs of attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.functions.classes import ClassLabels
from countwise.operators.count_model import CountModel
from countwise.operators.counting import labeled
from countwise.operators.records import cells

PAIR_KEY = ("pos_a", "value_a", "pos_b", "value_b")

# Mutual information below this many bits is rounding noise and is reported as zero.
NEGLIGIBLE_BITS = 1e-12
# Ratios are compared at this many decimals so that rounding noise does not break ties.
RATIO_DECIMALS = 9
# Up to this many per-class counters in one row take less space than a second row for the same pair.
# With more classes, pairs are counted by label first, at the cost of an extra shuffle.
MOST_COUNTERS = 8


def compute_attribute_relevance(model: CountModel) -> DataFrame:
    """Compute value-label mutual ``information`` (in bits) and ``chi_square`` for each position."""
    classes = model.classes
    information_term = "if(counts[k] > 0, counts[k] * log2(counts[k] / expected[k]), 0)"
    chi_square_term = (
        "if(expected[k] > 0, pow(counts[k] - expected[k], 2) / expected[k], 0)"
    )
    sums = (
        model.values.withColumn("totals", model.position_totals[F.col("pos")])
        .withColumn("share", model.value_total / classes.total("totals[k]"))
        .withColumn("expected", classes.each("totals[k] * share"))
        .groupBy("pos")
        .agg(
            F.sum(model.value_total).cast("long").alias("n"),
            F.count("*").alias("n_values"),
            F.sum(classes.total(information_term)).alias("bits"),
            F.sum(classes.total(chi_square_term)).alias("chi"),
        )
    )
    information = F.col("bits") / F.col("n")
    is_negligible = information < NEGLIGIBLE_BITS
    return sums.select(
        "pos",
        "n",
        "n_values",
        F.when(is_negligible, 0.0).otherwise(information).alias("information"),
        F.when(is_negligible, 0.0).otherwise(F.col("chi")).alias("chi_square"),
    )


def find_top_evidence(model: CountModel, per_class: int) -> DataFrame:
    """Return each class's top values by smoothed one-vs-rest likelihood ``ratio``."""
    class_likelihood = "(n + 1) / (records[_place] + n_values)"
    rest_likelihood = (
        f"(n_all - n + 1) / ({sum(model.records)}D - records[_place] + n_values)"
    )
    count_columns = {
        "n_all": model.value_total,
        "n_values": model.n_values[F.col("pos")],
        "records": constants.double_array(model.records),
    }
    candidates = (
        model.classes.unpack(model.values.withColumns(count_columns), "counts", "n")
        .filter("n > 0")
        .withColumn("ratio", F.expr(f"({class_likelihood}) / ({rest_likelihood})"))
    )
    # Spark keeps only each partition's top rows per class before shuffling for this window.
    rank_window = Window.partitionBy("candidate").orderBy(
        F.round("ratio", RATIO_DECIMALS).desc(), "pos", "value"
    )
    ranked = candidates.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= per_class).selectExpr(
        "candidate AS label",
        "place",
        "pos",
        "value",
        "bigint(n) AS n",
        "bigint(n_all - n) AS n_other",
        "ratio",
    )


def explode_cell_pairs(records: DataFrame, *keep: str) -> DataFrame:
    """Explode each record into one row per pair of cells, with the lower position first.

    Pairs never span records, so the fan-out depends on record width, not on the size of the data.
    """
    left_cells = cells(records, *keep, "features").toDF(
        *keep, "features", "pos_a", "value_a"
    )
    remaining_features = F.slice(
        "features", F.col("pos_a") + 2, F.array_size("features") - F.col("pos_a") - 1
    )
    pairs = cells(
        left_cells.withColumn("features", remaining_features), *keep, "pos_a", "value_a"
    )
    return pairs.withColumn("pos", F.expr("pos_a + 1 + pos")).toDF(*keep, *PAIR_KEY)


def count_pairs(records: DataFrame, classes: ClassLabels | None = None) -> DataFrame:
    """Count records per class and cell pair, returning one row with ``label`` and ``n`` for each.

    If ``classes`` is given, return one row per pair with a per-class ``counts`` array instead.
    """
    if classes is None:
        pairs = explode_cell_pairs(labeled(records), "label")
        return pairs.groupBy(*PAIR_KEY, "label").agg(F.count("*").alias("n"))
    if len(classes) <= MOST_COUNTERS:
        partial_counts = explode_cell_pairs(
            classes.with_counts(labeled(records), "1"), "counts"
        )
    else:
        partial_counts = classes.with_counts(count_pairs(records), "n")
    return partial_counts.groupBy(*PAIR_KEY).agg(
        classes.sums("counts[k]").alias("counts")
    )


def conditional_mutual_information(pairs: DataFrame) -> DataFrame:
    """Compute each position pair's mutual ``information`` given the label, in bits.

    The result is a signed sum of ``n log n`` over the pair counts and their three marginals. This
    form needs only aggregations and avoids a join on a common value. Each aggregation passes its
    partial sum to the next, since Spark would recompute ``pairs`` if it were used twice.
    """
    group_cols = ["pos_a", "pos_b", "label"]
    n_log_n = F.col("n") * F.log2("n")
    exploded_values = F.posexplode(F.array("value_a", "value_b")).alias("side", "value")
    marginals = (
        pairs.select(*group_cols, "n", exploded_values)
        .groupBy(*group_cols, "side", "value")
        .agg(F.sum("n").alias("n"), F.sum(n_log_n).alias("joint"))
    )
    # Every pair appears on both sides, so take joint sums from side 0 to avoid double counting.
    is_first_side = (F.col("side") == 0).cast("int")
    sums = (
        marginals.groupBy(*group_cols)
        .agg(
            F.sum(is_first_side * F.col("n")).alias("n"),
            F.sum(is_first_side * F.col("joint") - n_log_n).alias("bits"),
        )
        .groupBy("pos_a", "pos_b")
        .agg(F.sum("n").alias("n"), F.sum(F.col("bits") + n_log_n).alias("bits"))
    )
    information = F.col("bits") / F.col("n")
    thresholded = F.when(information < NEGLIGIBLE_BITS, 0.0).otherwise(information)
    return sums.select("pos_a", "pos_b", "n", thresholded.alias("information"))
