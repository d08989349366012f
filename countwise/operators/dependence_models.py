"""Classifiers that let an attribute depend on one other attribute besides the class."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.functions import constants
from countwise.operators import association
from countwise.operators.association import PAIR_KEY
from countwise.operators.count_model import CountModel
from countwise.operators.counting import labeled
from countwise.operators.lookup import LookupTable, salted_join
from countwise.operators.records import cells
from countwise.operators.smoothed_rule import predict_from_scores
from countwise.sources.scratch import materialize

# Round edge weights before comparing them so that floating-point noise does not break ties.
EDGE_WEIGHT_DECIMALS = 9


@dataclass(frozen=True)
class OneDependenceClassifier:
    """Averaged one-dependence estimators (Webb, Boughton and Wang, 2005).

    Each cell of a record acts in turn as the parent of the others, and the estimates are summed.
    ``pairs`` holds ``ln(count + 1)`` per class, so pairs unseen in training need no row.
    """

    model: CountModel
    pairs: LookupTable

    @classmethod
    def fit(cls, records: DataFrame) -> "OneDependenceClassifier":
        """Fit the model by counting the cells and cell pairs of labeled records."""
        model = CountModel.fit(records)
        counts = association.count_pairs(records, model.classes)
        log_counts = model.classes.each("log1p(counts[k])")
        pairs = LookupTable.measure(
            counts, PAIR_KEY, log_counts, model.value_total, ["pos_a", "pos_b"]
        )
        return cls(model, pairs)

    def predict(self, records: DataFrame, record_id: str) -> DataFrame:
        """Return the ``prediction`` and its ``posterior`` per ``record_id``, which must be unique.

        Records are repartitioned before being exploded into terms, so summing needs no shuffle.
        """
        classes = self.model.classes
        records = records.select(F.col(record_id).alias("record"), "features")
        with_entries = self.model.lookup(F.col("counts")).gather(records)
        cell_terms = self._cell_terms(_repartition_by_record(with_entries))
        terms = cell_terms.unionByName(self._pair_terms(records, with_entries))
        scored = (
            terms.groupBy("record", "parent")
            .agg(classes.sums("term[k]").alias("estimate"))
            .withColumn(
                "top", F.max(F.array_max("estimate")).over(Window.partitionBy("record"))
            )
            .groupBy(F.col("record").alias(record_id))
            .agg(classes.sums("exp(estimate[k] - top)").alias("scores"))
            .withColumn(
                "log_scores", classes.each("coalesce(ln(scores[k]), double('-inf'))")
            )
        )
        return predict_from_scores(scored.drop("scores"), classes)

    def _cell_terms(self, with_entries: DataFrame) -> DataFrame:
        """Return each known ``parent`` cell's log factor minus its children's log denominators.

        A record without known cells gets one row with the log priors.
        """
        model = self.model

        def to_known_cell(counts: Column, pos: Column) -> Column:
            cell = F.struct(
                pos.alias("parent"), counts.alias("n"), model.n_values[pos].alias("v")
            )
            return F.when(counts.isNotNull(), cell)

        parent_term = (
            f"ln((n[k] + 1) / ({sum(model.records)}D + {len(model.classes)} * v))"
        )
        child_term = "if(entry.parent = parent, NULL, -ln(n[k] + entry.v))"
        return (
            with_entries.withColumn(
                "_entries", F.array_compact(F.transform("_entries", to_known_cell))
            )
            .select("record", "_entries", F.inline_outer("_entries"))
            .withColumn("priors", constants.double_array(model.log_priors))
            .withColumn(
                "term", model.add_up(f"coalesce({parent_term}, priors[k])", child_term)
            )
            .select("record", "parent", "term")
        )

    def _pair_terms(self, records: DataFrame, with_entries: DataFrame) -> DataFrame:
        """Return the log count of each known pair twice, once with each cell as ``parent``."""
        pairs = self._with_common_terms(_repartition_by_record(records))
        matched = pairs.filter(F.col("term").isNotNull())
        if self.pairs.tail is not None:
            matched = matched.unionByName(
                _repartition_by_record(self._rare_pairs(with_entries))
            )
        parent = F.explode(F.array("pos_a", "pos_b")).alias("parent")
        return matched.select("record", parent, "term")

    def _with_common_terms(self, records: DataFrame) -> DataFrame:
        """Explode records into cell pairs and left join ``term`` from the broadcast head."""
        head = replace(self.pairs, tail=None)
        return head.attach(association.explode_cell_pairs(records, "record"), "term")

    def _rare_pairs(self, with_entries: DataFrame) -> DataFrame:
        """Return the pairs whose ``term`` is in the tail, looking up only pairs of known cells."""
        known = F.zip_with(
            "features", "_entries", lambda value, n: F.when(n.isNotNull(), value)
        )
        pairs = self._with_common_terms(with_entries.withColumn("features", known))
        unmatched = pairs.filter(F.col("term").isNull()).drop("term")
        return salted_join(
            unmatched, self.pairs.tail.toDF(*PAIR_KEY, "term"), list(PAIR_KEY), "inner"
        )


def _repartition_by_record(df: DataFrame) -> DataFrame:
    """Repartition by ``record`` so that a union of the results can be grouped without a shuffle.

    The partition count is explicit, or Spark would coalesce partitions by their pre-explode size.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n_partitions, "record")


class TreeEdge(NamedTuple):
    """A position with its parent and their mutual information in bits (both None for a root)."""

    pos: int
    parent: int | None
    weight: float | None


@dataclass(frozen=True)
class TreeClassifier:
    """Tree-augmented naive Bayes (Friedman, Geiger and Goldszmidt, 1997).

    ``with_parent`` counts each value separately for every ``parent_value``.
    """

    model: CountModel
    tree: list[TreeEdge]
    with_parent: CountModel

    @classmethod
    def fit(cls, records: DataFrame) -> "TreeClassifier":
        """Learn the tree structure and the counts for each edge from labeled records."""
        model = CountModel.fit(records)
        mutual_info = association.conditional_mutual_information(
            association.count_pairs(records)
        )
        tree = maximum_spanning_tree(list(model.positions), mutual_info)
        parent_value = F.get("features", F.get(_parents(tree), "pos"))
        all_cells = cells(labeled(records), "label", "features")
        children = all_cells.withColumn("parent_value", parent_value)
        edges = model.classes.with_counts(children.dropna(subset="parent_value"), "1")
        return cls(
            model,
            tree,
            CountModel.from_parts(edges, model.classes, by=["parent_value"]),
        )

    def predict(self, records: DataFrame) -> DataFrame:
        """Add ``prediction`` and its ``posterior``.

        An attribute whose parent is missing or unknown is scored as if it had no parent.
        """
        model = self.model
        model_cols = {
            "_parents": _parents(self.tree),
            "_priors": constants.double_array(model.log_priors),
            "_records": constants.double_array(model.records),
            "_n_values": model.n_values,
        }
        parent_value = "get(features, get(_parents, i))"
        edge_lookup = self.with_parent.lookup(
            F.col("counts"), parent_value=parent_value
        )
        with_edges = edge_lookup.gather(records.withColumns(model_cols), "_links")
        n_parent = "get(_entries, get(_parents, i))[k]"
        n_joint = f"if({n_parent} IS NULL, entry[k], coalesce(get(_links, i)[k], 0))"
        factor = f"({n_joint} + 1) / (coalesce({n_parent}, _records[k]) + _n_values[i])"
        log_scores = model.add_up(
            "_priors[k]", f"if(entry IS NULL, NULL, ln({factor}))"
        )
        scored = (
            model.lookup(F.col("counts"))
            .gather(with_edges)
            .withColumn("log_scores", log_scores)
        )
        return predict_from_scores(
            scored.drop("_entries", "_links", *model_cols), model.classes
        )


def maximum_spanning_tree(
    positions: list[int], mutual_info: DataFrame
) -> list[TreeEdge]:
    """Build the tree over positions that maximizes mutual information, using Boruvka's algorithm.

    In each iteration Spark selects the best outgoing edge of every connected component, which at
    least halves their number. The root is the lowest position; components that never co-occur with
    it in a record get their own root.
    """
    cost = -F.round("information", EDGE_WEIGHT_DECIMALS)
    candidates = materialize(
        mutual_info.select(F.struct(cost, "pos_a", "pos_b").alias("link"))
    )
    component_ids = {pos: pos for pos in positions}
    components = {pos: [pos] for pos in positions}
    neighbours: dict[int, dict[int, float]] = {pos: {} for pos in positions}
    while len(components) > 1 and (
        best_edges := _find_best_edges(candidates, component_ids)
    ):
        for edge_cost, a, b in best_edges:
            neighbours[a][b] = neighbours[b][a] = abs(edge_cost)
            smaller, larger = sorted(
                [component_ids[a], component_ids[b]], key=lambda c: len(components[c])
            )
            component_ids.update(dict.fromkeys(components[smaller], larger))
            components[larger] += components.pop(smaller)
    edges = [TreeEdge(min(component), None, None) for component in components.values()]
    for edge in edges:
        children = neighbours[edge.pos].items()
        edges.extend(
            TreeEdge(pos, edge.pos, weight)
            for pos, weight in children
            if pos != edge.parent
        )
    return sorted(edges)


def _find_best_edges(
    candidates: DataFrame, component_ids: dict[int, int]
) -> set[tuple[float, int, int]]:
    """Return the lowest-cost outgoing edge of each component, breaking ties by position."""
    id_array = constants.integer_array(
        component_ids.get(pos) for pos in range(max(component_ids) + 1)
    )
    ends = [F.get(id_array, f"link.{end}") for end in ("pos_a", "pos_b")]
    outgoing = candidates.filter(ends[0] != ends[1]).withColumn(
        "group", F.explode(F.array(*ends))
    )
    return {
        tuple(edge)
        for _, edge in outgoing.groupBy("group").agg(F.min("link")).collect()
    }


def _parents(tree: list[TreeEdge]) -> Column:
    """Return a constant array of each position's parent, with null where it has none."""
    parents = {edge.pos: edge.parent for edge in tree}
    return constants.integer_array(
        parents.get(pos) for pos in range(max(parents, default=0) + 1)
    )
