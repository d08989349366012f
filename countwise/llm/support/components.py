"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.support.skew import with_group_aggregates
from countwise.sources.scratch import ScratchTables


def connected_components(edges: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots have no row of their own. The edge count never grows, and high-degree nodes are salted to
    avoid skew. Intermediate steps and the result are materialized in ``scratch``.
    """
    edges = scratch.write(_canonicalize_edges(edges))
    while not _is_forest_of_stars(edges):
        previous_edges = edges
        large_star_edges = scratch.write(_large_star(previous_edges))
        edges = scratch.write(_small_star(large_star_edges))
        scratch.release(previous_edges, large_star_edges)
    return edges.toDF("node", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        F.col("other") > F.col("node")
    )
    return larger_neighbours.select("other", F.least("node", "smallest")).toDF(
        "node", "other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    source_node = F.when(F.col("other") == F.col("smallest"), F.col("node")).otherwise(
        F.col("other")
    )
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(source_node, "smallest")
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(
        F.min("other").alias("smallest"), F.count("*").alias("degree")
    )
    return node_stats.filter(
        (F.col("smallest") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, "node", "other", smallest=(F.min, "other"))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``node`` > ``other``, and deduplicate."""
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    return (
        non_loop_edges.select(F.greatest("a", "b"), F.least("a", "b"))
        .toDF("node", "other")
        .distinct()
    )
