"""Distributed connected components.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The iteration count is logarithmic in path length, the edge count
never grows, and a node's neighbours are only ever aggregated to their minimum.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelhouse.distributed.folders import materialize
from funnelhouse.distributed.shuffles import join_lookup


def connected_components(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Return `(node, root)` pairs for edges `(high, low)`, where high > low.

    The root is the smallest node in the component and has no row of its own. Each distinct value of
    `group_cols`, such as a tenant, is treated as a separate graph.
    """
    edges = materialize(edges.select(*group_cols, "high", "low").distinct())
    while not _is_star_forest(edges, group_cols):
        edges = materialize(_small_star(_large_star(edges, group_cols), group_cols))
    return edges.selectExpr(*group_cols, "high AS node", "low AS root")


def _with_min_neighbour(
    edges: DataFrame, node_col: str, group_cols: tuple[str, ...]
) -> DataFrame:
    min_df = edges.groupBy(*group_cols, F.col("high").alias(node_col)).agg(
        F.min("low").alias("least")
    )
    return join_lookup(edges, min_df, [*group_cols, node_col])


def _large_star(edges: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    joined_df = _with_min_neighbour(edges, "low", group_cols)
    return joined_df.selectExpr(*group_cols, "high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, group_cols: tuple[str, ...]) -> DataFrame:
    joined_df = _with_min_neighbour(edges, "high", group_cols)
    new_edges = joined_df.selectExpr(
        *group_cols, "if(low = least, high, low) AS high", "least AS low"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame, group_cols: tuple[str, ...]) -> bool:
    """Check that every node with an edge to a smaller node has no other edges."""
    endpoints = edges.selectExpr(
        *group_cols, "stack(2, high, true, low, false) AS (node, points)"
    )
    nodes = endpoints.groupBy(*group_cols, "node").agg(
        F.expr("any(points) AND count(*) > 1 AS tangled")
    )
    return nodes.where("tangled").isEmpty()
