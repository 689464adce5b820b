"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no step
increases the edge count. Each step is a per-node minimum and a join, so adjacency lists are never
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from watchlake.operators.frames import exprs
from watchlake.operators.joins import skew_join
from watchlake.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its `component`, identified by its minimum node.

    The minimum node itself and isolated nodes are omitted from the result.
    """
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.filter(f"{src_col} != {dst_col}").selectExpr(
        f"greatest({src_col}, {dst_col}) AS high", f"least({src_col}, {dst_col}) AS low"
    )
    graph_df = materialize(oriented_df.distinct(), "components")
    while not _is_all_stars(graph_df):
        graph_df = materialize(_small_star(_large_star(graph_df)), "components")
    return graph_df.selectExpr("high AS node", "low AS component")


def _min_neighbours(graph_df: DataFrame) -> DataFrame:
    return graph_df.groupBy("high").agg(*exprs("min(low) AS lowest"))


def _large_star(graph_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(graph_df).withColumnRenamed("high", "low")
    joined_df = skew_join(graph_df, min_neighbours_df, ["low"], "left")
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(graph_df: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    joined_df = skew_join(graph_df, _min_neighbours(graph_df), ["high"])
    return joined_df.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_all_stars(graph_df: DataFrame) -> bool:
    """Check for convergence: every node with an edge to a smaller node has no other edges."""
    endpoints_df = graph_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, points_down)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        *exprs("bool_or(points_down) AND count(*) > 1 AS unsettled")
    )
    return nodes_df.filter("unsettled").isEmpty()
