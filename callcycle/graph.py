"""Connected components of a graph represented as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callcycle.relational import named
from callcycle.skew import HotKeys
from callcycle.storage.scratch import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite materialised edges (``node`` > ``lower``) to point to their component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, edges of high-degree nodes are spread
    across tasks, and a path of length n needs about log n iterations. Runs until convergence, with
    no iteration limit.
    """
    while not _is_star_forest(edges):
        hot_keys = HotKeys(_explode_endpoints(edges), ["node"])
        edges = keep(_small_star(_large_star(edges, hot_keys), hot_keys), "edges")
    return edges


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, true, lower, false) AS (node, points)")


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named(smallest="min(lower)"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _get_min_neighbours(edges).withColumnRenamed("node", "lower")
    joined = hot_keys.join(edges, min_neighbours, ["lower"], ["node"], "left")
    return joined.selectExpr("node", "coalesce(smallest, lower) AS lower")


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its lower neighbours to the minimum of those neighbours."""
    return (
        hot_keys.join(edges, _get_min_neighbours(edges), ["node"], ["lower"])
        .selectExpr("if(lower = smallest, node, lower) AS node", "smallest AS lower")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either only incoming edges or just a single outgoing edge."""
    node_flags = (
        _explode_endpoints(edges)
        .groupBy("node")
        .agg(*named(tangled="bool_or(points) AND count(*) > 1"))
    )
    return node_flags.filter("tangled").count() == 0
