"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.totals import Aggregate, with_group_aggregates
from tickerlake.workspace import stored_copy


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` of the undirected links `(a, b)` with its `root`, the minimum node of its component.

    Root nodes themselves are excluded.
    """
    edges = stored_copy(
        links.filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = stored_copy(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        directed_edges.toDF("node", "other"),
        ["node"],
        ["other"],
        {"least": Aggregate(F.min, F.col("other"))},
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    directed_edges = _with_min_neighbour(
        edges.selectExpr("stack(2, high, low, low, high)")
    )
    return (
        directed_edges.filter("other > node")
        .selectExpr("other AS high", "least(least, node) AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return (
        _with_min_neighbour(edges)
        .selectExpr("IF(other = least, node, other) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node either is a root or has a single edge, which leads to a root."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(is_high) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
