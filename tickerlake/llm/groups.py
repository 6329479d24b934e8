"""Group rows into connected components using edges between distinct contents, without enumerating all pairs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.components import connected_components
from tickerlake.operators.totals import Aggregate, block_count, with_group_aggregates


class UnionFind:
    """Task-local union-find that reduces any number of edges to at most one per item."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (is_disjoint := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[is_disjoint]]
            b = self.roots[b[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_component_id(df: DataFrame, edges: DataFrame, id_column: str) -> DataFrame:
    """Add `component_id`: the minimum id among rows that share a `node` or are connected by `edges (a, b)`."""
    salted_df = df.withColumn("shard", F.pmod(F.xxhash64(id_column), block_count(df)))
    shards_df = _with_root(
        salted_df.groupBy("node", "shard").agg(F.min(id_column).alias("least")), edges
    )
    components_df = with_group_aggregates(
        shards_df,
        ["root"],
        ["node", "shard"],
        {"component_id": Aggregate(F.min, F.col("least"))},
    )
    return salted_df.join(
        components_df.select("node", "shard", "component_id"), ["node", "shard"]
    ).drop("shard")


def min_per_component(df: DataFrame, edges: DataFrame, column: str) -> DataFrame:
    """Return the minimum of `column` in each connected component, as defined by `with_component_id`."""
    nodes = _with_root(df.groupBy("node").agg(F.min(column).alias(column)), edges)
    return nodes.groupBy("root").agg(F.min(column).alias(column)).drop("root")


def _with_root(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
