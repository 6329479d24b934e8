"""Hamming-distance self-join of 64-bit fingerprints, using a pairwise traversal of a binary trie.

Each node pair tracks the Hamming distance between its two prefixes. Child pairs accumulate that distance and are
pruned once it exceeds the distance budget. Spark traverses the top of the trie and keeps descending into large
subtrees, so a skewed prefix is split like any other. Pairs of small subtrees are processed locally within tasks.

Near the root almost every node exists, so the full budget would prune nothing. By the pigeonhole principle, two
matching fingerprints have at most half of their differing bits in one of their halves. The join therefore uses two
tries, each starting with a different half, and allows only half the budget within that half. This loses no matches.
"""

from collections.abc import Iterator
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.groups import UnionFind
from tickerlake.llm.tasks import configure_session_for_udfs
from tickerlake.operators.lookup import lookup_join
from tickerlake.workspace import stored_copy

_BITS = 64
_LEVELS_PER_STEP = 4
_FRONTIER_PAIRS = 1 << 15


def find_trie_links(
    fingerprints: DataFrame, max_distance: int, max_subtree_leaves: int = 1 << 15
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all `fingerprint` pairs within `max_distance`.

    Tasks compare pairs of subtrees with at most `max_subtree_leaves` leaves each and emit spanning forests of the matches.
    """
    spark = fingerprints.sparkSession
    configure_session_for_udfs(spark)
    rotations_expr = f"stack(2, false, fingerprint, true, {_swap_halves_sql('fingerprint')}) AS (swapped, leaf)"
    leaves = fingerprints.select("fingerprint").distinct().selectExpr(rotations_expr)
    pairs = spark.sql(
        "SELECT swapped, 0L AS a, 0L AS b, 0 AS errors FROM VALUES (false), (true) AS tries(swapped)"
    )
    forests = []
    for depth in range(_LEVELS_PER_STEP, _BITS + 1, _LEVELS_PER_STEP):
        node_leaves = stored_copy(leaves).withColumn(
            "node", F.shiftrightunsigned("leaf", _BITS - depth)
        )
        children = _expand_child_pairs(pairs, node_leaves).filter(
            F.col("errors") <= _distance_budget(depth, max_distance)
        )
        pairs = stored_copy(
            children.withColumn("small", F.col("size") <= max_subtree_leaves)
        )
        node_flags = pairs.selectExpr(
            "swapped", "explode(array(a, b)) AS node", "small"
        ).groupBy("swapped", "node")
        node_flags = node_flags.agg(
            F.expr("any(small) AS ends_here"), F.expr("any(NOT small) AS goes_on")
        )
        node_leaves = lookup_join(
            node_leaves, node_flags, ["swapped", "node"], ["leaf"]
        )
        forests.append(
            _link_subtree_pairs(
                pairs.filter("small"),
                node_leaves.filter("ends_here"),
                depth,
                max_distance,
            )
        )
        pairs = pairs.filter("NOT small")
        leaves = node_leaves.filter("goes_on").select("swapped", "leaf")
        if pairs.isEmpty():
            break
    endpoint_exprs = [
        f"IF(swapped, {_swap_halves_sql(endpoint)}, {endpoint}) AS {endpoint}"
        for endpoint in "ab"
    ]
    return reduce(DataFrame.union, forests).selectExpr(*endpoint_exprs)


def _swap_halves_sql(column: str) -> str:
    return f"shiftleft({column}, 32) | shiftrightunsigned({column}, 32)"


def _distance_budget(depth: int, max_distance: int) -> int:
    """Return the maximum Hamming distance allowed for a node pair at this depth."""
    return max_distance // 2 if depth <= _BITS // 2 else max_distance


def _expand_child_pairs(pairs: DataFrame, node_leaves: DataFrame) -> DataFrame:
    """Expand `pairs` one step into non-empty child pairs, with their distance (`errors`) and larger subtree `size`."""
    nodes = node_leaves.groupBy("swapped", "node").count()
    nodes = nodes.select(
        "swapped", F.shiftrightunsigned("node", _LEVELS_PER_STEP), "node", "count"
    )
    return (
        pairs.join(nodes.toDF("swapped", "a", "child_a", "size_a"), ["swapped", "a"])
        .join(nodes.toDF("swapped", "b", "child_b", "size_b"), ["swapped", "b"])
        .filter("a <> b OR child_a <= child_b")
        .selectExpr(
            "swapped",
            "child_a AS a",
            "child_b AS b",
            f"errors + bit_count((child_a ^ child_b) & {(1 << _LEVELS_PER_STEP) - 1}) AS errors",
            "greatest(size_a, size_b) AS size",
        )
    )


def _link_subtree_pairs(
    pairs: DataFrame, node_leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    subtrees = node_leaves.groupBy("swapped", "node").agg(F.collect_list("leaf"))
    return (
        pairs.join(subtrees.toDF("swapped", "a", "leaves_a"), ["swapped", "a"])
        .join(subtrees.toDF("swapped", "b", "leaves_b"), ["swapped", "b"])
        .selectExpr(
            "swapped", "errors", "leaves_a", "IF(a = b, array(), leaves_b) AS leaves_b"
        )
        .mapInArrow(
            partial(_compute_spanning_links, depth=depth, max_distance=max_distance),
            "swapped boolean, a long, b long",
        )
    )


def _compute_spanning_links(
    batches: Iterator[pa.RecordBatch], depth: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for swapped, prefix_distance, *subtrees in zip(*batch.columns):
            left, right = (
                np.sort(subtree.values.to_numpy().view(np.uint64))
                for subtree in subtrees
            )
            leaves = np.concatenate([left, right])
            root_pair = [
                0,
                len(left),
                len(left) if len(right) else 0,
                len(leaves),
                prefix_distance.as_py(),
            ]
            forest = UnionFind(len(leaves))
            for a, b in _find_close_leaf_pairs(leaves, root_pair, depth, max_distance):
                forest.link(a, b)
            non_roots = np.flatnonzero(forest.roots != np.arange(len(leaves)))
            signed_leaves = leaves.view(np.int64)
            columns = [
                np.full(len(non_roots), swapped.as_py()),
                signed_leaves[non_roots],
                signed_leaves[forest.roots[non_roots]],
            ]
            yield pa.record_batch(columns, names=["swapped", "a", "b"])


def _find_close_leaf_pairs(
    leaves: np.ndarray, root_pair: list[int], root_depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of leaves within `max_distance` of each other.

    A node is a range of sorted leaves; a node pair is two ranges and their prefix distance. Pairs are traversed
    depth first in batches, so memory stays bounded regardless of the number of matches.
    """

    @cache
    def cumulative_bit_counts(depth: int) -> np.ndarray:
        return np.cumulative_sum(
            (leaves >> (_BITS - 1 - depth)) & 1, dtype=np.int32, include_initial=True
        )

    stack = [(root_depth, np.array(root_pair, np.int32)[:, None])]
    while stack:
        depth, frontier = stack.pop()
        is_leaf_pair = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        # Both nodes hold a single leaf, so one XOR replaces the rest of the traversal.
        a = frontier[0, is_leaf_pair]
        b = frontier[2, is_leaf_pair]
        is_match = np.bitwise_count(leaves[a] ^ leaves[b]) <= max_distance
        yield a[is_match], b[is_match]
        if is_leaf_pair.all():
            continue
        a_start, a_stop, b_start, b_stop, distances = frontier[:, ~is_leaf_pair]
        bit_counts = cumulative_bit_counts(depth)
        a_split = a_stop - bit_counts[a_stop] + bit_counts[a_start]
        b_split = b_stop - bit_counts[b_stop] + bit_counts[b_start]
        children = np.hstack(
            [
                (a_start, a_split, b_start, b_split, distances),
                (a_split, a_stop, b_split, b_stop, distances),
                (a_start, a_split, b_split, b_stop, distances + 1),
                (a_split, a_stop, b_start, b_split, distances + 1),
            ]
        )
        a_start, a_stop, b_start, b_stop, distances = children
        is_valid = (a_start < a_stop) & (b_start < b_stop) & (a_start <= b_start)
        children = children[
            :, is_valid & (distances <= _distance_budget(depth + 1, max_distance))
        ]
        for offset in range(0, children.shape[1], _FRONTIER_PAIRS):
            stack.append((depth + 1, children[:, offset : offset + _FRONTIER_PAIRS]))
