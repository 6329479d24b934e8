"""Weighted PageRank, where an edge's weight is the number of groups that its two nodes share.

Rank propagates from nodes to intermediate vertices (pools) and back. A large group is a single pool, so its cost is
linear in its size rather than quadratic. Small groups are merged into weighted edges, so a pair costs the same
however often it co-occurs. Edges are undirected, which lets Chebyshev acceleration (Golub and Varga, 1961) converge
in a third of the steps of power iteration.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tickerlake.operators.affiliation import count_shared_small_groups
from tickerlake.workspace import cached, stored_copy

LINKS_PER_SALT = 500_000

_MAX_UNPOOLED_MEMBERS = 4
_LINKS_PER_TASK = 1_000_000
_MIN_LINKS_PER_CORE = 50_000
_CHECKPOINT_INTERVAL = 4
_MAX_ITERATIONS = 400


class _PartitionedLinks(NamedTuple):
    """Outgoing links partitioned by `node` or `pool`. `hubs` holds the `salts` count of each hot key, if any."""

    name: str
    links: DataFrame
    partitions: int
    hubs: DataFrame | None


def page_rank(
    memberships: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return `strength` and `score` (within relative `tolerance`) for each `node` from `get_shared_memberships`."""
    links = stored_copy(_build_pool_links(memberships))
    nodes = links.filter("strength IS NOT NULL")

    # `share` is a node's rank contribution per unit of strength (weighted degree).
    state = nodes.selectExpr(
        "node", f"1D / strength / {1 - damping}D AS share", "0D AS last_share"
    )
    chebyshev_weights = _chebyshev_weights(damping)
    with _partition_links(links, "node") as by_node, _partition_links(
        links, "pool"
    ) as by_pool:
        for _ in range(_MAX_ITERATIONS // _CHECKPOINT_INTERVAL):
            for chebyshev_weight in islice(chebyshev_weights, _CHECKPOINT_INTERVAL):
                state = _run_iteration(
                    state, by_node, by_pool, damping, chebyshev_weight
                )
            state = stored_copy(state)
            # Estimate the remaining error by summing the last change geometrically over all further iterations.
            num_nodes, max_change = state.selectExpr(
                "count(*)", "max(abs(try_divide(last_share, plain) - 1))"
            ).first()
            if not num_nodes or 2 * max_change / (1 - damping) <= tolerance:
                score = f"plain * strength * {1 - damping}D / {num_nodes} AS score"
                return state.join(nodes, "node").selectExpr("node", "strength", score)
    raise ArithmeticError(
        f"PageRank didn't reach a tolerance of {tolerance} in {_MAX_ITERATIONS} steps"
    )


def _build_pool_links(memberships: DataFrame) -> DataFrame:
    """Build node-pool links: `weight` scales the rank a node receives, and `gives` marks whether it also contributes.

    Every node has a private pool, from which its small-group neighbours receive rank. The link to that pool also
    subtracts the node's own contributions to group pools and carries its state, so each iteration reads the state
    only once. Only that link has a non-null `strength`.
    """
    is_large_group = f"group_size > {_MAX_UNPOOLED_MEMBERS}"
    members = memberships.filter("node IS NOT NULL")
    nodes = members.groupBy("node").agg(
        F.expr("sum(group_size - 1) AS strength"),
        F.expr(f"count_if({is_large_group}) AS pools"),
    )
    edges = count_shared_small_groups(members, _MAX_UNPOOLED_MEMBERS).filter(
        "node <> other"
    )
    private_links = nodes.selectExpr(
        "node",
        "concat('n', node) AS pool",
        "-pools AS weight",
        "true AS gives",
        "strength",
    )
    group_links = members.filter(is_large_group).selectExpr(
        "node", "concat('g', group) AS pool", "1L AS weight", "true AS gives"
    )
    direct_links = edges.selectExpr(
        "node", "concat('n', other) AS pool", "weight", "false AS gives"
    )
    return private_links.unionByName(
        group_links.unionByName(direct_links), allowMissingColumns=True
    )


@contextmanager
def _partition_links(links: DataFrame, end: str) -> Iterator[_PartitionedLinks]:
    """Partition, sort and cache the links once for all joins on `end`. Lost partitions are recomputed from `links`."""
    num_links = links.count()
    num_cores = links.sparkSession.sparkContext.defaultParallelism
    # Spark doesn't treat a single partition as partitioned by key, so joins would reshuffle it in every iteration.
    num_partitions = max(
        num_links // _LINKS_PER_TASK + 1,
        min(num_links // _MIN_LINKS_PER_CORE, num_cores),
        2,
    )
    hubs = stored_copy(
        links.groupBy(end)
        .agg(F.expr(f"count(*) div {LINKS_PER_SALT} + 1 AS salts"))
        .filter("salts > 1")
    )
    outgoing = links.filter("gives") if end == "node" else links
    partition_cols = [end]
    if hubs.isEmpty():
        hubs = None
    else:
        salt = F.expr("pmod(xxhash64(node, pool), coalesce(salts, 1))")
        outgoing = (
            outgoing.join(F.broadcast(hubs), end, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )
        partition_cols.append("salt")
    with cached(
        outgoing.repartition(num_partitions, *partition_cols).sortWithinPartitions(
            *partition_cols
        )
    ) as cached_links:
        yield _PartitionedLinks(end, cached_links, num_partitions, hubs)


def _group_by_endpoint(contributions: DataFrame, end: _PartitionedLinks) -> GroupedData:
    """Group contributions by endpoint, co-partitioned with its links so that the next join needs no shuffle.

    A hub receives too many rows for one task, so if there are hubs, contributions are pre-aggregated map-side.
    """
    return (
        contributions.repartition(end.partitions, end.name)
        if end.hubs is None
        else contributions
    ).groupBy(end.name)


def _join_to_links(values: DataFrame, end: _PartitionedLinks) -> DataFrame:
    """Join one row per `node` or `pool` to its links. Hub rows are replicated once per salt."""
    if end.hubs is None:
        return end.links.join(values.hint("merge"), end.name)
    with_salt_counts = values.join(F.broadcast(end.hubs), end.name, "left")
    replicated = with_salt_counts.selectExpr(
        "* EXCEPT (salts)", "explode(sequence(0, coalesce(salts, 1) - 1)) AS salt"
    )
    return end.links.join(replicated.hint("merge"), [end.name, "salt"])


def _run_iteration(
    state: DataFrame,
    by_node: _PartitionedLinks,
    by_pool: _PartitionedLinks,
    damping: float,
    chebyshev_weight: float,
) -> DataFrame:
    """Run one iteration: `plain` is the power iteration result, and `share` extrapolates it by `chebyshev_weight`."""
    sent = _join_to_links(state, by_node).selectExpr(
        "pool", "share", "IF(strength IS NULL, NULL, last_share) AS older"
    )
    pool_totals = _group_by_endpoint(sent, by_pool).agg(
        F.expr("sum(share) AS pooled"), F.expr("max(older) AS older")
    )
    received = _join_to_links(pool_totals, by_pool).selectExpr(
        "node",
        "strength",
        "weight * pooled AS flow",
        "IF(strength IS NULL, NULL, pooled) AS last_share",
        "IF(strength IS NULL, NULL, older) AS older",
    )
    power_step_sql = f"({damping}D * sum(flow) + 1) / max(strength)"
    return _group_by_endpoint(received, by_node).agg(
        F.expr("max(last_share) AS last_share"),
        F.expr(f"{power_step_sql} AS plain"),
        F.expr(
            f"max(older) + {chebyshev_weight}D * ({power_step_sql} - max(older)) AS share"
        ),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Yield weights, rounded so they soon repeat and Spark can reuse generated code. The fixed point is unaffected."""
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield round(weight, 4)
