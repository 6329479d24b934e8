"""Graph metrics for affiliation networks, where nodes are connected through shared group membership.

All operators take the output of `get_shared_memberships`. The node-to-node projection would have n^2 edges for a
group of size n, so they work directly on the bipartite graph and enumerate pairs only for small groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.totals import Aggregate, row_count, with_group_aggregates
from tickerlake.workspace import checkpoint_dataframe, stored_copy

MEMBERS_PER_SALT = 4096

_MAX_LISTED_MEMBERS = 16


def find_four_cycle_links(memberships: DataFrame) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all node pairs that share two or more groups.

    Two nodes and two shared groups form a four-cycle. Each cycle is found from its highest-degree vertex, along
    paths that only visit lower-ranked vertices (Chiba and Nishizeki, 1985), so no path runs *through* a
    high-degree group or node unless it is adjacent to one that ranks even higher.
    """
    with_degrees = with_group_aggregates(
        memberships, ["node"], ["group"], {"degree": row_count()}
    )
    edges = with_degrees.filter("degree > 1").selectExpr(
        "struct(degree, node, IF(false, group, NULL) AS group) AS node",
        "struct(group_size AS degree, IF(false, node, NULL) AS node, group) AS group",
    )
    bidirectional_expr = "inline(array(struct(node AS middle, group AS far), struct(group AS middle, node AS far)))"
    directed_edges = checkpoint_dataframe(edges).selectExpr(bidirectional_expr)
    oriented_edges = directed_edges.filter("far > middle").withColumnRenamed(
        "far", "top"
    )
    paths = oriented_edges.join(directed_edges, "middle").filter("far < top")
    aggregates = {
        "paths": row_count(),
        "first_via": Aggregate(F.min, F.col("middle.node")),
    }
    cycle_paths = with_group_aggregates(
        paths, ["top", "far"], ["middle"], aggregates
    ).filter("paths > 1")

    # If the path endpoints are nodes, link them directly. If they are groups, connect all nodes that belong to
    # both; a star centred on the smallest node is sufficient.
    return cycle_paths.selectExpr(
        "coalesce(top.node, middle.node) AS a", "coalesce(far.node, first_via) AS b"
    )


def count_shared_small_groups(memberships: DataFrame, max_group_size: int) -> DataFrame:
    """Count shared groups of up to `max_group_size` members as `weight` per (`node`, `other`), including self-pairs."""
    small_memberships = memberships.filter(F.col("group_size") <= max_group_size)
    groups = small_memberships.groupBy("group").agg(
        F.collect_list(F.struct("node")).alias("members")
    )
    pairs = groups.withColumn("node", F.explode("members.node")).withColumn(
        "other", F.explode("members.node")
    )
    return (
        pairs.filter("other IS NOT NULL")
        .groupBy("node", "other")
        .agg(F.count("*").alias("weight"))
    )


def count_neighbours(
    memberships: DataFrame, members_per_salt: int = MEMBERS_PER_SALT
) -> DataFrame:
    """Return the exact number of other nodes that share a group with each `node`, as `neighbors`.

    Large groups are encoded as bitmaps over buckets of 32,768 node IDs, and each node counts the union of its groups'
    bitmaps. IDs are assigned in order of each node's largest group, so that a large group needs few bitmaps. Even a
    sparse bitmap takes 4 KB, so neighbours in small groups are enumerated instead, and counted if not in that union.
    """
    large_memberships = memberships.filter(F.col("group_size") > _MAX_LISTED_MEMBERS)
    largest_groups = large_memberships.groupBy("node").agg(
        F.max(F.struct("group_size", "group")).alias("widest")
    )
    node_ids = stored_copy(
        largest_groups.orderBy("widest").selectExpr(
            "node", "monotonically_increasing_id() + 1 AS number"
        )
    )
    pairs = lookup_join(
        count_shared_small_groups(memberships, _MAX_LISTED_MEMBERS),
        node_ids.toDF("other", "number"),
        ["other"],
        ["node"],
    )
    # A neighbour that belongs to no large group has no ID, so its bucket and bit position are null.
    small_group_neighbours = pairs.groupBy(
        "node", F.bitmap_bucket_number("number").alias("range")
    ).agg(
        F.count("*").alias("partners"),
        F.collect_list(F.bitmap_bit_position("number")).alias("bits"),
    )
    is_bit_set = "getbit(int(conv(hex(substring(members, int(bit div 8) + 1, 1)), 16, 10)), int(bit % 8)) = 1"
    extra_count = f"partners - size(filter(bits, bit -> {is_bit_set}))"
    neighbours = _build_neighbour_bitmaps(
        large_memberships, node_ids, members_per_salt
    ).join(small_group_neighbours, ["node", "range"], "full")
    node_count = f"coalesce(bitmap_count(members), 0) + coalesce({extra_count}, 0)"
    return neighbours.groupBy("node").agg(F.expr(f"sum({node_count}) - 1 AS neighbors"))


def _build_neighbour_bitmaps(
    memberships: DataFrame, node_ids: DataFrame, members_per_salt: int
) -> DataFrame:
    """Build a `members` bitmap per `node` and ID bucket (`range`), covering the members of all the node's groups."""
    salted = memberships.withColumn(
        "salts", F.expr(f"group_size div {members_per_salt} + 1")
    )
    bitmaps = (
        lookup_join(salted, node_ids, ["node"], ["group"])
        .groupBy("group", "salts", F.bitmap_bucket_number("number").alias("range"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("members"))
        .selectExpr(
            "group", "range", "members", "explode(sequence(0, salts - 1)) AS salt"
        )
    )
    # The bitmaps are far larger than their compressed size suggests, so they must not be broadcast.
    joined = salted.withColumn("salt", F.pmod(F.xxhash64("node"), "salts")).join(
        bitmaps.hint("merge"), ["group", "salt"]
    )
    return joined.groupBy("node", "range").agg(
        F.bitmap_or_agg("members").alias("members")
    )
