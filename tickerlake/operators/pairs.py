"""Generate pairs of nodes that share a group, for jobs that output the pairs themselves."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.totals import row_count, with_group_aggregates

TILE_SIDE = 256


def get_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Add `group_size` and keep groups with more than one node. Input must be unique on `node` and `group`."""
    return with_group_aggregates(
        memberships, ["group"], ["node"], {"group_size": row_count()}
    ).filter("group_size > 1")


def generate_group_pairs(
    memberships: DataFrame, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Self-join `get_shared_memberships` output on group, returning structs `a` and `b` with `a.node < b.node`.

    The pairs of a large group are split into square tiles with separate join keys, which distributes them across
    the cluster without dropping any.
    """
    num_tiles_sql = f"((group_size - 1) div {tile_side} + 1)"
    tiled = memberships.select(
        "group",
        F.struct(*memberships.drop("group", "group_size").columns).alias("member"),
        F.expr(f"pmod(xxhash64(node), {num_tiles_sql}) AS own"),
        F.expr(f"explode(sequence(0, {num_tiles_sql} - 1)) AS other"),
    )
    left = tiled.selectExpr(
        "group", "own AS tile_row", "other AS tile_column", "member AS a"
    )
    right = tiled.selectExpr(
        "group", "other AS tile_row", "own AS tile_column", "member AS b"
    )
    # Force a sort-merge join: a broadcast join would leave all tiles of a group in the task that read it.
    joined = left.hint("merge").join(right, ["group", "tile_row", "tile_column"])
    return joined.filter("a.node < b.node").select("a", "b")
