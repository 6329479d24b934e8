"""Test the skew-resistant operators against brute-force reference implementations."""

import datetime
import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tickerlake.operators import lookup, pagerank, totals
from tickerlake.operators.affiliation import find_four_cycle_links, count_neighbours
from tickerlake.operators.chunking import chunk_by_bytes, chunk_by_count
from tickerlake.operators.components import connected_components
from tickerlake.operators.pairs import generate_group_pairs, get_shared_memberships
from tickerlake.operators.ranks import median, rank_values
from tickerlake.operators.running import (
    fit_quantile_bucketizer,
    with_running_aggregates,
)
from tickerlake.operators.sliding import with_rolling_aggregates
from tickerlake.operators.totals import Aggregate, row_count, with_group_aggregates
from tickerlake.session import briefly_set
from tickerlake.workspace import stored_copy


@pytest.mark.parametrize("salt_by", [["at"], []], ids=["salted", "unsalted"])
@pytest.mark.parametrize(
    "broadcast_bytes", [lookup.BROADCAST_BYTES, -1], ids=["small facts", "large facts"]
)
def test_lookup_join_matches_left_join(spark, monkeypatch, broadcast_bytes, salt_by):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", broadcast_bytes)
    rows = [(["hot", None, f"k{i}"][i % 3], i) for i in range(90)]
    lookup_rows = [
        ("hot", 1),
        ("hot", 2),
        ("k2", None),
        ("k5", 5),
        ("unused", 6),
        (None, 7),
    ]
    dfs = spark.createDataFrame(rows, "key string, at int"), spark.createDataFrame(
        lookup_rows, "key string, fact int"
    )
    joined_df = lookup.lookup_join(*dfs, ["key"], salt_by)
    matches = {"hot": [1, 2], "k5": [5]}
    assert_same_rows(
        joined_df.collect(),
        [(key, i, value) for key, i in rows for value in matches.get(key, [None])],
    )


def test_running_aggregates_match_window_functions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "cold", None]), i, rng.choice([None, 1, 5, -3]))
        for i in range(300)
    ]
    df = spark.createDataFrame(rows, "key string, at int, v int")
    result_df = with_running_aggregates(
        df,
        ["key"],
        F.floor(F.col("at") / 7),
        ["at"],
        before={"total": Aggregate(F.sum, F.col("v"))},
        after={"least": Aggregate(F.min, F.col("v") * F.col("at"))},
    )
    window = "PARTITION BY key ORDER BY at ROWS BETWEEN"
    expected_df = df.selectExpr(
        "*",
        f"sum(v) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING)",
        f"min(v * at) OVER ({window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)",
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_group_aggregates_match_window_functions(spark):
    df = spark.range(500).selectExpr("IF(id < 300, 0, id div 3) AS key", "id")
    result_df = with_group_aggregates(
        df,
        ["key"],
        ["id"],
        {"rows": row_count(), "last": Aggregate(F.max, F.col("id"))},
    )
    expected_df = df.selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "max(id) OVER (PARTITION BY key)"
    )
    assert_same_rows(result_df.collect(), expected_df.collect())


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(20_000).selectExpr("IF(id < 19000, id, id * 100000000000) AS seq")
    buckets = (
        fit_quantile_bucketizer(df, "seq")
        .transform(df)
        .groupBy("block")
        .count()
        .collect()
    )
    assert max(bucket["count"] for bucket in buckets) < 2_000


def test_ranks_and_medians_are_exact(spark):
    rng = random.Random(2)
    candidates = [
        0.0,
        -0.0,
        1.0,
        1.0000001,
        -1.0,
        5e-324,
        -5e-324,
        1e300,
        -1e300,
        2.5,
        0.3,
    ]
    groups = {
        size: rng.choices(candidates, k=size) for size in [1, 2, 3, 4, 10, 51, 200]
    }
    df = spark.createDataFrame(
        [(key, v) for key, values in groups.items() for v in values],
        "key int, v double",
    )
    ranked_df = rank_values(df, ["key"], "v")
    for row in ranked_df.collect():
        values = groups[row.key]
        assert (row.below, row.ties, row.total) == (
            sum(v < row.v for v in values),
            values.count(row.v),
            len(values),
        )
    medians = dict(ranked_df.groupBy("key").agg(median("v")).collect())
    assert medians == {key: statistics.median(values) for key, values in groups.items()}


@pytest.mark.parametrize("span", [1, 2, 7])
def test_rolling_aggregates_respect_window_bounds(spark, span):
    rng = random.Random(3)
    start_date = datetime.date(1969, 12, 1)
    values = {
        start_date + datetime.timedelta(days): rng.randrange(50)
        for days in rng.sample(range(80), 45)
    }
    df = spark.createDataFrame(
        [("A", *item) for item in values.items()], "symbol string, day date, v int"
    )
    aggregates = {
        name: Aggregate(getattr(F, name), F.col("v")) for name in ("sum", "min", "max")
    }
    windows = {
        day: [
            v for other_day, v in values.items() if 0 <= (day - other_day).days < span
        ]
        for day in values
    }
    expected = [
        ("A", day, values[day], sum(window), min(window), max(window))
        for day, window in windows.items()
    ]
    assert_same_rows(with_rolling_aggregates(df, span, aggregates).collect(), expected)


def make_sized_records(spark, sizes_by_feed, capacity):
    rows = [
        (feed, f"S{seq}", seq, size, capacity)
        for feed, sizes in sizes_by_feed.items()
        for seq, size in enumerate(sizes)
    ]
    return spark.createDataFrame(
        rows,
        "feed string, symbol string, seq bigint, record_bytes bigint, capacity bigint",
    )


@pytest.mark.parametrize("capacity", [97, 1000, 999_936])
def test_chunk_by_bytes_respects_capacity_and_assigns_consecutive_ids(spark, capacity):
    rng = random.Random(capacity)
    boundary_sizes = [
        max(capacity // parts + delta, 1)
        for parts in range(1, 40)
        for delta in (-1, 0, 1)
    ]
    sizes = {
        "edges": rng.choices(boundary_sizes, k=1500),
        "uneven": [
            max(int(capacity * 1.2 * rng.random() ** 4), 1) for _ in range(1500)
        ],
        "halves": [capacity // 2 + 1] * 20,
        "single": [1],
        "oversize": [capacity + 1],
    }
    rows = chunk_by_bytes(
        make_sized_records(spark, sizes, capacity), ["feed"]
    ).collect()
    assert len(rows) == sum(map(len, sizes.values()))
    assert all((row.chunk is None) == (row.record_bytes > capacity) for row in rows)
    for feed in sizes:
        chunk_bytes = Counter()
        for row in rows:
            if row.feed == feed and row.chunk:
                chunk_bytes[row.chunk] += row.record_bytes
        assert sorted(chunk_bytes) == list(range(1, len(chunk_bytes) + 1))
        assert all(num_bytes <= capacity for num_bytes in chunk_bytes.values())
        assert len(chunk_bytes) <= 1 + 2 * chunk_bytes.total() / capacity


def test_chunk_by_bytes_packs_small_records_efficiently(spark):
    chunked_df = chunk_by_bytes(
        make_sized_records(spark, {"price": [100] * 5000}, 10_000), ["feed"]
    )
    assert chunked_df.agg(F.max("chunk")).first()[0] <= 52


def test_chunks_do_not_depend_on_partitioning_or_cluster_size(spark, monkeypatch):
    records = make_sized_records(
        spark, {"news": random.Random(4).choices(range(1, 300), k=400)}, 1000
    )
    expected = chunk_by_bytes(records, ["feed"]).collect()
    monkeypatch.setattr(totals, "_FEWEST_BLOCKS", 1000)
    assert_same_rows(
        chunk_by_bytes(records.repartition(3), ["feed"]).collect(), expected
    )


def test_chunk_by_count_preserves_all_records(spark):
    records = make_sized_records(
        spark, {"one": [9] * 11, "two": [10] * 11, "single": [5]}, 100
    )
    rows = sorted(chunk_by_count(records, ["feed"]).collect(), key=lambda row: row.seq)
    chunks = {
        feed: [row.chunk for row in rows if row.feed == feed]
        for feed in ("one", "two", "single")
    }
    assert chunks == {"one": [1] * 11, "two": [1] * 6 + [2] * 5, "single": [1]}


@pytest.fixture(scope="module")
def groups():
    """Generate many small groups, a high-degree hub, overlapping large groups and a long chain of weight-2 edges."""
    rng = random.Random(5)
    nodes = [f"N{index:03d}" for index in range(150)]
    small_groups = [set(rng.sample(nodes, rng.randint(1, 4))) for _ in range(160)]
    hub_groups = [{"BUSY", node} for node in rng.choices(nodes, k=60)]
    large_groups = [set(nodes[:40]), set(nodes[30:65]), set(rng.sample(nodes, 25))]
    chain = rng.sample([f"C{index:03d}" for index in range(120)], 120)
    return (
        small_groups
        + hub_groups
        + large_groups
        + 2 * [set(edge) for edge in zip(chain, chain[1:])]
    )


@pytest.fixture(scope="module")
def shared(spark, groups):
    rows = [(node, group_id) for group_id, group in enumerate(groups) for node in group]
    return stored_copy(
        get_shared_memberships(spark.createDataFrame(rows, "node string, group bigint"))
    )


@pytest.fixture(scope="module")
def weights(groups):
    return Counter(pair for group in groups for pair in combinations(sorted(group), 2))


@pytest.mark.parametrize("tile_side", [3, 256])
def test_tiling_generates_each_pair_once_per_group(shared, weights, tile_side):
    pairs = generate_group_pairs(shared, tile_side).select("a.node", "b.node").collect()
    assert Counter(map(tuple, pairs)) == weights


@pytest.mark.parametrize("per_salt", [2, 20, 1000])
def test_neighbour_counts_are_exact_regardless_of_salting(shared, weights, per_salt):
    assert dict(count_neighbours(shared, per_salt).collect()) == Counter(
        node for pair in weights for node in pair
    )


def test_connected_components_of_nodes_sharing_multiple_groups(shared, weights):
    components = defaultdict(set)
    for (a, b), weight in weights.items():
        if weight >= 2:
            merged = components[a] | components[b] | {a, b}
            components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(find_four_cycle_links(shared)).collect(), expected
    )


def test_large_groups_are_linked_without_enumerating_all_pairs(spark):
    memberships = spark.range(50_000).selectExpr(
        "string(id) AS node", "explode(array(1L, 2L)) AS group"
    )
    assert find_four_cycle_links(get_shared_memberships(memberships)).count() == 50_000
    degrees_df = count_neighbours(get_shared_memberships(memberships))
    assert degrees_df.groupBy("neighbors").count().collect() == [(49_999, 50_000)]


def test_page_rank_with_salted_edges_matches_exact_solution(
    shared, weights, monkeypatch
):
    monkeypatch.setattr(pagerank, "LINKS_PER_SALT", 10)
    nodes = sorted({node for pair in weights for node in pair})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (a, b), weight in weights.items():
        adjacency[nodes.index(a), nodes.index(b)] = adjacency[
            nodes.index(b), nodes.index(a)
        ] = weight
    strengths = adjacency.sum(axis=0)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * adjacency / strengths,
        np.full(len(nodes), 0.15 / len(nodes)),
    )

    ranks = sorted(pagerank.page_rank(shared).collect())
    assert [(row.node, row.strength) for row in ranks] == list(zip(nodes, strengths))
    assert [row.score for row in ranks] == pytest.approx(scores, rel=1e-9)


def sum_shuffle_metric(df, metric):
    """Execute `df` and sum `metric` over all shuffle exchanges in its physical plan."""

    def sum_subtree(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(plan.children().apply(index))
            for index in range(plan.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def ring(spark):
    """Build memberships for a ring of 100 nodes, where adjacent nodes share 30 two-member groups."""
    endpoints_expr = "explode(array(string(id % 100), string((id + 1) % 100))) AS node"
    return stored_copy(
        get_shared_memberships(
            spark.range(3000).selectExpr(endpoints_expr, "id AS group")
        )
    )


def test_page_rank_iteration_shuffles_each_edge_once_regardless_of_group_count(
    spark, ring, monkeypatch
):
    shuffle_record_counts = []

    def measure_and_materialize(df):
        shuffle_record_counts.append(sum_shuffle_metric(df, "shuffleRecordsWritten"))
        return stored_copy(df)

    monkeypatch.setattr(pagerank, "stored_copy", measure_and_materialize)
    with briefly_set(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        ranks = pagerank.page_rank(ring).collect()
    assert [(row.strength, row.score) for row in ranks] == 100 * [
        (60, pytest.approx(0.01, rel=1e-9))
    ]
    # The materialized nodes are shuffled once. Each iteration shuffles one record per edge direction,
    # plus one to and one from each node's private pool.
    assert 0 < shuffle_record_counts[-1] <= 100 + 400 * pagerank._CHECKPOINT_INTERVAL


def test_neighbours_in_small_groups_are_counted_without_shuffling_bitmaps(ring):
    degrees_df = count_neighbours(ring)
    assert 0 < sum_shuffle_metric(degrees_df, "dataSize") < 200 * ring.count()
    assert dict(degrees_df.collect()) == {str(node): 2 for node in range(100)}


def test_neighbour_in_both_small_and_large_group_is_counted_once(spark):
    # The first large group spans two ID ranges. In every ten nodes, only the pair (0, 1) spans both large groups.
    groups_expr = "explode(array(IF(id % 10 > 0, -1L, -2L), id div 2)) AS group"
    degrees_df = count_neighbours(
        get_shared_memberships(
            spark.range(50_000).selectExpr("id AS node", groups_expr)
        )
    )
    expected = {
        node: {0: 5_000, 1: 45_000}.get(node % 10, 44_999) for node in range(50_000)
    }
    assert dict(degrees_df.collect()) == expected
