"""Tests comparing near-duplicate embedding detection and nearest neighbour search with brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    embeddings,
    brute_force_components,
    with_conflicting_columns,
)
from tickerlake.llm import pivot_index
from tickerlake.llm.corpus import read_corpus
from tickerlake.llm.multi_index import (
    MultiIndex,
    SearchConfig,
    nearest_embeddings_query,
    find_nearest_neighbours,
)
from tickerlake.llm.pivot_index import IndexConfig, near_duplicate_vectors
from tickerlake.llm.vectors import l2_normalize

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [-math.inf, 1.0],
    [1.0, 0.0, 0.0],
]


def rotate_to_cosines(
    unit_vectors: np.ndarray, cosines, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(unit_vectors.shape)
    cosines = np.reshape(cosines, (-1, 1))
    orthogonal = l2_normalize(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosines * unit_vectors + np.sqrt(1 - cosines**2) * orthogonal


def exact_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_duplicates_chains_and_dense_cluster_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base = l2_normalize(rng.standard_normal((600, 32)))
    cluster = rotate_to_cosines(
        np.repeat(base[:1], 500, axis=0), rng.uniform(0.97, 0.999, 500), rng
    )
    one_hop = rotate_to_cosines(base[:80], 0.97, rng)
    vectors = np.vstack(
        [
            base,
            cluster,
            one_hop,
            rotate_to_cosines(one_hop, 0.97, rng),
            cluster[:30],
            7 * base[100:110],
        ]
    )
    adjacency = exact_adjacency_matrix(vectors)
    components = brute_force_components(adjacency).tolist()

    actual = near_duplicate_vectors(
        embeddings(spark, vectors), shape=IndexConfig(max_tile_side=128)
    ).collect()
    degrees = adjacency.sum(axis=1).tolist()
    assert_same_rows(
        actual,
        [(i, degrees[i], min_id, i == min_id) for i, min_id in enumerate(components)],
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [base, rotate_to_cosines(base, [0.9501] * 1000 + [0.9499] * 500, rng)]
    )
    actual = np.array(
        [
            row.n_links
            for row in sorted(
                near_duplicate_vectors(embeddings(spark, vectors)).collect()
            )
        ]
    )
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.98 * expected.sum()


def test_dense_cluster_skips_pairwise_comparison(spark):
    rng = np.random.default_rng(3)
    cluster_df = embeddings(
        spark, rotate_to_cosines(np.repeat(np.eye(1, 16), 2000, axis=0), 0.995, rng)
    )
    vectors_df = cluster_df.selectExpr(
        "struct(vec_id AS high, 0L AS low) AS node", "embedding", "1L AS copies"
    )
    assert pivot_index._build_tiles(
        pivot_index._assign_pivots(vectors_df, 0.95, IndexConfig()), 2000, IndexConfig()
    ).isEmpty()


def test_multi_strip_tile_counts_each_pair_once():
    size = 600
    base_row = {
        "list": 0,
        "is_left": True,
        "is_right": True,
        "embedding": [1.0],
        "pivots": [0],
        "copies": 2,
    }
    tile = pa.Table.from_pylist([base_row | {"node": node} for node in range(size)])
    actual = pivot_index._search_tile(tile, 0.95, IndexConfig()).to_pydict()
    assert actual == {
        "node": list(range(size)),
        "links": [2 * (size - 1)] * size,
        "tied_to": [0] * size,
    }


def test_near_duplicates_with_edge_case_rows(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [1e-300, 0.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (3, [1.0, 0.01]),
    ]
    valid_rows += [(None, [0.0, 2.0]), (None, [-1.0, 0.0])]
    df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(INVALID_VECTORS, 10)])
    )
    expected = [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 3, True),
        (3, 2, 3, True),
        (3, 2, 1, False),
    ]
    expected += [
        (None, 2, 3, False),
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(10, 17)),
    ]
    assert_same_rows(near_duplicate_vectors(df).collect(), expected)


@pytest.mark.parametrize("radius", [0, 7, 8, 45, 52, 128])
def test_probe_returns_each_code_within_hamming_radius_once(radius):
    codes = np.random.default_rng(4).integers(0, 2**64, (3000, 2), np.uint64)
    codes[1:20] = codes[0] ^ (codes[1:20] & codes[21:40] & codes[41:60] & codes[61:80])
    index = MultiIndex(codes)
    seen = np.zeros(len(codes), bool)
    actual = [
        row
        for errors in range(radius // index.tables + 1)
        for row in index.probe(codes[0], errors, radius, seen)
    ]
    assert (
        sorted(actual)
        == np.flatnonzero(
            np.bitwise_count(codes ^ codes[0]).sum(axis=1) <= radius
        ).tolist()
    )


def compute_recall(rows, vectors: np.ndarray) -> float:
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    np.fill_diagonal(cosines, -2)
    assert [row.score for row in rows] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in rows], abs=1e-12
    )
    query_ids = range(0, len(vectors), 50)
    assert sorted(row[:2] for row in rows) == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert sorted(rows) == sorted(
        rows, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    return np.mean(
        [row.vec_id in np.argsort(-cosines[row.query_id])[:5] for row in rows]
    )


def test_recall_on_corpus_embeddings(spark, large_data):
    vectors = np.array(
        [
            row.embedding
            for row in sorted(read_corpus(spark, large_data, "embeddings").collect())
        ]
    )
    assert (
        compute_recall(nearest_embeddings_query(spark, large_data).collect(), vectors)
        >= 0.95
    )


@pytest.mark.parametrize(
    "kind", ["clustered", "off-centre", "narrow", "wide", "crowded"]
)
def test_recall_across_shards(spark, kind):
    rng = np.random.default_rng(5)
    noise = rng.standard_normal((2000, {"narrow": 3, "wide": 256}.get(kind, 48)))
    offsets = {
        "clustered": 3 * noise[rng.integers(20, size=2000)],
        "off-centre": 4,
        "crowded": 10 * (np.arange(2000)[:, None] % 3 == 0),
    }
    vectors = noise + offsets.get(kind, 0)
    df = embeddings(spark, vectors)
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), shape=SearchConfig(shard_components=1 << 17)
    )
    assert compute_recall(result_df.collect(), vectors) >= 0.95


def test_nearest_neighbours_with_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [3e200, 4e200]),
        (2, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    valid_rows += [(5, [0.0, 1.0]), (4, [0.0, -2.0]), (4, [-1.0, 0.0])]
    df = with_conflicting_columns(
        embeddings(spark, [*valid_rows, *enumerate(INVALID_VECTORS, 10)])
    )
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id > 9 OR vec_id IS NULL")
    )
    assert_same_rows(
        result_df.collect(),
        [(0, 1, 3, 0.6), (0, 2, 4, 0.0), (0, 3, 5, 0.0), (0, 4, 2, -1.0)],
    )


def test_ties_between_duplicates_are_broken_by_lowest_id(spark):
    df = embeddings(spark, np.tile([0.1, 0.7, 0.3], (300, 1)))
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id = 2"), shape=SearchConfig(shard_components=1 << 13)
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3, 4, 5]


def test_nearest_neighbours_with_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(6).standard_normal((900, 8))
    vectors[::3] = vectors[0]
    vectors[50] = vectors[0] + 0.01
    df = embeddings(spark, vectors)
    actual = sorted(
        find_nearest_neighbours(
            df.union(df), df.filter("vec_id IN (0, 50, 300)")
        ).collect()
    )
    assert [row.vec_id for row in actual] == [3, 6, 9, 12, 15, *[0, 3, 6, 9, 12] * 2]


@pytest.mark.parametrize(
    "rows", [[], [(0, None)], [(0, [1.0])]], ids=["none", "unusable", "one"]
)
def test_empty_or_single_row_input(spark, rows):
    df = embeddings(spark, rows)
    assert find_nearest_neighbours(df, df).collect() == []
    assert near_duplicate_vectors(df).collect() == [(0, 0, 0, True)] * len(rows)
