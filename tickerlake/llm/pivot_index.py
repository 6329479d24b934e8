"""Near-duplicate embedding detection with a pivot-permutation index (Amato and Savino, 2008; Tellez et al., 2011).

A vector's signature is the ordered list of its nearest pivots, and the vector is added to the posting lists of the
first few. Two vectors in a list are candidates if their signatures share enough pivots, and candidates are verified
by cosine similarity. A pair is evaluated only in the lowest-numbered list that contains both vectors, so links are
counted within tasks and never shuffled.

Three optimizations keep large clusters cheap. Identical vectors are indexed once. Vectors within half the threshold
angle of a dense pivot form its *core*: by the triangle inequality they are all linked, so they are counted without
being compared. The rest of a long posting list is split into tiles, which are distributed across executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.corpus import read_corpus
from tickerlake.llm.groups import UnionFind, with_component_id
from tickerlake.llm.tasks import configure_session_for_udfs
from tickerlake.llm.vectors import (
    as_matrix,
    l2_normalize,
    get_count_and_dimension,
    sample_unit_vectors,
    is_valid_embedding,
)
from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.totals import block_count
from tickerlake.workspace import stored_copy

_NO_CORE = -1
_MIN_DENSE_CLUSTER_SAMPLES = 4
_SCORES_PER_BATCH = 1 << 21
_TILE_BATCH_ROWS = 256
_NODE_TYPE = "struct<high: long, low: long>"
_LINK_RESULT_SCHEMA = f"node {_NODE_TYPE}, links long, tied_to {_NODE_TYPE}"


@dataclass(frozen=True)
class IndexConfig:
    """Tuning parameters for the pivot index.

    Recall increases with `lists` and decreases with `min_shared`. The defaults suit thresholds of 0.9 and above.
    """

    description: int = 24
    lists: int = 6
    min_shared: int = 5
    max_tile_side: int = 8192
    max_sample_rows: int = 16384


class _Pivots(NamedTuple):
    points: np.ndarray
    crowded: np.ndarray


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.95, shape: IndexConfig = IndexConfig()
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the component) and a `kept` flag for each row.

    Only pairs with a cosine similarity of at least `threshold` are linked, and nearly all such pairs are found.
    Pivots are fitted on at most `max_sample_rows` rows, but every row is indexed. A vector that is null, zero,
    non-finite or not of the expected dimension has no links. Duplicate rows link to each other and have the same
    `kept` value. Sharing an id does not link rows, and a component whose ids are all null has a null `component_id`
    and is kept. Other columns are ignored. Empty input yields an empty result.
    """
    row_count, dimension = get_count_and_dimension(embeddings)
    result = embeddings.filter(~is_valid_embedding(dimension)).selectExpr(
        "vec_id", "0L AS n_links", "bigint(vec_id) AS component_id"
    )
    if row_count:
        node = F.struct(
            F.xxhash64("embedding").alias("high"),
            F.xxhash64(F.lit(1), "embedding").alias("low"),
        )
        valid_embeddings = embeddings.filter(is_valid_embedding(dimension)).select(
            "vec_id", node.alias("node"), "embedding"
        )
        distinct_vectors = stored_copy(
            valid_embeddings.groupBy("node", "embedding").agg(
                F.count("*").alias("copies")
            )
        )
        link_results = stored_copy(
            _find_links(
                _assign_pivots(distinct_vectors, threshold, shape),
                row_count,
                threshold,
                shape,
            )
        )
        edges = link_results.selectExpr("node AS a", "tied_to AS b")
        components = with_component_id(
            stored_copy(valid_embeddings.drop("embedding")), edges, "vec_id"
        )
        with_link_counts = lookup_join(
            components,
            link_results.groupBy("node").agg(F.sum("links").alias("n_links")),
            ["node"],
            ["vec_id"],
        )
        result = result.union(
            with_link_counts.select("vec_id", F.zeroifnull("n_links"), "component_id")
        )
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _fit_pivots(sample: np.ndarray, threshold: float) -> _Pivots:
    """Select the centroids of the sample's near-duplicate clusters as pivots, largest cluster first.

    Pivots are kept about twice the threshold angle apart. With several pivots inside one cluster, noise would
    determine their order, and the cluster's members would share too few of them.
    """
    blocks = np.array_split(sample, math.ceil(len(sample) ** 2 / _SCORES_PER_BATCH))
    neighbour_counts = np.concatenate(
        [(block @ sample.T >= threshold).sum(axis=1) for block in blocks]
    )
    covered = np.zeros(len(sample), bool)
    centroids = []
    is_dense = []
    for row in np.argsort(-neighbour_counts, kind="stable"):
        if not covered[row]:
            cosines = sample @ sample[row]
            cosines[row] = 1
            centroids.append(l2_normalize(sample[cosines >= threshold].sum(axis=0)))
            is_dense.append(neighbour_counts[row] >= _MIN_DENSE_CLUSTER_SAMPLES)
            covered |= cosines >= 2 * threshold**2 - 1
    return _Pivots(np.array(centroids), np.array(is_dense))


def _assign_pivots(
    vectors: DataFrame, threshold: float, shape: IndexConfig
) -> DataFrame:
    """Add each vector's `pivots`, nearest first, and the `core` it belongs to."""
    spark = vectors.sparkSession
    row_count = vectors.count()
    configure_session_for_udfs(spark)
    # More pivots make assignment slower and search faster; the costs balance near the square root of the row count.
    sample = sample_unit_vectors(
        vectors,
        row_count,
        min(shape.max_sample_rows, math.ceil(8 * math.sqrt(row_count))),
    )
    broadcast_pivots = spark.sparkContext.broadcast(_fit_pivots(sample, threshold))
    core_cosine = math.sqrt((1 + threshold) / 2) + 1e-9

    def add_pivot_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        centroids, is_dense = broadcast_pivots.value
        signature_length = min(shape.description, len(centroids))
        batch_size = _SCORES_PER_BATCH // len(centroids)
        for batch in (
            input_batch[start : start + batch_size]
            for input_batch in batches
            for start in range(0, len(input_batch), batch_size)
        ):
            cosines = (
                l2_normalize(as_matrix(pa.chunked_array([batch["embedding"]])))
                @ centroids.T
            )
            nearest = np.argpartition(-cosines, signature_length - 1, axis=1)[
                :, :signature_length
            ].astype(np.int32)
            nearest = np.take_along_axis(
                nearest, np.argsort(-np.take_along_axis(cosines, nearest, 1), axis=1), 1
            )
            core = np.where(
                is_dense[nearest[:, 0]] & (cosines.max(axis=1) >= core_cosine),
                nearest[:, 0],
                _NO_CORE,
            )
            signatures = pa.FixedSizeListArray.from_arrays(
                nearest.ravel(), signature_length
            ).cast(pa.list_(pa.int32()))
            yield batch.append_column("pivots", signatures).append_column(
                "core", pa.array(core)
            )

    schema_df = vectors.selectExpr(
        "*", "CAST(NULL AS array<int>) AS pivots", "CAST(NULL AS int) AS core"
    )
    return stored_copy(vectors.mapInArrow(add_pivot_columns, schema_df.schema))


def _find_links(
    indexed_vectors: DataFrame, row_count: int, threshold: float, shape: IndexConfig
) -> DataFrame:
    """Return partial link counts and (`node`, `tied_to`) edges from exact duplicates, cores and tiles."""
    duplicate_links = indexed_vectors.filter("copies > 1").selectExpr(
        "node", "copies - 1 AS links", "node AS tied_to"
    )

    core_members = indexed_vectors.filter(F.col("core") != _NO_CORE).select(
        "core", "node", "copies"
    )
    cores = core_members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("first")
    )
    core_links = lookup_join(core_members, cores, ["core"], ["node"]).selectExpr(
        "node", "total - copies", "first"
    )

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(tile, threshold, shape)

    tiles = _build_tiles(indexed_vectors, row_count, shape).repartition(
        block_count(indexed_vectors), "list", "left", "right"
    )
    return duplicate_links.union(core_links).union(
        tiles.groupBy("list", "left", "right").applyInArrow(search, _LINK_RESULT_SCHEMA)
    )


def _build_tiles(
    indexed_vectors: DataFrame, row_count: int, shape: IndexConfig
) -> DataFrame:
    """Split posting lists into blocks, and replicate each posting to the (`left`, `right`) block pairs it is in."""
    # Lists grow with the square root of the row count. A typical list should fit in one block, so that its postings
    # are shuffled only once.
    block_size = min(
        max(2 * math.sqrt(row_count), _TILE_BATCH_ROWS), shape.max_tile_side
    )
    postings = indexed_vectors.withColumn(
        "list", F.explode(F.slice("pivots", 1, shape.lists))
    )
    block_counts = postings.groupBy("list", "core").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    block_counts = block_counts.withColumn(
        "parts",
        F.collect_list(F.struct("core", "blocks")).over(Window.partitionBy("list")),
    )
    return (
        lookup_join(postings, block_counts, ["list", "core"], ["node"])
        .withColumn("part", F.explode("parts"))
        .filter(f"core = {_NO_CORE} OR core <> part.core")
        .withColumn("block", F.expr("explode(sequence(0, part.blocks - 1))"))
        .withColumn("other", F.struct("part.core", "block"))
        .withColumn(
            "own", F.struct("core", F.pmod("node.high", "blocks").alias("block"))
        )
        .selectExpr(
            "list",
            "least(own, other) AS left",
            "greatest(own, other) AS right",
            "own <= other AS is_left",
            "own >= other AS is_right",
            *indexed_vectors.drop("core").columns,
        )
    )


def _search_tile(tile: pa.Table, threshold: float, shape: IndexConfig) -> pa.Table:
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    for a, b in _iter_verified_pairs(tile, threshold, shape):
        np.add.at(link_counts, a, copy_counts[b])
        np.add.at(link_counts, b, copy_counts[a])
        union_find.link(a, b)
    link_results = pa.table(
        {
            "node": tile["node"],
            "links": link_counts,
            "tied_to": tile["node"].take(union_find.roots),
        }
    )
    return link_results.filter(link_counts > 0)


def _iter_verified_pairs(
    tile: pa.Table, threshold: float, shape: IndexConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield a tile's linked row pairs in batches, skipping pairs that share a lower-numbered posting list."""
    left = np.flatnonzero(tile["is_left"])
    all_right = np.flatnonzero(tile["is_right"])
    unit_vectors = l2_normalize(as_matrix(tile["embedding"]))
    pivots = tile["pivots"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    list_ids = pivots[:, : shape.lists]
    lower_list_ids = np.where(list_ids < tile["list"][0].as_py(), list_ids, -1)
    for right in (
        all_right[start : start + _TILE_BATCH_ROWS]
        for start in range(0, len(all_right), _TILE_BATCH_ROWS)
    ):
        candidates = _count_shared_pivots(pivots[left], pivots[right]) >= min(
            shape.min_shared, pivots.shape[1]
        )
        candidates &= _count_shared_pivots(lower_list_ids[left], list_ids[right]) == 0
        if np.array_equal(left, all_right):
            candidates &= left[:, None] < right
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        a, b = np.nonzero(
            candidates[row_mask][:, col_mask]
            & (
                unit_vectors[left[row_mask]] @ unit_vectors[right[col_mask]].T
                >= threshold
            )
        )
        yield left[row_mask][a], right[col_mask][b]


def _count_shared_pivots(
    query_pivots: np.ndarray, indexed_pivots: np.ndarray
) -> np.ndarray:
    """Count the pivots each query shares with each indexed vector by summing the posting lists of its pivots."""
    inverted_index = np.zeros(
        (
            len(pivot_ids := np.union1d(query_pivots, indexed_pivots)),
            len(indexed_pivots),
        ),
        np.uint8,
    )
    inverted_index[
        np.searchsorted(pivot_ids, indexed_pivots),
        np.arange(len(indexed_pivots))[:, None],
    ] = 1
    return sum(
        inverted_index[list_indices]
        for list_indices in np.searchsorted(pivot_ids, query_pivots).T
    )


def near_duplicate_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link count and near-duplicate component of every embedding."""
    return near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))
