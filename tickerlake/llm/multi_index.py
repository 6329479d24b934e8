"""Nearest-neighbour search by multi-index hashing (Norouzi et al., 2012) of ITQ binary codes (Gong et al., 2011).

Each code is split into m substrings, with one hash table per substring. Two codes within Hamming radius m * e + t
differ by at most e bits in one of their first t + 1 substrings, or by fewer in another, so probing that far retrieves
every code within the radius. Candidates are reranked by exact cosine similarity. A query's search radius shrinks as
closer neighbours are found, until a better one is unlikely to lie outside it. Close neighbours therefore need few
probes, and distant ones are still found.

Rows are partitioned into shards and queries into blocks, both of bounded size. Each task searches one (shard, block)
cell. Identical vectors share one index entry, so a large group of duplicates costs a query no more than a single row.
"""

import math
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.corpus import read_corpus
from tickerlake.llm.tasks import configure_session_for_udfs, concat_ranges
from tickerlake.llm.vectors import (
    as_matrix,
    get_count_and_dimension,
    sample_unit_vectors,
    is_valid_embedding,
)
from tickerlake.operators.totals import block_count

_SUBSTRING_BITS = 16
_ROTATION_STEPS = 20
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Tuning parameters for the nearest-neighbour search.

    `margin` is the number of standard deviations by which the search radius exceeds the expected Hamming distance
    of the k-th neighbour.
    """

    code_words: int = 2
    margin: float = 1.75
    shard_components: int = 1 << 22
    max_sample_rows: int = 8192


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes unit vectors by centring and rotating them, then packing the sign bits into 64-bit words."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_bits: int) -> "BinaryCoder":
        """Fit by iterative quantization (ITQ): rotate the sample's principal axes to minimize quantization error."""
        centred = sample - (centre := sample.mean(axis=0))
        principal_axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -num_bits:]
        projected = centred @ principal_axes
        rotation = _nearest_rotation(
            np.random.default_rng(0).standard_normal(
                (principal_axes.shape[1], num_bits)
            )
        )
        for _ in range(_ROTATION_STEPS):
            # The last term keeps the rotation stable along axes that the sample doesn't span.
            rotation = _nearest_rotation(
                projected.T @ np.sign(projected @ rotation) + rotation
            )
        return cls(centre, principal_axes @ rotation)

    def codes(self, unit_vectors: np.ndarray) -> np.ndarray:
        return np.packbits(
            (unit_vectors - self.centre) @ self.rotation > 0, axis=-1
        ).view(np.uint64)

    def radius(self, unit_vector: np.ndarray, cosine: float, margin: float) -> int:
        """Return a Hamming radius very likely to contain a vector with this cosine similarity to `unit_vector`."""
        num_bits = self.rotation.shape[1]
        centred_norm = np.linalg.norm(unit_vector - self.centre)
        half_chord = math.sqrt(max(1 - cosine, 0) / 2)
        flip_prob = (
            2 * math.asin(half_chord / centred_norm) / math.pi
            if half_chord < centred_norm
            else 1.0
        )
        return math.ceil(
            num_bits * flip_prob
            + margin * math.sqrt(num_bits * flip_prob * (1 - flip_prob))
        )


class _DistinctVectors(NamedTuple):
    """Deduplicated vectors: `rows` holds a representative of each, and `starts` and `counts` locate its `ids`."""

    rows: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


class MultiIndex:
    """One hash table per code substring, mapping each substring value to the rows that have it."""

    def __init__(self, codes: np.ndarray):
        self.tables = codes.shape[1] * 64 // _SUBSTRING_BITS
        self._words = np.ascontiguousarray(codes.T)
        buckets = self._buckets(codes).ravel()
        self._rows = np.argsort(buckets, kind="stable") // self.tables
        self._sizes = np.bincount(
            buckets, minlength=self.tables << _SUBSTRING_BITS
        ).astype(np.int32)
        self._starts = np.cumsum(self._sizes, dtype=np.int32) - self._sizes
        self._filled = self._sizes > 0

    def _buckets(self, codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint16) + (np.arange(self.tables) << _SUBSTRING_BITS)

    def probe(
        self, code: np.ndarray, errors: int, radius: int, visited: np.ndarray
    ) -> np.ndarray:
        """Return the rows within `radius` found through a substring that differs in exactly `errors` bits.

        Together, the probes for 0 to `radius // tables` errors return every row within the radius. Each row is
        returned once if the probes share `visited`, a row mask that each probe updates in place.
        """
        query_buckets = self._buckets(code)[: radius - errors * self.tables + 1]
        buckets = (query_buckets[:, None] ^ _bit_flip_masks(errors)).ravel()
        buckets = buckets.compress(self._filled.take(buckets))
        previously_visited = visited.copy()
        visited[
            self._rows.take(
                concat_ranges(self._starts.take(buckets), self._sizes.take(buckets))
            )
        ] = True
        rows = np.flatnonzero(visited ^ previously_visited)
        distances = sum(
            np.bitwise_count(words[rows] ^ word).astype(np.int16)
            for words, word in zip(self._words, code)
        )
        return rows[distances <= radius]


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shape: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, `rank` (1-based), `vec_id` and `score` (the exact cosine similarity).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The rotation is fitted on at most
    `max_sample_rows` rows, but every row is indexed. A query never matches its own id, and matches all other ids if
    there are fewer than `k`. Ties are broken by the smaller id. Rows are skipped if their id is null, or their vector
    is null, zero, non-finite or not of the expected dimension. Duplicate ids count once, with their best score.
    Empty input yields an empty result.
    """
    spark = embeddings.sparkSession
    row_count, dimension = get_count_and_dimension(
        embeddings.filter("vec_id IS NOT NULL")
    )
    valid_embeddings, valid_queries = (
        df.filter(is_valid_embedding(dimension) & F.isnotnull("vec_id")).selectExpr(
            "bigint(vec_id) AS vec_id", "embedding"
        )
        for df in (embeddings, queries)
    )
    if row_count:
        configure_session_for_udfs(spark)
        coder = BinaryCoder.fit(
            sample_unit_vectors(valid_embeddings, row_count, shape.max_sample_rows),
            64 * shape.code_words,
        )

        def search(cell: pa.Table) -> pa.Table:
            return _search_cell(cell, coder, k, shape.margin)

        cells = _replicate_to_cells(
            valid_embeddings,
            row_count,
            valid_queries,
            max(shape.shard_components // max(dimension, 64 * shape.code_words), 1),
        )
        candidates = cells.groupBy("shard", "block").applyInArrow(
            search, _RESULT_SCHEMA
        )
    else:
        candidates = spark.createDataFrame([], _RESULT_SCHEMA)
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _replicate_to_cells(
    embeddings: DataFrame, row_count: int, queries: DataFrame, shard_size: int
) -> DataFrame:
    """Hash embeddings into shards and queries into blocks, replicating both to cover every (shard, block) pair."""
    num_shards = math.ceil(row_count / shard_size)
    num_blocks = max(
        math.ceil(queries.count() / shard_size),
        math.ceil(embeddings.sparkSession.sparkContext.defaultParallelism / num_shards),
    )

    def hash_partition(num_partitions: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), num_partitions)

    def explode_partitions(num_partitions: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))

    indexed = embeddings.select(
        "*",
        F.lit(False).alias("is_query"),
        hash_partition(num_shards).alias("shard"),
        explode_partitions(num_blocks).alias("block"),
    )
    cells = indexed.union(
        queries.select(
            "*", F.lit(True), explode_partitions(num_shards), hash_partition(num_blocks)
        )
    )
    return cells.repartition(block_count(embeddings), "shard", "block")


def _search_cell(cell: pa.Table, coder: BinaryCoder, k: int, margin: float) -> pa.Table:
    is_query = cell["is_query"].to_numpy()
    ids = cell["vec_id"].to_numpy()
    vectors = as_matrix(cell["embedding"])
    norms = np.linalg.norm(vectors, axis=1)
    codes = coder.codes(vectors / norms[:, None])
    # Ties go to the smaller id, so identical vectors only need their first k ids, plus one in case one is the query's.
    entries = _deduplicate_vectors(vectors, ids, np.flatnonzero(~is_query), k + 1)
    index = MultiIndex(codes[entries.rows])
    results = [(ids[:0], ids[:0], norms[:0])]
    for query in np.flatnonzero(is_query):
        best_ids = ids[:0]
        best_scores = norms[:0]
        errors = 0
        radius = coder.rotation.shape[1]
        visited = np.zeros(len(entries.rows), bool)
        while errors * index.tables <= radius:
            candidates = index.probe(codes[query], errors, radius, visited)
            rows = entries.rows[candidates]
            # Avoid a matrix product, which could round identical vectors differently and break their tie.
            scores = (vectors[rows] * vectors[query]).sum(axis=1) / (
                norms[rows] * norms[query]
            )
            meets_cutoff = scores >= (
                best_scores[-1] if len(best_ids) == k else -np.inf
            )
            id_counts = entries.counts[candidates[meets_cutoff]]
            best_ids = np.append(
                best_ids,
                entries.ids[
                    concat_ranges(entries.starts[candidates[meets_cutoff]], id_counts)
                ],
            )
            best_scores = np.append(best_scores, scores[meets_cutoff].repeat(id_counts))
            is_not_self = best_ids != ids[query]
            best_ids, best_scores = _top_k(
                best_ids[is_not_self], best_scores[is_not_self], k
            )
            if len(best_ids) == k:
                radius = min(
                    radius,
                    coder.radius(
                        vectors[query] / norms[query], best_scores[-1], margin
                    ),
                )
            errors += 1
        results.append((np.full(len(best_ids), ids[query]), best_ids, best_scores))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        names=["query_id", "vec_id", "score"],
    )


def _deduplicate_vectors(
    vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, max_ids: int
) -> _DistinctVectors:
    """Deduplicate the vectors at `rows`, keeping the `max_ids` smallest distinct ids of each."""
    as_bytes = vectors[rows].view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    _, first_indices, entry_indices = np.unique(
        as_bytes, return_index=True, return_inverse=True
    )
    members = np.unique(np.column_stack([entry_indices, ids[rows]]), axis=0)
    counts = np.bincount(members[:, 0])
    return _DistinctVectors(
        rows[first_indices],
        members[:, 1],
        np.cumsum(counts) - counts,
        counts.clip(max=max_ids),
    )


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `k` highest-scoring distinct ids and their scores, in descending score order."""
    order = np.lexsort((ids, -scores))
    top_indices = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[top_indices], scores[top_indices]


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


@cache
def _bit_flip_masks(errors: int) -> np.ndarray:
    """Return all XOR masks that flip exactly `errors` bits of a substring."""
    return np.flatnonzero(np.bitwise_count(np.arange(1 << _SUBSTRING_BITS)) == errors)


def nearest_embeddings_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(embeddings, embeddings.filter("vec_id % 50 = 0"))
