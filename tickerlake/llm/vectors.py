"""Embedding validation, sampling and conversion to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.corpus import bounded_sample

_IS_FINITE_NONZERO = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x <> 0)"
)


def get_count_and_dimension(embeddings: DataFrame) -> tuple[int, int]:
    """Return the number of valid embeddings and their dimension: the most common length, or the largest on a tie."""
    dimension_counts = (
        embeddings.filter(_IS_FINITE_NONZERO)
        .groupBy(F.size("embedding").alias("dimension"))
        .count()
    )
    most_common = dimension_counts.orderBy(F.desc("count"), F.desc("dimension")).first()
    return (most_common["count"], most_common["dimension"]) if most_common else (0, 0)


def is_valid_embedding(dimension: int) -> Column:
    """Check that `embedding` is a finite, non-zero vector of the given dimension. The result is never null."""
    return F.expr(f"(size(embedding) = {dimension} AND {_IS_FINITE_NONZERO}) IS TRUE")


def sample_unit_vectors(
    embeddings: DataFrame, total_rows: int, max_rows: int
) -> np.ndarray:
    """Sample between 1 and `max_rows` vectors from `total_rows` valid embeddings and L2-normalize them."""
    sample = bounded_sample(
        embeddings, F.xxhash64(*embeddings.columns), 2 * max_rows / total_rows, max_rows
    ).toArrow()
    return l2_normalize(
        as_matrix(
            (sample if len(sample) else embeddings.limit(1).toArrow())["embedding"]
        )
    )


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert valid vectors to float64 rows, each scaled losslessly by a power of two so squaring can't overflow."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)
