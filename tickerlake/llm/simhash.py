"""Near-duplicate document detection with SimHash (Charikar, 2002) and a binary trie self-join.

Text is lowercased (A-Z only) and split on ASCII whitespace. Each shingle of `shingle_words` words, or the whole text
if it is shorter, is hashed with XXH64 using seed 42. A fingerprint bit is set if it is set in over half of the hashes.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tickerlake.llm.corpus import (
    deduplicate_by_key,
    read_corpus,
    row_key,
    text_or_empty,
)
from tickerlake.llm.groups import min_per_component, with_component_id
from tickerlake.llm.tasks import configure_session_for_udfs
from tickerlake.llm.trie_join import find_trie_links
from tickerlake.workspace import stored_copy

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns `doc_id`, `fingerprint` (16 hex digits) and `component_id` (the smallest id in the component) for each row.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Texts are never truncated. Null texts
    and texts without words have fingerprint zero and are linked like any other. Duplicate rows are preserved. Sharing
    an id does not link rows, and a component whose ids are all null has a null `component_id`. Other columns are
    ignored. Empty input yields an empty result.
    """
    fingerprints, edges = _build_fingerprint_graph(
        documents, F.col("doc_id"), shingle_words, max_distance
    )
    components = with_component_id(fingerprints, edges, "doc_id")
    return components.selectExpr(
        "doc_id", "lower(lpad(hex(node), 16, '0')) AS fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` component, preserving all columns regardless of their names.

    The row with the smallest `doc_id` is kept, nulls last. Ties are broken by text hash, then by the other columns.
    """
    fingerprints, edges = _build_fingerprint_graph(
        documents, row_key().alias("key"), shingle_words, max_distance
    )
    canonical_keys = min_per_component(fingerprints, edges, "key")
    return (
        deduplicate_by_key(documents, row_key())
        .join(canonical_keys, "key")
        .select("row.*")
    )


def _build_fingerprint_graph(
    documents: DataFrame, id_col: Column, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `id_col` with its fingerprint as `node`, and the edges between fingerprints."""
    configure_session_for_udfs(documents.sparkSession)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    fingerprints = stored_copy(
        documents.select(
            id_col, compute_fingerprints(text_or_empty().cast("binary")).alias("node")
        )
    )
    return fingerprints, find_trie_links(
        fingerprints.selectExpr("node AS fingerprint"), max_distance
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def near_duplicate_documents_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint and near-duplicate component of every document."""
    return near_duplicate_groups(read_corpus(spark, data_dir, "documents"))
