"""Assign records to numbered, message-sized chunks without dropping rows or processing a whole feed in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.hashing import symbol_hash, symbol_hash_bucket
from tickerlake.operators.running import (
    fit_quantile_bucketizer,
    with_running_aggregates,
)
from tickerlake.operators.totals import Aggregate, block_count, row_count

_SCALED_CHUNK_CAPACITY = 1 << 28
_SIZE_CLASSES = 32


def chunk_by_bytes(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `chunk`, numbered consecutively from 1 per group, keeping each chunk's `record_bytes` within `capacity`.

    `records` must have one row per group and `symbol`. A record larger than the capacity gets a null chunk.

    Greedy bin packing is sequential, so this uses a running sum instead. A record of size class k fits k times in a
    chunk. It is weighted by its share of a chunk with 1/k reserved as headroom, and assigned to the chunk containing
    its start offset. Classes of larger records come first, so a chunk's last record always fits the headroom. Chunks
    are at least half full on average, and 97% full when records are small.
    """
    size_class = F.expr(f"least(capacity div record_bytes, {_SIZE_CLASSES})")
    classified = records.withColumns({"_class": size_class, "_hash": symbol_hash()})
    scaled_size = F.expr(f"""CASE _class
              WHEN 0 THEN 0
              WHEN 1 THEN {_SCALED_CHUNK_CAPACITY}
              ELSE (record_bytes * {_SCALED_CHUNK_CAPACITY}L - 1) div (capacity - capacity div _class) + 1
            END""")
    # Blocks are contiguous hash ranges, so the block count does not affect the result.
    num_buckets = block_count(records)
    block = F.col("_class") * num_buckets + symbol_hash_bucket(num_buckets)
    with_offsets = with_running_aggregates(
        classified,
        group_cols,
        block,
        ["_hash", "symbol"],
        before={"_start": Aggregate(F.sum, scaled_size)},
    )
    chunk = F.expr(
        f"IF(_class > 0, coalesce(_start, 0) div {_SCALED_CHUNK_CAPACITY} + 1, NULL)"
    )
    return with_offsets.withColumn("chunk", chunk).drop("_class", "_hash", "_start")


def chunk_by_count(records: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `planned_chunks`, `chunk_length` and `chunk`, splitting groups into fixed-length chunks in `seq` order.

    The length is derived from the average `record_bytes`, so a chunk of large records can exceed `capacity`.
    `records` is scanned several times; pass a DataFrame that is cheap to read.
    """
    byte_sum = Aggregate(F.sum, F.col("record_bytes"))
    before = {"_before": row_count(), "_bytes_before": byte_sum}
    after = {"_after": row_count(), "_bytes_after": byte_sum}
    bucketed = fit_quantile_bucketizer(records, "seq").transform(records)
    with_totals = with_running_aggregates(
        bucketed, group_cols, F.col("block"), ["seq"], before, after
    ).fillna(0, [*before, *after])
    return with_totals.selectExpr(
        *records.columns,
        "(_bytes_before + record_bytes + _bytes_after - 1) div capacity + 1 AS planned_chunks",
        "(_before + _after) div planned_chunks + 1 AS chunk_length",
        "_before div chunk_length + 1 AS chunk",
    )
