"""Sequence packing: concatenate the tokens of all documents and split them into fixed-length sequences.

Texts are tokenized once and materialized with their partition-local offsets. The first pass counts the tokens in each
partition, and a prefix sum over those totals gives each partition's start offset. The second pass adds that to get
global offsets, and splits each document at sequence boundaries. The tokens themselves are not shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.llm.corpus import read_corpus, text_or_empty
from tickerlake.llm.encoding import (
    BATCH_BYTES,
    BatchEncoder,
    make_encoder_factory,
    tokenizer_file,
)
from tickerlake.llm.tasks import from_byte_buffer, slice_by_bytes
from tickerlake.operators.lookup import lookup_join
from tickerlake.workspace import stored_copy

SEQUENCE_LENGTH = 1024

_ID_BYTES = 4
_ENCODED_SCHEMA = "doc_id long, file string, block long, split long, before long, doc_tokens long, ids binary"


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = SEQUENCE_LENGTH,
    end_id: int = 0,
) -> DataFrame:
    """Pack documents into sequences, returning one row per segment (the part of a document within one sequence).

    The columns are `doc_id`, `start` (token offset within the document), `length`, `ids` (little-endian 32-bit),
    `doc_tokens`, `sequence_id` and `offset` (within the sequence). All sequences except the last are full.

    Document order is preserved: by file name when reading directly from files, otherwise by partition. Each document
    ends with `end_id`, which is the only token of a null or empty text. Long documents span as many sequences as
    needed. Every row is packed, including duplicates and rows with a null id. Other columns are ignored. Empty input
    yields an empty result.
    """
    encoder = make_encoder_factory(documents.sparkSession, tokenizer_path)
    texts = _with_input_file_block(
        documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    encoded = stored_copy(
        texts.mapInArrow(
            partial(_encode_partition, encoder=encoder, end_id=end_id), _ENCODED_SCHEMA
        )
    )

    split_totals = encoded.groupBy("file", "block", "split").agg(
        F.sum("doc_tokens").alias("tokens"), F.min("before").alias("first")
    )
    running_total = F.sum("tokens").over(Window.orderBy("file", "block", "split"))
    split_offsets = split_totals.select(
        "split", (running_total - F.col("tokens") - F.col("first")).alias("shift")
    )

    with_offsets = lookup_join(
        encoded, split_offsets, ["split"], ["before"]
    ).withColumn("begin", F.col("before") + F.col("shift"))
    sequence_ids_sql = f"sequence(begin div {sequence_length}, (begin + doc_tokens - 1) div {sequence_length})"
    return (
        with_offsets.withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql)))
        .withColumn(
            "start", F.expr(f"greatest(sequence_id * {sequence_length} - begin, 0)")
        )
        .withColumn(
            "length",
            F.expr(
                f"least((sequence_id + 1) * {sequence_length} - begin, doc_tokens) - start"
            ),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES})) AS ids",
            "doc_tokens",
            "sequence_id",
            f"(begin + start) % {sequence_length} AS offset",
        )
    )


def assemble_sequences(
    segments: DataFrame, sequence_length: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Assemble segments into training sequences with `sequence_id`, `n_tokens`, `ids` and document `boundaries`.

    A short sequence is padded to `sequence_length`, unless its own length is a power of two.
    """
    sequences = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset) AS ids"),
        F.expr(
            "array_sort(collect_list(struct(offset, length, doc_id, start))) AS boundaries"
        ),
    )
    pad_length_sql = (
        f"IF(bit_count(n_tokens) = 1, 0, int({sequence_length} - n_tokens))"
    )
    padding_sql = f"unhex(repeat('{pad_id.to_bytes(_ID_BYTES, 'little').hex()}', {pad_length_sql}))"
    return sequences.withColumn("ids", F.concat("ids", F.expr(padding_sql)))


def with_checksum(segments: DataFrame) -> DataFrame:
    """Add `ids_crc32` to the segments, so sequences can be validated against them even without the token ids."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _with_input_file_block(df: DataFrame) -> DataFrame:
    """Add each row's source `file` and `block`, since Spark assigns files to partitions by size, not by name."""
    try:
        return df.withColumns(
            {"file": F.input_file_name(), "block": F.input_file_block_start()}
        )
    except AnalysisException as error:
        if error.getCondition() != "MULTI_SOURCES_UNSUPPORTED_FOR_EXPRESSION":
            raise
        return df.withColumns({"file": F.lit(""), "block": F.lit(0).cast("long")})


def _encode_partition(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], BatchEncoder], end_id: int
) -> Iterator[pa.RecordBatch]:
    """Tokenize a partition, appending `end_id` to each document.

    `before` is the token offset within the partition; `split` identifies a run of rows from the same file block.
    """
    split_id = TaskContext.get().partitionId() << 32
    source = None
    token_offset = 0
    for batch in (
        input_batch[row_slice]
        for input_batch in batches
        for row_slice in slice_by_bytes(input_batch["text"], 2 * BATCH_BYTES)
    ):
        split_ids = []
        for row_source in zip(batch["file"].to_pylist(), batch["block"].to_pylist()):
            split_id = split_id + (row_source != source)
            source = row_source
            split_ids.append(split_id)
        ids, lengths = encoder().ids(batch["text"])
        ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id).astype(
            "<u4", copy=False
        )
        offsets = np.cumulative_sum(lengths + 1, include_initial=True)
        yield pa.record_batch(
            {
                **{name: batch[name] for name in ("doc_id", "file", "block")},
                "split": split_ids,
                "before": token_offset + offsets[:-1],
                "doc_tokens": lengths + 1,
                "ids": from_byte_buffer(ids_with_eos, offsets * _ID_BYTES).cast(
                    pa.binary()
                ),
            }
        )
        token_offset += offsets[-1]


def packed_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document segment in the training sequences."""
    return with_checksum(
        pack_documents(read_corpus(spark, data_dir, "documents"), tokenizer_file())
    ).drop("ids")
