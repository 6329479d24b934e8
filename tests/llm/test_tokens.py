"""Tests for token counts and packing against the reference tokenizer libraries. The edge-case texts are synthetic."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tickerlake.llm import encoding
from tickerlake.llm.encoding import BatchEncoder, tokenizer_file
from tickerlake.llm.packing import assemble_sequences, with_checksum, pack_documents
from tickerlake.llm.token_counts import with_token_counts

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
FRAGMENTS = [
    *"   \n\r\t\0\x1c\x85\xa0  　▁́aZ1.'éΣ語\U0001f600",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


@cache
def library(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=tokenizer_file(name)).encode
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str, batch_bytes: int) -> BatchEncoder:
    return BatchEncoder(
        Path(name).suffix, Path(tokenizer_file(name)).read_bytes(), batch_bytes
    )


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=5)
)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    expected = [library(name)(text) for text in texts]
    ids, lengths = encoder(name, 16).ids(pa.array(["skipped", *texts])[1:])
    assert ids.tolist() == sum(expected, []) and lengths.tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encodes_long_text_in_balanced_batches_with_small_cache(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
    text = generate_text(1, 8000)
    counts = [
        int(batch_counts[0])
        for _, batch_counts in encoder(name, 5000)._batches(pa.array([text]))
    ]
    assert (
        sum(counts) == len(library(name)(text))
        and len(counts) > 5
        and max(counts) < 1.2 * min(counts)
    )


@pytest.mark.parametrize("name", VOCABULARIES[::2])
def test_counts_tokens_in_edge_case_rows(spark, name):
    rows = [
        *make_edge_case_documents(),
        (20, " a" * 1024),
        (21, " a" * 1025),
        (22, "x" * 20_000),
    ]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows)),
        tokenizer_file(name),
        batch_bytes=50_000,
    )
    assert get_physical_plan(counts_df).count(
        "count_tokens"
    ) == 1 and "Exchange" not in get_physical_plan(counts_df)
    sizes = [
        (row[0], len((row[1] or "").encode()), len(library(name)(row[1] or "")))
        for row in rows
    ]
    actual = counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit").collect()
    assert_same_rows(actual, [(*size, size[2] > 1024) for size in sizes])


def reference_pack(rows, seq_length: int) -> list[tuple]:
    segments, position = [], 0
    for doc_id, text, *_ in rows:
        ids = [*library(VOCABULARIES[0])(text or ""), 0]
        start = 0
        while start < len(ids):
            segment = np.array(
                ids[start : start + seq_length - position % seq_length], "<u4"
            )
            content = segment.tobytes()
            segments.append(
                (
                    doc_id,
                    start,
                    len(segment),
                    zlib.crc32(content),
                    len(ids),
                    *divmod(position, seq_length),
                    content,
                )
            )
            start = start + len(segment)
            position = position + len(segment)
    return segments


def test_packs_edge_case_rows(spark):
    segments_df = with_checksum(
        pack_documents(
            with_conflicting_columns(documents(spark, make_edge_case_documents())),
            tokenizer_file(),
        )
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(segments_df)
    assert_same_rows(
        segments_df.collect(), reference_pack(make_edge_case_documents(), 1024)
    )


def test_packs_in_file_name_order_regardless_of_input_splits(spark, tmp_path):
    rows = [(i, generate_text(i, i)) for i in range(120)]
    for file_index in range(4):
        ids, texts = zip(*rows[30 * file_index : 30 * file_index + 30])
        pq.write_table(
            pa.table({"doc_id": ids, "text": texts}),
            tmp_path / f"part-{file_index}.parquet",
            row_group_size=7,
        )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    docs = session.read.parquet(str(tmp_path))
    assert_same_rows(
        with_checksum(pack_documents(docs, tokenizer_file(), 64)).collect(),
        reference_pack(rows, 64),
    )

    joined_df = docs.join(
        session.read.parquet(str(tmp_path)).select("doc_id"), "doc_id"
    ).orderBy("doc_id")
    assert_same_rows(
        with_checksum(pack_documents(joined_df, tokenizer_file(), 64)).collect(),
        reference_pack(rows, 64),
    )


@pytest.mark.parametrize(("words", "padding"), [(6, 5), (7, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, padding):
    (token_id,) = library(VOCABULARIES[0])(" a")
    segments_df = pack_documents(
        documents(spark, [(1, " a" * 3), (2, " a" * words)]), tokenizer_file(), 8
    )
    first, last = sorted(assemble_sequences(segments_df, 8, pad_id=300).collect())
    expected = [*[token_id] * 3, 0, *[token_id] * words, 0, *[300] * padding]
    assert np.frombuffer(first.ids + last.ids, "<u4").tolist() == expected
    assert (first.boundaries, last.boundaries) == (
        [(0, 4, 1, 0), (4, 4, 2, 0)],
        [(0, words - 3, 2, 4)],
    )


def test_handles_empty_input(spark):
    assert with_token_counts(documents(spark, []), tokenizer_file()).collect() == []
    assert pack_documents(documents(spark, []), tokenizer_file()).collect() == []
