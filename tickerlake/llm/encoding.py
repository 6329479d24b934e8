"""Run a pretrained tokenizer over Arrow text arrays with bounded memory.

The bytes of all texts are split into equal batches at safe boundaries: offsets that no token spans, so encoding the
parts gives the same ids as encoding the whole. A long text can therefore span several batches. Each batch is split
into words at the same boundaries, and only words missing from the worker's cache are sent to the tokenizer backend.
"""

import math
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickerlake.llm.tasks import (
    from_byte_buffer,
    slice_by_bytes,
    configure_session_for_udfs,
    to_byte_buffer,
)

BATCH_BYTES = 4 << 20

_REMEMBERED_BYTES = 32 << 20
_MAX_TOKENIZER_CALL_BYTES = 32 << 10
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Splitting before a separator is allowed for a vocabulary only if it leaves this text's token ids unchanged.
_PROBE_TEXT = " One of the words,  in the  end.\n\nIt's 12 345 \n - é 語\tand so\non. "


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class BatchEncoder:
    """Encodes text to the same ids as `tokenizers` (.json) or `sentencepiece` (.model), adding no special tokens."""

    def __init__(self, suffix: str, vocabulary: bytes, batch_bytes: int = BATCH_BYTES):
        self._encode = _BACKEND_LOADERS[suffix](vocabulary)
        self._leading_space = suffix == ".model"
        self._batch_bytes = batch_bytes
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        expected_ids = self._encode([" " * self._leading_space + _PROBE_TEXT])[0]
        for separators in (b" \n\t", b" ", b""):
            self._separators = separators
            if self.ids(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids:
                break

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Texts must be non-null."""
        return sum(
            (counts for _, counts in self._batches(texts)),
            np.zeros(len(texts), np.int64),
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. Texts must be non-null."""
        parts = [np.empty(0, np.uint32)]
        lengths = np.zeros(len(texts), np.int64)
        for cache_indices, counts in self._batches(texts):
            parts.append(self._known_ids.take(cache_indices).flatten().to_numpy())
            lengths += counts
        return np.concatenate(parts), lengths

    def _batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each batch, yield the cache indices of its words and the number of tokens it adds to each text."""
        if self._leading_space:
            texts = pc.if_else(
                pc.equal(pc.binary_length(texts), 0),
                texts,
                pc.binary_replace_slice(texts, 0, 0, " "),
            )
        data, text_offsets = to_byte_buffer(texts)
        consumed_bytes = 0
        for start, stop in pairwise(
            np.linspace(
                0, len(data), math.ceil(len(data) / self._batch_bytes) + 1, dtype=int
            )
        ):
            word_offsets = np.append(
                consumed_bytes,
                _find_safe_boundaries(
                    data, text_offsets, start + 1, stop + 1, self._separators
                ),
            )
            cache_indices = self._places(from_byte_buffer(data, word_offsets))
            token_offsets = np.cumulative_sum(
                self._known_ids.value_lengths().to_numpy()[cache_indices],
                include_initial=True,
            )
            yield cache_indices, np.diff(
                token_offsets[np.searchsorted(word_offsets[:-1], text_offsets)]
            )
            consumed_bytes = word_offsets[-1]

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses."""
        while self._known_words.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newest entries, since frequent words are cached early.
            num_retained = len(self._known_words) * 3 // 4
            self._known_words, self._known_ids = (
                self._known_words[:num_retained],
                self._known_ids[:num_retained],
            )
        dict_array = words.dictionary_encode()
        matches = pc.index_in(self._known_words, value_set=dict_array.dictionary)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        batches = (
            new_words[part].cast(pa.large_string()).to_pylist()
            for part in slice_by_bytes(new_words, _MAX_TOKENIZER_CALL_BYTES)
        )
        encoded = (pa.array(self._encode(batch), _TOKEN_IDS_TYPE) for batch in batches)
        self._known_ids = pa.concat_arrays(list(chain([self._known_ids], encoded)))
        self._known_words = pa.concat_arrays([self._known_words, new_words])
        return cache_indices[dict_array.indices.to_numpy()]


def make_encoder_factory(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], BatchEncoder]:
    """Return a factory for the per-worker encoder. The vocabulary is broadcast, so only the driver needs the file."""
    file = Path(path)
    if (suffix := file.suffix) not in _BACKEND_LOADERS:
        raise ValueError(
            f"{file.name} is no vocabulary of tokenizers (.json) or sentencepiece (.model)"
        )
    configure_session_for_udfs(spark)
    vocabulary = spark.sparkContext.broadcast(file.read_bytes())
    return lambda: _get_worker_encoder(suffix, vocabulary.value, batch_bytes)


@lru_cache(maxsize=1)
def _get_worker_encoder(
    suffix: str, vocabulary: bytes, batch_bytes: int
) -> BatchEncoder:
    # Each Spark task has a single core, so disable tokenizer parallelism.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Arrow's default memory pool would retain more than the encoder's peak usage.
    pa.set_memory_pool(pa.system_memory_pool())
    return BatchEncoder(suffix, vocabulary, batch_bytes)


def _find_safe_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, start: int, stop: int, separators: bytes
) -> np.ndarray:
    """Return the offsets in `[start, stop)` where a text ends or a separator follows a visible character."""
    is_boundary = np.zeros(stop - start, bool)
    chunk = data[start:stop]
    for separator in separators:
        is_boundary[: len(chunk)] |= chunk == separator
    candidates = np.flatnonzero(is_boundary)
    prev_byte, second_prev, third_prev = (
        data.take(candidates + start - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
    is_boundary[candidates] = (
        (prev_byte > 0x20)
        & (second_prev != 0xC2)
        & ((third_prev < 0xE1) | (third_prev > 0xE3))
    )
    # Never split the last byte of a text into a separate word.
    is_boundary[
        text_offsets[(text_offsets > start) & (text_offsets <= stop)] - 1 - start
    ] = False
    is_boundary[
        text_offsets[(text_offsets >= start) & (text_offsets < stop)] - start
    ] = True
    return np.flatnonzero(is_boundary) + start


def _load_tokenizers_backend(
    vocabulary: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda words: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    ]


def _load_sentencepiece_backend(
    vocabulary: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    """Load a SentencePiece encoder. Each word must start with a space, which is stripped as the library adds its own."""
    processor = SentencePieceProcessor(model_proto=vocabulary)
    return lambda words: processor.encode([word[1:] for word in words], num_threads=1)


_BACKEND_LOADERS = {
    ".json": _load_tokenizers_backend,
    ".model": _load_sentencepiece_backend,
}
