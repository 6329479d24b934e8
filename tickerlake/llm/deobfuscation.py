"""Deobfuscate leetspeak, letter spacing and repeated letters with a noisy-channel model.

Each character has several candidate decodings, each with a cost: `1` can be a word boundary, an `i` or an `l`; a
space or repeated letter can be deleted; a Cyrillic letter in a Latin word can map to its homoglyph. The candidates
form a lattice, and Viterbi decoding finds the lowest-cost path under these costs and a within-word character 4-gram
model. Lattices are built only for words that look obfuscated; all other words are read literally. Costs are
negative natural log probabilities.
"""

import re
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.corpus import text_or_empty
from tickerlake.llm.tasks import (
    slice_by_bytes,
    configure_session_for_udfs,
    concat_ranges,
)

# Digits and special characters mapped to the letters they commonly replace.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
    "€": "e",
    "*": "aeiou",
}
# Cyrillic, then Greek letters, mapped to the Latin letters they resemble in lower or upper case.
HOMOGLYPHS = {
    "а": "a",
    "в": "b",
    "е": "e",
    "к": "k",
    "м": "m",
    "н": "h",
    "о": "o",
    "р": "p",
    "с": "c",
    "т": "t",
    "у": "y",
    "х": "x",
    "ѕ": "s",
    "і": "i",
    "ј": "j",
    "ԁ": "d",
    "α": "a",
    "β": "b",
    "ε": "e",
    "η": "nh",
    "ι": "i",
    "κ": "k",
    "μ": "um",
    "ν": "vn",
    "ο": "o",
    "ρ": "p",
    "τ": "t",
    "υ": "uy",
    "χ": "x",
}
# Like digits, and unlike punctuation, these characters are rarely adjacent to a word unless they replace a letter.
_LETTER_SIGNS = "@$€"

# Model alphabet: the word boundary, a to z, and five buckets shared by all other letters.
_NUM_SYMBOLS = 32
_NUM_CONTEXTS = _NUM_SYMBOLS**3
_DISCOUNT = 0.9

_SUBSTITUTE_AS_LETTER_COST = 0.5
_SUBSTITUTE_AS_LITERAL_COST = 4.0
_SIGN_AS_LETTER_COST = 3.0
_SKIP_SIGN_COST = 1.5
_SKIP_SPACE_COST = 7.0
_SKIP_LETTER_SPACING_COST = 0.3
_SKIP_DOUBLE_COST = 3.0
_SKIP_REPEAT_COST = 0.5
# A doubled letter or word ending is suspicious when a single 4-gram of the literal text exceeds this cost.
_SURPRISAL_THRESHOLD = 7.0

_BEAM_WIDTH = 12
_CHUNK_CHARS = 1 << 18
# The padding spaces prevent a text from affecting how adjacent texts are decoded.
_END_OF_TEXT = "   \0"
_BLANK = re.compile(r"[\x00-\x20]")
# Three or more single characters with the same short gap between them, as in `w. o. r. d`.
_MAX_GAP_WIDTH = 3
_SPELLED_OUT = re.compile(
    rf"(?<![^\W_])[^\W_]([\W_]{{1,{_MAX_GAP_WIDTH}}})[^\W_](?:\1[^\W_](?![^\W_]))++"
)
_HOMOGLYPH_CLASS = f"[{''.join(HOMOGLYPHS)}]"
_HOMOGLYPHS_IN_LATIN = re.compile(
    f"(?<=[a-z]){_HOMOGLYPH_CLASS}+|(?<!{_HOMOGLYPH_CLASS}){_HOMOGLYPH_CLASS}++(?=[a-z])"
)


def fit_letter_model(documents: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on all unobfuscated words and return its fixed-size table of conditional costs."""
    configure_session_for_udfs(documents.sparkSession)
    partial_counts_df = documents.select(text_or_empty().alias("text")).mapInArrow(
        _count_ngrams, "gram long, count long"
    )
    totals = (
        partial_counts_df.groupBy("gram").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS)
    counts[totals["gram"].to_numpy()] = totals["count"].to_numpy()

    # Absolute discounting, with each order backing off to the next lower order.
    probs = np.full(_NUM_SYMBOLS, 1 / _NUM_SYMBOLS)
    for order in range(1, 5):
        order_counts = counts.reshape(-1, *[_NUM_SYMBOLS] * order).sum(axis=0)
        discounted = np.maximum(order_counts - _DISCOUNT, 0)
        total = order_counts.sum(axis=-1, keepdims=True) + 1
        probs = (
            discounted + (total - discounted.sum(axis=-1, keepdims=True)) * probs
        ) / total
    return -np.log(probs).astype(np.float32).ravel()


class Deobfuscator:
    """Deobfuscates texts with a `fit_letter_model` model. Outputs lowercase words, with spaces for everything else."""

    def __init__(self, letter_costs: np.ndarray):
        self._costs = letter_costs
        self._decode_short = lru_cache(maxsize=1 << 17)(self.decode)

    def restore(self, texts: pa.Array) -> Iterator[str]:
        """Yield the deobfuscated form of each text. Texts must be non-null."""
        for joined in _normalize_and_join(texts):
            yield from map(
                str.rstrip,
                "".join(map(self._restore_portion, _split_into_chunks(joined))).split(
                    "\0"
                )[:-1],
            )

    def decode(self, text: str) -> str:
        """Return the lowest-cost decoding of lowercase text using beam search.

        A state is the last three symbols of the current word. The best `_BEAM_WIDTH` are kept after each character.
        """
        ngram_costs = memoryview(self._costs)
        beam = {0: (0.0, None)}
        for arcs in [*build_lattice(text), [(" ", 0.0)]]:
            next_beam = {}
            for output, arc_cost in arcs:
                symbol = _symbol_id(output) if output else None
                for state, (cost, backpointer) in beam.items():
                    cost += arc_cost
                    if output:
                        ngram = state * _NUM_SYMBOLS + symbol
                        cost += ngram_costs[ngram] if ngram else 0
                        state = ngram % _NUM_CONTEXTS if symbol else 0
                        backpointer = (output, backpointer)
                    if state not in next_beam or cost < next_beam[state][0]:
                        next_beam[state] = cost, backpointer
            beam = next_beam
            if len(beam) > _BEAM_WIDTH:
                beam = dict(
                    sorted(beam.items(), key=lambda path: path[1][0])[:_BEAM_WIDTH]
                )
        outputs, backpointer = [], beam[0][1]
        while backpointer := backpointer[1]:
            outputs.append(backpointer[0])
        return "".join(reversed(outputs))

    def _restore_portion(self, text: str) -> str:
        features = _extract_char_features(text)
        high_surprisal = (self._costs[features.grams] > _SURPRISAL_THRESHOLD) & (
            features.grams > 0
        )
        near_high_surprisal = (
            high_surprisal | _lag(high_surprisal, -1) | _lag(high_surprisal, -2)
        )
        suspicious = np.flatnonzero(
            features.disguised
            | (high_surprisal & ~features.letters)
            | (features.doubled & near_high_surprisal)
        )
        literal_text = (
            np.where(
                features.letters | (features.points == 0), features.points, ord(" ")
            )
            .tobytes()
            .decode("utf-32-le")
        )

        # Each lattice is bounded by the nearest whitespace that is not itself suspicious.
        is_boundary = features.points <= ord(" ")
        is_boundary[suspicious] &= features.points[suspicious] != ord(" ")
        boundaries = np.concatenate([[-1], np.flatnonzero(is_boundary), [len(text)]])
        end_indices = np.unique(np.searchsorted(boundaries, suspicious))
        parts, offset = [], 0
        for start, stop in zip(
            (boundaries[end_indices - 1] + 1).tolist(), boundaries[end_indices].tolist()
        ):
            parts += literal_text[offset:start], (
                self._decode_short if stop - start <= 64 else self.decode
            )(text[start:stop])
            offset = stop
        return "".join([*parts, literal_text[offset:]])


def build_lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the `(output, cost)` arcs for each character. An output is a letter, a space or an empty string."""
    padded = f"  {text}  "
    spelled_out = _SPELLED_OUT.finditer(text)
    spacing_costs = {
        pos: _SKIP_LETTER_SPACING_COST / len(match[1])
        for match in spelled_out
        for pos in range(*match.span())
    }
    homoglyph_positions = {
        pos
        for match in _HOMOGLYPHS_IN_LATIN.finditer(text)
        for pos in range(*match.span())
    }
    for pos in range(len(text)):
        second_prev, prev_char, character, next_char, second_next = padded[
            pos : pos + 5
        ]
        letters = LEETSPEAK.get(character) or HOMOGLYPHS.get(character, "")
        if pos in homoglyph_positions:
            arcs = [
                (character, _SUBSTITUTE_AS_LITERAL_COST),
                *((letter, _SUBSTITUTE_AS_LETTER_COST) for letter in letters),
            ]
        elif _symbol_id(character):
            arcs = [(character, 0.0)]
        elif character == " ":
            skip_cost = (
                _SKIP_LETTER_SPACING_COST
                if second_prev == second_next == " "
                else _SKIP_SPACE_COST
            )
            arcs = [(" ", 0.0), ("", spacing_costs.get(pos, skip_cost))]
        elif (
            character.isdigit()
            or character in _LETTER_SIGNS
            or (character == "!" and next_char.isalpha())
        ):
            arcs = [
                (" ", _SUBSTITUTE_AS_LITERAL_COST),
                *((letter, _SUBSTITUTE_AS_LETTER_COST) for letter in letters),
            ]
        else:
            skip_cost = spacing_costs.get(pos, _SKIP_SIGN_COST)
            arcs = [
                (" ", 0.0),
                ("", skip_cost),
                *((letter, _SIGN_AS_LETTER_COST) for letter in letters),
            ]
        if character == prev_char != " ":
            arcs.append(
                (
                    "",
                    (
                        _SKIP_REPEAT_COST
                        if character == second_prev
                        else _SKIP_DOUBLE_COST
                    ),
                )
            )
        yield arcs


class _CharFeatures(NamedTuple):
    """Per-character features: code point, literal 4-gram ending there, and letter, repetition and obfuscation flags."""

    points: np.ndarray
    grams: np.ndarray
    letters: np.ndarray
    doubled: np.ndarray
    disguised: np.ndarray


def _extract_char_features(text: str) -> _CharFeatures:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    symbols = _symbol_table().take(code_points, mode="clip")
    is_letter = symbols > 0
    is_blank = code_points <= ord(" ")
    is_digit = code_points - ord("0") < 10
    is_digit_or_special = ~(is_letter | is_blank)

    ngrams = symbols.astype(np.int32)
    within_word = True
    for offset in (1, 2, 3):
        within_word &= _lag(is_letter, offset)
        ngrams += (_lag(symbols, offset) * within_word).astype(
            np.int32
        ) * _NUM_SYMBOLS**offset

    is_doubled = is_letter & (code_points == _lag(code_points, 1))
    is_isolated = (
        ~is_blank & ~_lag(is_letter | is_digit, 1) & ~_lag(is_letter | is_digit, -1)
    )
    is_spacing = is_blank & _lag(is_isolated, 1) & _lag(is_isolated, -1)
    is_latin = code_points - ord("a") < 26
    is_obfuscated = (
        (is_digit_or_special & _lag(is_letter, -1))
        | ((is_digit | _char_mask(code_points, _LETTER_SIGNS)) & _lag(is_letter, 1))
        | (
            _char_mask(code_points, "".join(HOMOGLYPHS))
            & (_lag(is_latin, 1) | _lag(is_latin, -1))
        )
        | (is_doubled & _lag(is_doubled, 1))
        | (is_spacing & (_lag(is_spacing, 2) | _lag(is_spacing, -2)))
        | _even_gap_mask(is_isolated & (is_letter | is_digit))
    )
    return _CharFeatures(code_points, ngrams, is_letter, is_doubled, is_obfuscated)


def _even_gap_mask(is_isolated: np.ndarray) -> np.ndarray:
    """Flag positions inside two consecutive short gaps of equal width between isolated characters."""
    positions = np.flatnonzero(is_isolated)
    widths = np.diff(positions) - 1
    is_uniform = (widths <= _MAX_GAP_WIDTH) & (
        (widths == _lag(widths, 1)) | (widths == _lag(widths, -1))
    )
    mask = np.zeros_like(is_isolated)
    mask[concat_ranges(positions[:-1][is_uniform] + 1, widths[is_uniform])] = True
    return mask


def _char_mask(code_points: np.ndarray, characters: str) -> np.ndarray:
    table = np.zeros(ord(max(characters)) + 2, bool)
    table[list(map(ord, characters))] = True
    return table.take(code_points, mode="clip")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _NUM_SYMBOLS, np.int64)
    for joined in (
        joined for batch in batches for joined in _normalize_and_join(batch["text"])
    ):
        for features in map(_extract_char_features, _split_into_chunks(joined)):
            near_obfuscation = np.any(
                [_lag(features.disguised, offset) for offset in range(-1, 4)], axis=0
            )
            np.add.at(counts, features.grams * ~near_obfuscation, 1)
    observed_ngrams = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch({"gram": observed_ngrams, "count": counts[observed_ngrams]})


def _normalize_and_join(texts: pa.Array) -> Iterator[str]:
    """Lowercase texts and concatenate them in batches. NFKC normalizes full-width, circled and other styled letters."""
    for batch_slice in slice_by_bytes(texts, _CHUNK_CHARS):
        normalized = (
            normalize("NFKC", text).lower() for text in texts[batch_slice].to_pylist()
        )
        yield "".join(text.replace("\0", " ") + _END_OF_TEXT for text in normalized)


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split a string after whitespace into chunks of about `2 * _CHUNK_CHARS` characters."""
    start = 0
    while start < len(text):
        stop = (
            match.end()
            if (match := _BLANK.search(text, start + 2 * _CHUNK_CHARS))
            else len(text)
        )
        yield text[start:stop]
        start = stop


def _lag(values: np.ndarray, offset: int) -> np.ndarray:
    """Shift values right by `offset` positions (left if negative), padding with zeros."""
    shifted = np.zeros_like(values)
    if offset >= 0:
        shifted[offset:] = values[: max(len(values) - offset, 0)]
    else:
        shifted[:offset] = values[-offset:]
    return shifted


@cache
def _symbol_id(character: str) -> int:
    return int(_symbol_table().take(ord(character), mode="clip"))


@cache
def _symbol_table() -> np.ndarray:
    """Map code points to symbol ids. Those outside the Basic Multilingual Plane, mainly emoji, are word boundaries."""
    code_points = np.arange(1 << 16)
    table = np.where(
        [chr(code_point).isalpha() for code_point in range(1 << 16)],
        27 + code_points % (_NUM_SYMBOLS - 27),
        0,
    )
    table[ord("a") : ord("z") + 1] = np.arange(1, 27)
    return table.astype(np.uint8)
