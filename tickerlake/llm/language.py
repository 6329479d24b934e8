"""Language identification with a byte-level convolutional network, applied to all fixed-length windows of a text."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.byte_network import (
    PADDING,
    WINDOW_BYTES,
    ByteNetwork,
    train_network,
)
from tickerlake.llm.corpus import bounded_sample, held_out, read_corpus, text_or_empty
from tickerlake.llm.tasks import (
    configure_session_for_udfs,
    concat_ranges,
    to_byte_buffer,
)
from tickerlake.operators.lookup import lookup_join

UNDETERMINED = "und"

_WINDOWS_PER_BATCH = 8192


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their classifier network. Both are empty if there was no labelled training text."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's most likely language, averaging probabilities over its bytes. Texts must be non-null."""
        weighted_probs = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network:
            for text_indices, windows in _iter_window_batches(texts):
                window_lengths = (windows != PADDING).sum(axis=1, keepdims=True)
                np.add.at(
                    weighted_probs[:, 1:],
                    text_indices,
                    self.network.probabilities(windows) * window_lengths,
                )
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            weighted_probs.argmax(axis=1)
        )
        scores = weighted_probs.max(axis=1) / np.maximum(weighted_probs.sum(axis=1), 1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = 8000,
    windows_per_row: int = 8,
    steps: int = 600,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with no label or no letters.

    The network is fitted on a deterministic stratified sample: at most `max_rows` rows, balanced across languages
    where enough rows exist, with `windows_per_row` windows spread across each full text.
    """
    training_df = labelled_df.select(
        _text_if_has_letters().alias("text"), F.col("lang").cast("string")
    )
    training_df = training_df.filter("lang IS NOT NULL AND text <> ''")
    lang_counts_df = (
        labelled_df.filter("lang IS NOT NULL")
        .groupBy(F.col("lang").cast("string").alias("lang"))
        .count()
    )
    fraction = max_rows / max(lang_counts_df.count(), 1) / F.col("count")
    max_start = f"(length(text) - {WINDOW_BYTES // 2})"
    stride = f"greatest({max_start} div {windows_per_row} + 1, {WINDOW_BYTES})"
    starts = f"sequence(1L, greatest({max_start}, 1), {stride})"
    excerpts = f"transform({starts}, at -> substring(text, int(at), {WINDOW_BYTES}))"
    candidates_df = lookup_join(
        training_df, lang_counts_df, ["lang"], ["text"]
    ).selectExpr(
        "lang", "count", "xxhash64(text, lang) AS lot", f"{excerpts} AS excerpts"
    )
    sample = bounded_sample(candidates_df, F.col("lot"), fraction, max_rows).toArrow()
    if not len(sample):
        return LanguageModel()

    languages, class_ids = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    excerpts = sample["excerpts"].combine_chunks()
    data, offsets = to_byte_buffer(pc.utf8_lower(excerpts.flatten()))
    windows = _slice_windows(data, offsets[:-1], offsets[1:])
    network = train_network(
        windows, class_ids[excerpts.value_parent_indices().to_numpy()], steps
    )
    return LanguageModel(tuple(languages), network)


def with_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `lang_pred` and `score` (0 to 1) columns, predicting from `text` only.

    Texts are never truncated. A text that is null, empty or has no letters gets `und` with score 0, as does every
    text if the model is untrained. Ties resolve to the language that sorts first. All rows are preserved,
    including duplicates, and empty input gives empty output.
    """
    prediction = _prediction_column(documents.sparkSession, model)
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose `with_language` score exceeds `min_score`, leaving their columns unchanged.

    An untrained model filters out only texts with no letters.
    """
    if not model.network:
        return documents.filter(_text_if_has_letters() != "")
    return documents.filter(
        _prediction_column(documents.sparkSession, model)["score"] > min_score
    )


def _text_if_has_letters() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), text_or_empty()).otherwise("")


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    configure_session_for_udfs(spark)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict_language(_text_if_has_letters())


def _iter_window_batches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(text_indices, windows)` batches that cover all lowercased texts."""
    data, offsets = to_byte_buffer(pc.utf8_lower(texts))
    window_counts = -(-np.diff(offsets) // WINDOW_BYTES)
    text_indices = np.repeat(np.arange(len(texts)), window_counts)
    starts = (
        offsets[text_indices]
        + concat_ranges(np.zeros_like(window_counts), window_counts) * WINDOW_BYTES
    )
    for batch_start in range(0, len(text_indices), _WINDOWS_PER_BATCH):
        batch = slice(batch_start, batch_start + _WINDOWS_PER_BATCH)
        yield text_indices[batch], _slice_windows(
            data, starts[batch], offsets[text_indices[batch] + 1]
        )


def _slice_windows(
    data: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
) -> np.ndarray:
    byte_indices = starts[:, None] + np.arange(WINDOW_BYTES)
    return np.where(
        byte_indices < text_ends[:, None], data.take(byte_indices, mode="clip"), PADDING
    )


def document_languages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on the documents outside the holdout set."""
    documents = read_corpus(spark, data_dir, "documents")
    predictions_df = with_language(
        documents, train_language_model(documents.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )
