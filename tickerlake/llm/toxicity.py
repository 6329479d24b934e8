"""Toxicity scoring for deobfuscated text.

There is no built-in word list. A *cue* is a word or word prefix. Spark counts all cues in the normalized labelled
texts, and those strongly associated with the toxic class become the features of a sparse logistic regression over
cue densities. Weights are non-negative and length normalization is capped at a few pages, so a toxic passage is
still detected in a very long, otherwise harmless document.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.corpus import bounded_sample, held_out, read_corpus, text_or_empty
from tickerlake.llm.deobfuscation import Deobfuscator, fit_letter_model
from tickerlake.operators.lookup import lookup_join
from tickerlake.workspace import stored_copy

THRESHOLD = 0.7

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_MIN_LIFT = 3.0
# Page size in characters. Cue density is measured per page, with text length clamped to between 0.1 and 2 pages.
_PAGE = 3000
_L1_PENALTY = 0.2
_L2_PENALTY = 0.2
_TOXIC_EXAMPLE_WEIGHT = 3.0
_FIT_STEPS = 300


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted toxicity classifier. Every cue has a leading space; whole-word cues also have a trailing space."""

    letter_costs: Broadcast
    cues: Sequence[str]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows_per_label: int = 8000
) -> ToxicityModel:
    """Fit the letter model on all `documents`, and the classifier on a sample of those labelled `toxic` 0 or 1.

    Null labels and labels without a matching document are ignored. Duplicate labels resolve to the maximum, and
    identical texts are deduplicated. Without toxic examples, every text gets the same low score.
    """
    letter_costs = documents.sparkSession.sparkContext.broadcast(
        fit_letter_model(documents)
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    doc_labels = stored_copy(
        doc_labels.filter("toxic IN (0, 1)").join(
            documents.select("doc_id"), "doc_id", "left_semi"
        )
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    clean_sample, toxic_sample = (
        bounded_sample(
            doc_labels.filter(F.col("toxic") == label),
            F.xxhash64("doc_id"),
            max_rows_per_label / class_counts.get(label, 1),
            max_rows_per_label,
        )
        for label in (0, 1)
    )
    joined = lookup_join(
        documents.select("doc_id", "text"),
        clean_sample.union(toxic_sample),
        ["doc_id"],
        ["text"],
    )
    normalized_text = _normalized_text_column(letter_costs).alias("text")
    examples = stored_copy(
        joined.filter("toxic IS NOT NULL").select("toxic", normalized_text).distinct()
    )

    cues, lifts = _select_toxic_features(examples)
    weights, bias = _fit_logistic(
        _build_feature_table(examples, cues), np.log(lifts).clip(min=0.3) / 3
    )
    nonzero_indices = np.flatnonzero(weights)
    return ToxicityModel(
        letter_costs,
        [cues[index] for index in nonzero_indices],
        weights[nonzero_indices],
        bias,
    )


def with_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace `score` (0 to 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    The score depends only on `text`, which is never truncated. Null and empty texts get the model's minimum
    score. All rows are preserved, including duplicates, and empty input returns an empty result.
    """
    scored = documents.withColumn("score", _score_column(model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `with_toxicity` classifies as non-toxic, with their columns unchanged."""
    return documents.filter(_score_column(model) < threshold)


def with_restored_text(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `restored`, the deobfuscated lowercase text used for scoring. Null text becomes empty."""
    return documents.withColumn("restored", _normalized_text_column(model.letter_costs))


def _normalized_text_column(letter_costs: Broadcast) -> Column:
    @F.arrow_udf("string")
    def normalize_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(letter_costs.value)
        for texts in batches:
            yield pa.array(deobfuscator.restore(texts), pa.string())

    return normalize_text(text_or_empty())


def _score_column(model: ToxicityModel) -> Column:
    @F.arrow_udf("double")
    def score_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(model.letter_costs.value)
        for texts in batches:
            feature_vectors = _extract_features(deobfuscator.restore(texts), model.cues)
            weighted_sums = [
                sum(model.weights[index] * value for index, value in vector.items())
                for vector in feature_vectors
            ]
            yield pa.array(_sigmoid(model.bias + np.array(weighted_sums, float)))

    return score_toxicity(text_or_empty())


def _select_toxic_features(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return cues several times more frequent in toxic than in clean examples, with conservative lift estimates."""
    stem_exprs = [
        f"IF(length(word) >= {length}, ' ' || left(word, {length}), NULL)"
        for length in _STEM_LENGTHS
    ]
    cues_expr = f"transform(array_distinct(split(text, ' ')), word -> array(' ' || word || ' ', {', '.join(stem_exprs)}))"
    doc_cues = examples.selectExpr(
        "toxic", f"explode(array_distinct(flatten({cues_expr}))) AS cue"
    ).filter("cue <> '  '")
    counts = doc_cues.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.count_if(F.col("toxic") == 0).alias("clean")
    )

    class_counts = Counter(dict(examples.groupBy("toxic").count().collect()))
    observed = F.col("toxic")
    expected = (F.col("clean") + 1) * (class_counts[1] + 1) / (class_counts[0] + 1)
    lift = (F.greatest(observed - 1.5 * F.sqrt(observed), F.lit(0.2)) / expected).alias(
        "lift"
    )
    selected = (
        counts.filter((observed >= 2) & (observed >= _MIN_LIFT * expected))
        .select("cue", lift)
        .toArrow()
        .sort_by("cue")
    )
    return selected["cue"].to_pylist(), selected["lift"].to_numpy()


def _extract_features(
    texts: Iterable[str], cues: Sequence[str]
) -> Iterator[dict[int, float]]:
    """Yield a sparse feature vector for each normalized text, mapping cue index to log-scaled density."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, cue in enumerate(cues):
        automaton.add_word(cue, index)
    automaton.make_automaton()
    for text in texts:
        pages = min(max(len(text) / _PAGE, 0.1), 2)
        counts = (
            Counter(index for _, index in automaton.iter(f" {text} ")) if cues else {}
        )
        yield {index: math.log1p(count / pages) for index, count in counts.items()}


def _build_feature_table(examples: DataFrame, cues: Sequence[str]) -> pa.Table:
    """Collect each example's label and feature vector in a deterministic order."""

    @F.arrow_udf("map<int, double>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return pa.array(
            _extract_features(texts.to_pylist(), cues),
            pa.map_(pa.int32(), pa.float64()),
        )

    features = examples.select(
        "toxic",
        vectorize("text").alias("cues"),
        F.xxhash64("text", "toxic").alias("lot"),
    )
    return features.toArrow().sort_by("lot")


def _fit_logistic(
    table: pa.Table, feature_scales: np.ndarray
) -> tuple[np.ndarray, float]:
    """Non-negative weights and a bias, by projected Adam steps. The more `trust` a cue has, the less its penalty.

    The penalty lets a few true cues explain a text, so that the other words of much-copied toxic texts get nothing.
    """
    # Append a clean example with no features to keep the bias finite.
    labels = np.append(table["toxic"].to_numpy(), 0)
    sample_weights = np.where(labels, _TOXIC_EXAMPLE_WEIGHT, 1)
    features = table["cues"].combine_chunks()
    rows = (
        np.repeat(np.arange(len(features)), np.diff(features.offsets))
        if len(features)
        else np.zeros(0, int)
    )
    columns = features.keys.to_numpy()
    values = np.append(
        features.items.to_numpy() * feature_scales[columns], np.ones(len(labels))
    )
    # Model the bias as the weight of a constant feature in the last column.
    rows = np.append(rows, np.arange(len(labels)))
    columns = np.append(columns, np.full(len(labels), len(feature_scales)))

    weights, first_moment, second_moment = np.zeros((3, len(feature_scales) + 1))
    for step in range(1, _FIT_STEPS + 1):
        errors = (
            _sigmoid(np.bincount(rows, weights[columns] * values)) - labels
        ) * sample_weights
        gradient = np.bincount(columns, errors[rows] * values)
        gradient[:-1] += _L1_PENALTY + _L2_PENALTY * weights[:-1]
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        weights -= (
            0.3
            * (1 - step / _FIT_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
        weights[:-1] = weights[:-1].clip(min=0)
    return weights[:-1] * feature_scales, float(weights[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus in `data_dir`, excluding held-out labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_corpus(spark, data_dir, "documents"), labels)


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity score and prediction for every document."""
    scored = with_toxicity(
        read_corpus(spark, data_dir, "documents"),
        train_corpus_toxicity_model(spark, data_dir),
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
