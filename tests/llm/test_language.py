"""Tests for language identification on held-out documents, plus a numerical gradient check of the network."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tickerlake.llm.byte_network import WINDOW_BYTES, train_network
from tickerlake.llm.corpus import held_out, read_corpus
from tickerlake.llm.language import (
    document_languages_query,
    filter_by_language_score,
    train_language_model,
    with_language,
)


@pytest.fixture(scope="module")
def model(spark):
    languages = ["ka"] * 300 + ["br"] * 30 + ["el"] * 3
    rows = [
        (i, generate_text(i, 60, language), language)
        for i, language in enumerate(languages)
    ]
    return train_language_model(
        with_conflicting_columns(documents(spark, rows + make_edge_case_documents())),
        max_rows=60,
        steps=100,
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data, tmp_path):
    docs = read_corpus(spark, data, "documents")
    masked_df = docs.withColumn(
        "lang", F.when(held_out(), "leaked").otherwise(F.col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    rows = (
        document_languages_query(spark, str(tmp_path))
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert (
        len(rows) > 250 and np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    )
    assert all(0 < row.score <= 1 and row.lang_pred != "leaked" for row in rows)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    windows = rng.integers(97, 101, (6, WINDOW_BYTES), np.uint8)
    labels = np.arange(6) % 3
    network = train_network(windows, labels, steps=1)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for params, gradient in zip(
        [network.filters, network.weights, network.bias],
        network.gradients(windows, labels),
    ):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        params[max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        params[max_index] -= 1e-3


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 3000, 'br')} {generate_text(2, 14_000, 'ka').upper()}"
    predictions_df = with_language(documents(spark, [(1, text, "br")]), model)
    assert get_physical_plan(predictions_df).count("predict_language") == 1
    assert predictions_df.select("lang_pred", "score").first() == (
        "ka",
        pytest.approx(0.75, abs=0.05),
    )


def test_handles_edge_case_rows(spark, model):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    expected = ["und"] * 4 + ["ka"] * 4 + ["br", "ka", "und", "el"]
    predictions = with_language(docs, model).collect()
    assert [row.lang_pred for row in predictions] == expected
    assert [row.score == 0 for row in predictions] == [
        language == "und" for language in expected
    ]
    filtered_df = filter_by_language_score(docs, model)
    assert filtered_df.dtypes == docs.dtypes
    assert_same_rows(
        [row[:4] for row in filtered_df.collect()],
        [row for row, language in zip(rows, expected) if language != "und"],
    )


def test_handles_empty_training_set(spark):
    model = train_language_model(documents(spark, []))
    docs = documents(spark, [(1, "words"), (2, "123")])
    assert (
        with_language(docs, model).select("lang_pred", "score").collect()
        == [("und", 0.0)] * 2
    )
    assert filter_by_language_score(docs, model).select("doc_id").collect() == [(1,)]
    assert with_language(documents(spark, []), model).collect() == []
