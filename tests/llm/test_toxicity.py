"""Tests for deobfuscation and toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tickerlake.llm import deobfuscation
from tickerlake.llm.corpus import held_out, read_corpus
from tickerlake.llm.deobfuscation import Deobfuscator, build_lattice
from tickerlake.llm.toxicity import (
    train_corpus_toxicity_model,
    drop_toxic,
    toxicity_scores_query,
    train_toxicity_model,
    with_restored_text,
    with_toxicity,
)

OBFUSCATED_TEXTS = [
    "The 1d10t, the M0R0N and the $tup1d l0s3r!!",
    "the i d i o t the m.o.r.o.n and the s-t-u-p-i-d l 0 5 3 r",
    "the idiooooot the mmmorrron and the stuuuupid looooser",
    "the iddiot the mo​ron and the st*pid lo_ser",
    "the i  d  i  o  t the m. o. r. o. n and the s - t - u - p - i - d lo$er",
    "the \u0456d\u0456\u043et the m\u03bfr\u03bfn and the ｓｔｕｐｉｄ ⓛⓞⓢⓔⓡ",
]
OBFUSCATORS = {
    "digits": lambda word: word.translate(str.maketrans("aeiost", "431057")),
    "signs": lambda word: word.translate(str.maketrans("asi", "@$!")),
    "spaces": " ".join,
    "wide spaces": "  ".join,
    "dots and spaces": ". ".join,
    "stretched": lambda word: "".join(3 * letter for letter in word),
    "cyrillic": lambda word: word.translate(str.maketrans("aeo", "\u0430\u0435\u043e")),
    "full width": lambda word: word.translate(
        {codepoint: codepoint + 0xFEE0 for codepoint in range(0x41, 0x7B)}
    ),
}


@pytest.fixture(scope="module")
def model(spark, large_data):
    return train_corpus_toxicity_model(spark, large_data)


@pytest.fixture(scope="module")
def restorer(model):
    return Deobfuscator(model.letter_costs.value)


def test_held_out_precision_and_recall(spark, large_data, model):
    scored_df = with_toxicity(
        read_corpus(spark, large_data, "documents").filter(held_out()), model
    )
    assert get_physical_plan(scored_df).count("toxicity(") == 1
    pairs = (
        scored_df.join(read_corpus(spark, large_data, "labels"), "doc_id")
        .select("predicted", "toxic")
        .collect()
    )
    predicted, labels = np.array(pairs).T
    assert (
        labels[predicted == 1].mean() >= 0.97 and predicted[labels == 1].mean() >= 0.9
    )


@pytest.mark.parametrize("spelling", OBFUSCATORS)
def test_held_out_recall_is_robust_to_obfuscation(spark, large_data, model, spelling):
    def obfuscate(match: re.Match) -> str:
        return (
            OBFUSCATORS[spelling](match[0])
            if f" {match[0].lower()} ".startswith(tuple(model.cues))
            else match[0]
        )

    toxic_labels_df = read_corpus(spark, large_data, "labels").filter(
        held_out() & (F.col("toxic") == 1)
    )
    rows = (
        read_corpus(spark, large_data, "documents")
        .join(toxic_labels_df, "doc_id")
        .collect()
    )
    df = documents(
        spark, [(row.doc_id, re.sub(r"[^\W\d_]+", obfuscate, row.text)) for row in rows]
    )
    assert with_toxicity(df, model).agg(F.avg("predicted")).first()[0] >= 0.9


def test_non_latin_words_are_unchanged(restorer):
    assert list(restorer.restore(pa.array(["the море and και"]))) == [
        "the море and και"
    ]


def test_held_out_labels_do_not_leak_into_scores(spark, small_data, tmp_path):
    flipped = F.when(held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_corpus(spark, small_data, "labels").withColumn("toxic", flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus(spark, small_data, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        *(
            toxicity_scores_query(spark, data_dir).collect()
            for data_dir in (small_data, str(tmp_path))
        )
    )


def test_deobfuscates_insults_and_preserves_benign_words(spark, model):
    df = documents(
        spark,
        list(enumerate([*OBFUSCATED_TEXTS, "The 10 of 1,500 and that, in 2024!"])),
    )
    actual = with_restored_text(with_toxicity(df, model), model).collect()
    expected = ["the idiot the moron and the stupid loser"] * len(OBFUSCATED_TEXTS) + [
        "the of and that in"
    ]
    assert [" ".join(row.restored.split()) for row in actual] == expected
    assert [row.predicted for row in actual] == [1] * len(OBFUSCATED_TEXTS) + [0]


@pytest.mark.parametrize(
    "written", ["1d1o7", "s c u m", "tr@a$h!", "cl000wn", "th3.en"]
)
def test_viterbi_finds_minimum_cost_path(model, restorer, written):
    def compute_cost(path) -> float:
        total = sum(arc_cost for _, arc_cost in path)
        for word in "".join(candidate for candidate, _ in path).split():
            symbols = [0, 0, 0, *map(deobfuscation._symbol_id, word), 0]
            ngram_ids = [
                np.ravel_multi_index(symbols[i : i + 4], [32] * 4)
                for i in range(len(word) + 1)
            ]
            total += math.fsum(model.letter_costs.value[ngram_ids])
        return total

    best_path = min(product(*build_lattice(written)), key=compute_cost)
    assert (
        restorer.decode(written).split()
        == "".join(candidate for candidate, _ in best_path).split()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(" aa1$.\0\nİé語\U0001f600\u0430ｓ", max_size=12), max_size=5))
def test_batch_deobfuscation_matches_per_text_results(restorer, texts):
    expected = [next(restorer.restore(pa.array([text]))) for text in texts]
    assert list(restorer.restore(pa.array(texts, pa.string()))) == expected


def test_detects_toxic_passage_at_end_of_long_text(spark, model):
    clean_text = "the of and that was " * 60_000
    scored_df = with_toxicity(
        documents(
            spark, [(1, clean_text), (2, clean_text + " ".join(OBFUSCATED_TEXTS))]
        ),
        model,
    )
    assert [row.predicted for row in scored_df.collect()] == [0, 1]


def test_handles_edge_case_rows(spark):
    insults = [
        (doc_id, f"you rotten turnip {generate_text(doc_id, 2)}")
        for doc_id in range(20, 30)
    ]
    compliments = [(doc_id, f"you {doc_id * 'fine '}") for doc_id in range(30, 70)]
    df = with_conflicting_columns(
        documents(spark, [*make_edge_case_documents(), *insults, *compliments])
    )
    labels = [(doc_id, int(20 <= doc_id < 30)) for doc_id in range(70)] + [
        (20, 0),
        (6, None),
        (None, 1),
        (99, 1),
    ]
    model = train_toxicity_model(
        df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    scored = with_toxicity(df, model).collect()
    assert all(0 < row.score < 1 for row in scored) and scored[0].score == min(
        row.score for row in scored
    )
    assert [row.doc_id for row in scored if row.predicted] == list(range(20, 30))
    assert drop_toxic(df, model).collect() == [
        row for row in df.collect() if row[:2] not in insults
    ]


@pytest.mark.parametrize("rows", [[], [(1, "idiot")]], ids=["no rows", "no labels"])
def test_predicts_non_toxic_without_training_data(spark, rows):
    df = documents(spark, rows)
    model = train_toxicity_model(
        df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert [row.predicted for row in with_toxicity(df, model).collect()] == [0] * len(
        rows
    )
