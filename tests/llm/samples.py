"""Small test tables for the training-data operators. All texts, insults and edge-case rows are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row place node root shard _salt size score held_out predicted lang_pred fingerprint component_id position "
    "count lot toxic split before offset ids n_tokens host content page digest core list rank block kept a.b"
).split()

_SYLLABLES = {
    "ka": "ka ki ku ta to mi no ra",
    "br": "brz grz szt wój ść prz dzi",
    "el": "αλ φα βη τα γα μμ δε λτ",
}


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    syllables = _SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, a duplicate row and a duplicate id."""
    return [
        (1, None, "ka", "a"),
        (2, "", None, "a"),
        (3, " \t\r\n", "ka", None),
        (4, "12 345 -- \0 \U0001f600", "ka", "b"),
        (5, generate_text(5, 60_000), "ka", "b"),
        (6, generate_text(6, 50), None, None),
        (6, generate_text(6, 50), None, None),
        (7, generate_text(7, 50), "ka", "a"),
        (7, generate_text(8, 50, "br"), "br", ""),
        (None, generate_text(9, 50), "ka", "a"),
        (None, None, None, None),
        (-(2**63), generate_text(10, 50, "el"), "el", "a"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(3)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(3)


def embeddings(spark: SparkSession, rows) -> DataFrame:
    rows = list(enumerate(rows.tolist())) if isinstance(rows, np.ndarray) else rows
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS]
    )


def brute_force_components(adjacency: np.ndarray) -> np.ndarray:
    """Label the connected components of a symmetric boolean adjacency matrix by brute force."""
    labels = np.arange(len(adjacency))
    while (
        (
            new_labels := np.minimum(
                labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
            )
        )
        != labels
    ).any():
        labels = new_labels
    return labels


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
