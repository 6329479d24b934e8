"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose labelled documents
are used to train the two classifiers. Every stage except the last preserves all input columns, regardless of
their names. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.corpus import held_out, read_corpus
from tickerlake.llm.encoding import tokenizer_file
from tickerlake.llm.language import filter_by_language_score, train_language_model
from tickerlake.llm.mixing import mix_sources, assign_schedules_round_robin
from tickerlake.llm.packing import with_checksum, pack_documents
from tickerlake.llm.simhash import drop_near_duplicates
from tickerlake.llm.toxicity import train_corpus_toxicity_model, drop_toxic
from tickerlake.workspace import stored_copy


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score >= 0.7. Null and empty texts are kept; duplicate rows are treated alike."""
    return drop_toxic(docs, train_corpus_toxicity_model(spark, sf_dir))


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no confident language prediction, including null and empty texts. Ignores their `lang`."""
    return filter_by_language_score(
        docs,
        train_language_model(
            read_corpus(spark, sf_dir, "documents").filter(~held_out())
        ),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, choosing the lowest id (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_to_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice, in training order. Null counts as a source; texts with no words are dropped."""
    return mix_sources(docs, assign_schedules_round_robin(docs))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows in order, including duplicates, into 1024-token sequences. Return the segments with their ids."""
    return with_checksum(pack_documents(docs, tokenizer_file()))


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_curriculum),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored_copy(stage(spark, docs, sf_dir))
    return docs
