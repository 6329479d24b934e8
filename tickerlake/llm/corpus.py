"""Corpus table access and helpers shared by all corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.sources.captures import capture_path

_SAMPLE_HASH_BUCKETS = 1 << 40


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the `documents`, `labels`, `pages` or `embeddings` table in `data_dir`."""
    return spark.read.parquet(capture_path(data_dir, name))


def held_out() -> Column:
    """Flag the holdout third of the documents, whose labels must not be used for training. False for a null `doc_id`."""
    return F.expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def text_or_empty(column: str = "text") -> Column:
    """Convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def bounded_sample(
    df: DataFrame, sample_hash: Column, fraction: Column | float, max_rows: int
) -> DataFrame:
    """Deterministically sample about `fraction` of the rows, up to `max_rows`, selected and ordered by `sample_hash`."""
    return (
        df.filter(
            F.pmod(sample_hash, _SAMPLE_HASH_BUCKETS) < fraction * _SAMPLE_HASH_BUCKETS
        )
        .orderBy(sample_hash)
        .limit(max_rows)
    )


def row_key() -> Column:
    """Build a key that distinguishes documents even with null or duplicate ids. Keys sort by `doc_id`, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def deduplicate_by_key(documents: DataFrame, key: Column) -> DataFrame:
    """Return one document per `key`, nested in a `row` struct to avoid name collisions with intermediate columns.

    Among duplicates, keep the document whose columns other than `text` sort first as JSON.
    """
    # Match the nullable fields of materialized keys. Otherwise a join adds a cast and reshuffles the texts.
    nullable_key = key.cast(documents.select(key).dtypes[0][1])
    keyed_df = documents.select(nullable_key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json(F.col("row").dropFields("text")))
    )
    return keyed_df.withColumn("place", row_number).filter("place = 1").drop("place")
