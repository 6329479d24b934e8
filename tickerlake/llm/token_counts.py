"""Exact token counting. Python workers return only the counts, and nothing is shuffled."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.corpus import read_corpus, text_or_empty
from tickerlake.llm.encoding import BATCH_BYTES, make_encoder_factory, tokenizer_file


def with_token_counts(
    documents: DataFrame,
    tokenizer_path: str,
    token_limit: int = 1024,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` for `text`, replacing existing columns with those names.

    No special tokens are added; special token strings within a text are handled by the tokenizer library. Null text
    is treated as empty and has no tokens. Texts are tokenized in batches of `batch_bytes` and never truncated. Every
    row is preserved, including duplicates. Empty input yields an empty result.
    """
    encoder = make_encoder_factory(documents.sparkSession, tokenizer_path, batch_bytes)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(encoder().lengths(texts))

    text = text_or_empty()
    with_counts = documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_tokens(text)}
    )
    return with_counts.withColumn("over_limit", F.col("n_tokens") > token_limit)


def token_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of every document in bytes and tokens."""
    with_counts = with_token_counts(
        read_corpus(spark, data_dir, "documents"), tokenizer_file()
    )
    return with_counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")
