"""Readers for captured input tables, each stored in the data folder as a `<name>.parquet` file or folder."""

from pyspark.sql import DataFrame, SparkSession

_POLL_SCHEMA = "seq bigint, symbol string, fetched_at timestamp"
_SERIES_TYPE = "map<string,array<struct<period:string,v:double>>>"

SCHEMAS = {
    "watchlist": "symbol string",
    "api_responses": "seq bigint, feed string, request_key string, fetched_at timestamp, status int, body string",
    "topic_messages": "msg_offset bigint, msg_time timestamp, msg_value binary",
    "landed_files": "file_name string, modified_at timestamp, content string",
    "quote_polls": f"{_POLL_SCHEMA}, c double, d double, dp double, h double, l double, o double, pc double, t bigint",
    "profile_polls": (
        f"{_POLL_SCHEMA}, country string, currency string, estimate_currency string, exchange_name string, "
        "industry string, ipo string, logo string, market_cap double, company_name string, phone string, "
        "shares_outstanding double, ticker string, weburl string"
    ),
    "financial_polls": f"{_POLL_SCHEMA}, metric map<string,string>, quarterly {_SERIES_TYPE}, annual {_SERIES_TYPE}",
    "news_polls": (
        f"{_POLL_SCHEMA}, articles array<struct<category:string,datetime:bigint,headline:string,id:bigint,"
        "image:string,related:string,source:string,summary:string,url:string>>"
    ),
    "listing_polls": (
        "seq bigint, exchange_code string, fetched_at timestamp, symbol string, description string, "
        "security_type string"
    ),
}


def capture_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_capture(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured table from `data_dir`."""
    return read_table(spark, capture_path(data_dir, name), name)


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet at `path` with the named table's schema, avoiding file reads for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_watchlist(spark: SparkSession, path: str) -> DataFrame:
    """Read a watchlist from Parquet, or from a `.txt` file with one symbol per line."""
    if path.endswith(".txt"):
        return spark.read.text(path).filter("value <> ''").toDF("symbol")
    return read_table(spark, path, "watchlist")


def stream_capture(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a captured table's files, oldest first."""
    return stream_parquet(
        spark, capture_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files under `path`. Without `files_per_batch`, each micro-batch reads all pending files."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark would skip a file that is a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
