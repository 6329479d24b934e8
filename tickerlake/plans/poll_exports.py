"""Exports of polled data that the star schema doesn't cover: all snapshot metrics and all article text."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_latest_financials
from tickerlake.functions.values import numeric
from tickerlake.model.tables import snapshot_column
from tickerlake.operators.discovery import collect_distinct_keys, rename_columns
from tickerlake.operators.selection import union_all
from tickerlake.sources.captures import read_capture
from tickerlake.sources.exports import read_export, write_export
from tickerlake.workspace import cached, generate_shared_path, run_concurrently

ARTICLE_FORMATS = ("csv", "json")
ARTICLE_SCHEMA = (
    "seq bigint, position bigint, symbol string, category string, datetime bigint, headline string, id bigint, "
    "image string, related string, source string, summary string, url string"
)


def export_wide_snapshot(
    financials: DataFrame, export_dir: str, max_metrics: int | None = None
) -> None:
    """Write the latest snapshots to a new wide table, with a string column for every metric across all symbols.

    If `max_metrics` is set and there are more distinct metrics than that, the job fails without writing.
    """
    with cached(
        get_latest_financials(financials, "metric").filter("size(metric) > 0")
    ) as snapshots:
        metric_names = collect_distinct_keys(snapshots, "metric", max_metrics)
        metric_map = F.col("metric")
        wide_df = snapshots.select(
            "symbol", *[metric_map[name] for name in metric_names]
        )
        rename_columns(
            wide_df, ["symbol", *map(snapshot_column, metric_names)]
        ).write.parquet(export_dir)


def profile_columns(wide_df: DataFrame) -> DataFrame:
    """Return non-null, null and numeric counts and the numeric range for each string column except `symbol`."""
    if wide_df.columns == ["symbol"]:
        long_df = wide_df.selectExpr("'' AS column_name", "'' AS text").limit(0)
    else:
        long_df = wide_df.unpivot("symbol", None, "column_name", "text")
    return (
        long_df.withColumn("number", numeric(F.col("text")))
        .groupBy("column_name")
        .agg(
            F.expr("count(text) AS filled"),
            F.expr("count_if(text IS NULL) AS missing"),
            F.expr("count(number) AS numeric_values"),
            F.expr("min(number) AS min_value"),
            F.expr("max(number) AS max_value"),
        )
    )


def export_articles(
    news: DataFrame, export_dir: str, single_file: bool = False
) -> None:
    """Export the articles of every poll to `<export_dir>/csv` and `<export_dir>/json`, overwriting earlier exports."""
    articles = (
        news.selectExpr("seq", "symbol", "posexplode(articles) AS (position, article)")
        .filter("article IS NOT NULL")
        .dropDuplicates(["seq", "position"])
        .selectExpr("seq", "bigint(position) AS position", "symbol", "article.*")
    )
    with cached(articles):
        writes = [
            partial(write_export, articles, f"{export_dir}/{fmt}", fmt, single_file)
            for fmt in ARTICLE_FORMATS
        ]
        run_concurrently(news.sparkSession, writes)


def read_articles(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read and union both article exports, adding a `format` column."""
    return union_all(
        read_export(spark, f"{export_dir}/{fmt}", fmt, ARTICLE_SCHEMA).withColumn(
            "format", F.lit(fmt)
        )
        for fmt in ARTICLE_FORMATS
    )


def snapshot_union_by_name_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all snapshot metrics as one wide table and profile the output."""
    export_dir = generate_shared_path(spark, "wide-snapshot")
    export_wide_snapshot(read_capture(spark, data_dir, "financial_polls"), export_dir)
    return profile_columns(spark.read.parquet(export_dir))


def news_export_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all articles in both formats, and read their text back."""
    export_dir = generate_shared_path(spark, "articles")
    export_articles(read_capture(spark, data_dir, "news_polls"), export_dir)
    articles = read_articles(spark, export_dir)
    return articles.select(
        "format", "seq", "position", "symbol", "id", "headline", "summary", "source"
    )
