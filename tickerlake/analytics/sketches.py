"""Approximate market-wide aggregates. Each map task shuffles one small sketch per group, regardless of group size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import explode_articles, get_latest_points
from tickerlake.functions.clock import epoch_day, is_valid_epoch, utc_day
from tickerlake.sources.captures import read_capture

DISTINCT_COUNT_ERROR = 0.02
QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
QUANTILE_RANK_ERROR = 0.001

# With this many counters the sketch error is under 0.1% of the row count, so a 0.75% threshold reports every
# symbol with at least 1% of the rows and none with less than 0.5%.
_HEAVY_HITTER_COUNTERS = 3000
_HEAVY_HITTER_THRESHOLD = 0.0075


def source_reach(news: DataFrame) -> DataFrame:
    """Estimate distinct article and symbol counts for each publisher, per month and across `all` months."""
    articles = explode_articles(news, "id", "source", "datetime").filter(
        "id IS NOT NULL AND source IS NOT NULL"
    )
    month = F.date_format(epoch_day(F.col("datetime")), "yyyy-MM")
    return (
        articles.filter(is_valid_epoch(F.col("datetime")))
        .withColumn("month", F.explode(F.array(month, F.lit("all"))))
        .groupBy("source", "month")
        .agg(
            F.approx_count_distinct("id", DISTINCT_COUNT_ERROR).alias("articles"),
            F.approx_count_distinct("symbol", DISTINCT_COUNT_ERROR).alias("symbols"),
            F.timestamp_seconds(F.min("datetime")).alias("first_published"),
            F.timestamp_seconds(F.max("datetime")).alias("last_published"),
        )
    )


def metric_quantiles(financials: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the exact count, min and max per frequency, metric and year."""
    points = get_latest_points(financials).filter("v IS NOT NULL")
    stats = points.groupBy(
        "frequency", "metric", F.expr("bigint(year(period)) AS year")
    ).agg(
        F.count("*").alias("points"),
        F.min("v").alias("min_v"),
        F.max("v").alias("max_v"),
        F.percentile_approx(
            "v", list(QUANTILES.values()), int(1 / QUANTILE_RANK_ERROR)
        ).alias("cuts"),
    )
    return stats.withColumns(
        {name: F.col("cuts")[index] for index, name in enumerate(QUANTILES)}
    ).drop("cuts")


def most_polled_symbols(quotes: DataFrame) -> DataFrame:
    """Return symbols that account for about 1% or more of a month's quote requests, with estimated counts."""
    monthly_top_k = quotes.groupBy(
        F.trunc(utc_day("fetched_at"), "month").alias("month")
    ).agg(
        F.count("*").alias("month_rows"),
        F.expr(
            f"approx_top_k(symbol, {int(2 / _HEAVY_HITTER_THRESHOLD)}, {_HEAVY_HITTER_COUNTERS}) AS frequent"
        ),
    )
    symbol_counts = monthly_top_k.selectExpr(
        "month", "month_rows", "inline(frequent) AS (symbol, est_rows)"
    )
    heavy_hitters = symbol_counts.filter(
        F.col("est_rows") >= _HEAVY_HITTER_THRESHOLD * F.col("month_rows")
    )
    return heavy_hitters.select("month", "symbol", "month_rows", "est_rows")


def approx_source_reach_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles and symbols for each publisher."""
    return source_reach(read_capture(spark, data_dir, "news_polls"))


def approx_metric_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per metric and year for use as screening thresholds."""
    return metric_quantiles(read_capture(spark, data_dir, "financial_polls"))


def approx_most_polled_symbols_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols with the largest share of each month's quote traffic."""
    return most_polled_symbols(read_capture(spark, data_dir, "quote_polls"))
