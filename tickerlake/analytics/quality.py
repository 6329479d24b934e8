"""Data quality checks on raw polls before they are loaded into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import build_market_calendar, filter_valid_quotes
from tickerlake.functions.clock import epoch_day
from tickerlake.model.feeds import LISTING, PROFILE, QUOTE_VALUES
from tickerlake.operators.keys import key_violations
from tickerlake.operators.running import (
    fit_quantile_bucketizer,
    with_running_aggregates,
)
from tickerlake.operators.selection import union_all
from tickerlake.operators.totals import Aggregate, with_group_aggregates
from tickerlake.sources.captures import read_capture

# Price, previous close and change are each rounded to the cent.
CHANGE_TOLERANCE = 0.015

_QUALITY_CHECKS = {
    "incomplete": " OR ".join(f"{name} IS NULL" for name in (*QUOTE_VALUES, "t")),
    "unpriced": "c <= 0",
    "out_of_range": "h < l OR c > h OR c < l",
    "wrong_change": f"abs(c - pc - d) > {CHANGE_TOLERANCE}D",
}


def quote_quality(quotes: DataFrame) -> DataFrame:
    """Count duplicate, invalid and `late` quotes per symbol. A quote is late if a newer one arrived before it."""
    flagged = quotes.selectExpr(
        "symbol",
        "seq",
        "t",
        *[f"{check} AS {name}" for name, check in _QUALITY_CHECKS.items()],
    )
    deduplicated = flagged.groupBy(*flagged.columns).agg(F.count("*").alias("copies"))
    bucketed = fit_quantile_bucketizer(quotes, "seq").transform(deduplicated)
    with_running_max = with_running_aggregates(
        bucketed,
        ["symbol"],
        F.col("block"),
        ["seq"],
        {"newest": Aggregate(F.max, F.col("t"))},
    )
    return with_running_max.groupBy("symbol").agg(
        F.expr("count(*) AS quotes"),
        F.expr("sum(copies - 1) AS repeated_rows"),
        *[F.count_if(name).alias(name) for name in _QUALITY_CHECKS],
        F.expr("count_if(t > 0 AND t < newest) AS late"),
    )


def find_quote_gaps(quotes: DataFrame) -> DataFrame:
    """Find ranges of consecutive trading days with no valid quote within each symbol's history."""
    quote_days = filter_valid_quotes(quotes).select(
        "symbol", epoch_day(F.col("t")).alias("day")
    )
    indexed_days = quote_days.distinct().join(
        F.broadcast(build_market_calendar(quote_days)), "day"
    )
    over_clause = "OVER (PARTITION BY symbol ORDER BY day)"
    return indexed_days.selectExpr(
        "symbol",
        f"lag(day_after) {over_clause} AS gap_start",
        "day_before AS gap_end",
        f"day_index - lag(day_index) {over_clause} - 1L AS missing_days",
    ).filter("missing_days > 0")


def find_symbol_key_violations(profiles: DataFrame, listings: DataFrame) -> DataFrame:
    """Find symbols that would violate a primary key if all profile polls or the latest listings were loaded as is."""
    with_last_fetch = with_group_aggregates(
        listings,
        ["exchange_code"],
        ["seq"],
        {"last_fetch": Aggregate(F.max, F.col("fetched_at"))},
    )
    datasets = {
        PROFILE: profiles,
        LISTING: with_last_fetch.filter("fetched_at = last_fetch").drop("last_fetch"),
    }
    return union_all(
        key_violations(
            df, "symbol", df.drop("symbol", "seq", "fetched_at").columns
        ).select(F.lit(dataset).alias("dataset"), "*")
        for dataset, df in datasets.items()
    )


def quote_quality_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete, inconsistent and late quotes per symbol."""
    return quote_quality(read_capture(spark, data_dir, "quote_polls"))


def quote_gaps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days that need a backfill."""
    return find_quote_gaps(read_capture(spark, data_dir, "quote_polls"))


def primary_key_violations_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate symbols in the raw profile and listing polls."""
    profiles = read_capture(spark, data_dir, "profile_polls")
    return find_symbol_key_violations(
        profiles, read_capture(spark, data_dir, "listing_polls")
    )
