"""Cross-sectional market reports: latest quotes, top movers, betas and industry indexes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.analytics.polls import (
    get_daily_closes,
    filter_named_profiles,
    with_previous_close,
)
from tickerlake.functions.clock import epoch_day
from tickerlake.operators.asof import with_last_poll
from tickerlake.operators.selection import keep_last, filter_by_watchlist
from tickerlake.plans.star import dim_date
from tickerlake.sources.captures import read_capture

MIN_RETURNS_FOR_BETA = 20


def latest_quote_calendar(quotes: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return each watchlist symbol's latest quote by arrival order, left-joined to the date dimension."""
    latest = filter_by_watchlist(
        keep_last(quotes.select("symbol", "seq", "c", "dp", "t"), ["symbol"], "seq"),
        watchlist,
    )
    calendar = F.broadcast(dim_date(quotes.sparkSession).withColumnRenamed("date", "t"))
    return (
        latest.withColumn("t", epoch_day(F.col("t")))
        .join(calendar, "t", "left")
        .select(
            "symbol",
            "c",
            "dp",
            "t",
            "year",
            "quarter",
            "month",
            "week_of_year",
            "day_of_week",
        )
    )


def top_movers(quotes: DataFrame, watchlist: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's `top_n` watchlist gainers and losers, ranked by the closing quote's percent change."""
    moves = filter_by_watchlist(get_daily_closes(quotes, "dp"), watchlist).filter(
        "dp <> 0"
    )
    labeled = moves.withColumn("side", F.expr("IF(dp > 0, 'gainer', 'loser')"))
    # Spark also applies the row_number limit map-side, which avoids shuffling all of a day's rows to one task.
    position = F.row_number().over(
        Window.partitionBy("day", "side").orderBy(F.abs("dp").desc(), "symbol")
    )
    top_moves = labeled.withColumn("position", position).filter(
        F.col("position") <= top_n
    )
    return top_moves.selectExpr(
        "day", "side", "bigint(position) AS position", "symbol", "close AS c", "dp"
    )


def market_beta(quotes: DataFrame) -> DataFrame:
    """Regress each symbol's daily returns on the equal-weighted market return."""
    closes = with_previous_close(get_daily_closes(quotes)).filter(
        "previous IS NOT NULL"
    )
    returns = closes.selectExpr("symbol", "day", "close / previous - 1 AS own")
    # Small enough to broadcast because there is only one row per day.
    market_returns = F.broadcast(
        returns.groupBy("day").agg(F.avg("own").alias("market"))
    )
    regression_stats = (
        returns.join(market_returns, "day")
        .groupBy("symbol")
        .agg(
            F.expr("count(*) AS days"),
            F.expr(
                "IF(min(market) < max(market), regr_slope(own, market), NULL) AS beta"
            ),
            F.expr(
                "IF(min(own) < max(own), try_divide(stddev(market), stddev(own)), NULL) AS spread_ratio"
            ),
            F.expr("avg(own) AS own_mean"),
            F.expr("avg(market) AS market_mean"),
        )
    )
    return regression_stats.filter(F.col("days") >= MIN_RETURNS_FOR_BETA).selectExpr(
        "symbol",
        "days",
        "beta",
        "own_mean - beta * market_mean AS alpha",
        "beta * spread_ratio AS correlation",
    )


def industry_index(quotes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute a chain-linked, capitalization-weighted index per currency and industry, with a base of 100.

    Each day uses the latest profile known before that day, so later reclassifications don't change past values.
    """
    profile_history = filter_named_profiles(profiles).select(
        "symbol", "fetched_at", "seq", "currency", "industry", "shares_outstanding"
    )
    constituents = with_previous_close(
        with_last_poll(get_daily_closes(quotes), profile_history)
    ).filter(
        """previous IS NOT NULL AND poll.currency IS NOT NULL AND poll.industry IS NOT NULL
           AND poll.shares_outstanding > 0"""
    )
    factors = constituents.groupBy("poll.currency", "poll.industry", "day").agg(
        F.expr("count(*) AS members"),
        F.expr(
            "try_divide(sum(poll.shares_outstanding * close), sum(poll.shares_outstanding * previous)) AS factor"
        ),
    )
    running_window = (
        Window.partitionBy("currency", "industry")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return factors.withColumn(
        "index_level", 100 * F.product("factor").over(running_window)
    )


def latest_quote_calendar_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist symbol's latest quote with its date dimension attributes."""
    quotes = read_capture(spark, data_dir, "quote_polls")
    return latest_quote_calendar(quotes, read_capture(spark, data_dir, "watchlist"))


def top_daily_movers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten gainers and losers."""
    return top_movers(
        read_capture(spark, data_dir, "quote_polls"),
        read_capture(spark, data_dir, "watchlist"),
    )


def market_beta_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's beta, alpha and correlation against the market."""
    return market_beta(read_capture(spark, data_dir, "quote_polls"))


def industry_cap_weighted_index_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a capitalization-weighted price index per currency and industry."""
    quotes = read_capture(spark, data_dir, "quote_polls")
    return industry_index(quotes, read_capture(spark, data_dir, "profile_polls"))
