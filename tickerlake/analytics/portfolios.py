"""Portfolio backtests and risk metrics, using point-in-time data to avoid look-ahead bias."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.analytics.polls import (
    get_daily_closes,
    build_market_calendar,
    get_snapshot_metric,
)
from tickerlake.operators.asof import with_last_poll
from tickerlake.operators.running import with_running_aggregates
from tickerlake.operators.selection import filter_by_watchlist
from tickerlake.operators.totals import row_count
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import stored_copy


def backtest_value_portfolios(
    closes: DataFrame, financials: DataFrame, num_portfolios: int = 5
) -> DataFrame:
    """Backtest portfolios formed monthly by earnings yield quantile, with the highest yields in the last portfolio.

    A symbol enters at its last close of the previous month, using earnings as of the start of the month. Symbols with
    no price that month get a zero return, to avoid survivorship bias from delistings. `joined` measures turnover.
    """
    candidates = _get_portfolio_candidates(closes, financials)
    order_by = ["earnings_yield", "symbol"]
    # Range partition on the full sort key to spread a month over many tasks, even if most of its yields are equal.
    partitioned = stored_copy(
        candidates.repartitionByRange("month", *order_by).withColumn(
            "part", F.spark_partition_id()
        )
    )
    ranked = with_running_aggregates(
        partitioned,
        ["month"],
        F.col("part"),
        order_by,
        {"below": row_count()},
        {"above": row_count()},
    )
    members = ranked.fillna(0, ["below", "above"]).withColumn(
        "quintile", F.expr(f"1 + {num_portfolios} * below div (below + 1 + above)")
    )
    prev_membership = "lag(struct(add_months(month, 1) AS month, quintile)) OVER (PARTITION BY symbol ORDER BY month)"
    return (
        members.selectExpr(
            "*", f"{prev_membership} IS DISTINCT FROM struct(month, quintile) AS is_new"
        )
        .groupBy("month", "quintile")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count_if(is_new) AS joined"),
            F.expr("count_if(price IS NULL) AS unpriced"),
            F.expr("avg(coalesce(price / entry - 1, 0)) AS mean_return"),
        )
        .withColumn(
            "growth",
            F.product(1 + F.col("mean_return")).over(
                Window.partitionBy("quintile").orderBy("month")
            ),
        )
    )


def _get_portfolio_candidates(closes: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the `entry` price, `earnings_yield` at entry and closing `price` for each `month` and `symbol`."""
    monthly = closes.groupBy("symbol", F.trunc("day", "month").alias("month"))
    prices = stored_copy(monthly.agg(F.max_by("close", "day").alias("entry")))
    last_month = prices.select(F.unix_date(F.max("month"))).first()[0]
    with_next = prices.selectExpr(
        "*",
        "lead(struct(month, entry)) OVER (PARTITION BY symbol ORDER BY month) AS next",
    )
    month_starts = with_next.filter(
        F.unix_date("month") < F.lit(last_month)
    ).selectExpr(
        "symbol",
        "add_months(month, 1) AS day",
        "entry",
        "IF(next.month = day, next.entry, NULL) AS price",
    )
    earnings = financials.select(
        "symbol", "fetched_at", "seq", get_snapshot_metric("epsTTM").alias("eps")
    )
    with_earnings = with_last_poll(
        month_starts, earnings.filter("eps IS NOT NULL")
    ).filter("poll IS NOT NULL")
    return with_earnings.selectExpr(
        "day AS month", "symbol", "entry", "price", "poll.eps / entry AS earnings_yield"
    )


def value_at_risk(
    closes: DataFrame, history_days: int = 100, worst_days: int = 5
) -> DataFrame:
    """Compute the daily historical value at risk and expected shortfall of an equal-weighted portfolio.

    The portfolio holds every symbol with a close on the previous trading day. Each holding's lookback and same-day
    returns are aggregated map-side per (day, lookback day), so the number of days bounds the final shuffles.
    """
    closes = stored_copy(closes)
    calendar = stored_copy(build_market_calendar(closes).select("day", "day_index"))
    symbol_window = "PARTITION BY symbol ORDER BY day_index"
    returns = closes.join(F.broadcast(calendar), "day").selectExpr(
        "symbol", "day_index", f"close / lag(close) OVER ({symbol_window}) - 1 AS gain"
    )
    returns_window = (
        f"{symbol_window} RANGE BETWEEN {history_days - 1} PRECEDING AND 1 FOLLOWING"
    )
    holdings = returns.selectExpr(
        "day_index + 1 AS held_on",
        f"collect_list(struct(day_index, gain)) OVER ({returns_window}) AS returns",
    )
    losses = (
        holdings.filter(F.col("held_on") > history_days)
        .select("held_on", F.inline("returns"))
        .groupBy("held_on", "day_index")
        .agg(F.expr("count(*) AS closed"), F.expr("0 - coalesce(avg(gain), 0) AS loss"))
    )
    portfolios = losses.groupBy("held_on").agg(
        F.expr("max(closed) FILTER (WHERE day_index = held_on - 1) AS holdings"),
        F.expr("collect_list(loss) FILTER (WHERE day_index < held_on) AS past"),
        F.expr("coalesce(max(loss) FILTER (WHERE day_index = held_on), 0) AS loss"),
    )
    # Pad with zero losses for days on which none of the portfolio's symbols has a close.
    tail_losses = f"slice(sort_array(past || array_repeat(0D, {history_days} - size(past)), false), 1, {worst_days})"
    daily_risk = portfolios.withColumn("worst", F.expr(tail_losses)).join(
        F.broadcast(calendar), F.expr("held_on = day_index")
    )
    return daily_risk.selectExpr(
        "day",
        "holdings",
        "array_min(worst) AS value_at_risk",
        f"aggregate(worst, 0D, (total, one) -> total + one) / {worst_days} AS expected_shortfall",
        "loss",
        "loss > value_at_risk AS breach",
    )


def backtest_value_portfolios_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns and turnover for earnings yield quintile portfolios."""
    closes = get_daily_closes(read_capture(spark, data_dir, "quote_polls"))
    return backtest_value_portfolios(
        closes, read_capture(spark, data_dir, "financial_polls")
    )


def watchlist_value_at_risk_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watchlist's daily 95% value at risk and flag days whose loss exceeds it."""
    closes = get_daily_closes(read_capture(spark, data_dir, "quote_polls"))
    return value_at_risk(
        filter_by_watchlist(closes, read_capture(spark, data_dir, "watchlist"))
    )
