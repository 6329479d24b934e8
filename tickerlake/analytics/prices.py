"""Per-symbol price history statistics, computed from the output of `get_daily_closes`."""

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_daily_closes, with_previous_close
from tickerlake.operators.sliding import with_rolling_aggregates
from tickerlake.operators.totals import Aggregate, row_count
from tickerlake.sources.captures import read_capture

TRADING_DAYS_PER_YEAR = 252
DAYS_IN_52_WEEKS = 364

_SYMBOL_DAY_WINDOW = "PARTITION BY symbol ORDER BY day"

# The base price for each return is the latest close that matches its predicate.
_HORIZONS = {
    "return_5d": "closes_after = 5",
    "return_13w": "day <= as_of - 91",
    "return_26w": "day <= as_of - 182",
    "return_52w": "day <= as_of - 364",
    "return_mtd": "day < trunc(as_of, 'month')",
    "return_ytd": "day < trunc(as_of, 'year')",
}


def calendar_bars(closes: DataFrame) -> DataFrame:
    """Aggregate daily closes into weekly, monthly and quarterly bars. Weeks start on Monday."""
    period_starts = ", ".join(
        f"'{grain}', trunc(day, '{grain}')" for grain in ("week", "month", "quarter")
    )
    return (
        closes.selectExpr("*", f"stack(3, {period_starts}) AS (grain, period_start)")
        .groupBy("symbol", "grain", "period_start")
        .agg(
            F.count("*").alias("days"),
            F.min_by("close", "day").alias("first_close"),
            F.max_by("close", "day").alias("last_close"),
            F.max("close").alias("high_close"),
            F.min("close").alias("low_close"),
            F.avg("close").alias("mean_close"),
        )
    )


def moving_statistics(closes: DataFrame) -> DataFrame:
    """Compute daily returns, 20- and 50-day SMAs and annualized 20-day volatility. Incomplete windows yield null."""

    def build_rolling_expr(size: int, aggregate: str, min_closes: int) -> str:
        return f"IF(nth >= {min_closes}, {aggregate} OVER ({_SYMBOL_DAY_WINDOW} ROWS {size - 1} PRECEDING), NULL)"

    returns = with_previous_close(closes).selectExpr(
        "*",
        "close / previous - 1 AS daily_return",
        f"row_number() OVER ({_SYMBOL_DAY_WINDOW}) AS nth",
    )
    return returns.selectExpr(
        "symbol",
        "day",
        "close",
        "daily_return",
        f"{build_rolling_expr(20, 'avg(close)', 20)} AS sma_20",
        f"{build_rolling_expr(50, 'avg(close)', 50)} AS sma_50",
        f"{build_rolling_expr(20, 'stddev_samp(daily_return)', 21)} * sqrt({TRADING_DAYS_PER_YEAR}) AS volatility_20",
    )


def trailing_range(closes: DataFrame) -> DataFrame:
    """Compute each day's trailing 52-week high and low with their dates, breaking ties by latest day."""
    aggregates = {
        "closes": row_count(),
        "high": Aggregate(F.max, F.struct("close", "day")),
        "low": Aggregate(F.max, F.expr("struct(-close AS negated, day)")),
    }
    return with_rolling_aggregates(closes, DAYS_IN_52_WEEKS, aggregates).selectExpr(
        "symbol",
        "day",
        "close",
        "closes",
        "high.close AS high_52w",
        "high.day AS high_date",
        "-low.negated AS low_52w",
        "low.day AS low_date",
    )


def return_horizons(closes: DataFrame) -> DataFrame:
    """Compute each symbol's latest close and percentage returns over six horizons; null if history is too short."""
    ranked = closes.selectExpr(
        "*",
        f"first(day) OVER ({_SYMBOL_DAY_WINDOW} DESC) AS as_of",
        f"row_number() OVER ({_SYMBOL_DAY_WINDOW} DESC) - 1 AS closes_after",
    )
    returns = [
        F.expr(
            f"100 * (max_by(close, day) / max_by(close, day) FILTER (WHERE {predicate}) - 1) AS {name}"
        )
        for name, predicate in _HORIZONS.items()
    ]
    return ranked.groupBy("symbol", "as_of").agg(
        F.max_by("close", "day").alias("close"), *returns
    )


def max_drawdown(closes: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown with its peak, trough and recovery dates."""
    peaks = closes.selectExpr(
        "*",
        f"max(struct(close, day)) OVER ({_SYMBOL_DAY_WINDOW} ROWS UNBOUNDED PRECEDING) AS peak",
    )
    drawdown_expr = "IF(close / peak.close < 1, struct(close / peak.close AS ratio, day, peak), NULL)"
    return (
        peaks.selectExpr(
            "symbol",
            "day",
            "close",
            f"min({drawdown_expr}) OVER (PARTITION BY symbol) AS trough",
        )
        .groupBy("symbol")
        .agg(
            F.expr("1 - coalesce(max(trough.ratio), 1) AS drawdown"),
            F.expr("max(trough.peak.day) AS peak_date"),
            F.expr("max(trough.day) AS trough_date"),
            F.expr(
                "min(day) FILTER (WHERE day > trough.day AND close >= trough.peak.close) AS recovery_date"
            ),
        )
    )


def exponential_averages(closes: DataFrame) -> DataFrame:
    """Compute 12- and 26-period EMAs over the full history, their difference (MACD) and its signal line.

    An EMA is recursive, which window functions cannot express, so this step runs in pandas.
    """

    def with_macd(pdf: pd.DataFrame) -> pd.DataFrame:
        # Group by integer ID: with string keys, pandas would merge symbols that differ only after a NUL character.
        symbol_ids = (pdf["symbol"] != pdf["symbol"].shift()).cumsum()

        def compute_ema(values: pd.Series, span: int):
            return (
                values.groupby(symbol_ids, sort=False)
                .ewm(span=span, adjust=False)
                .mean()
                .to_numpy()
            )

        pdf = pdf.assign(
            ema_12=compute_ema(pdf["close"], 12), ema_26=compute_ema(pdf["close"], 26)
        )
        pdf["macd"] = pdf["ema_12"] - pdf["ema_26"]
        pdf["signal"] = compute_ema(pdf["macd"], 9)
        return pdf

    def process_batches(batches):
        """Process multiple symbols per batch, buffering the last one because it may continue in the next batch."""
        buffered = None
        for batch in batches:
            pdf = pd.concat([buffered, batch], ignore_index=True)
            is_last_symbol = pdf["symbol"] == pdf["symbol"].iloc[-1]
            buffered = pdf[is_last_symbol]
            if not is_last_symbol.all():
                yield with_macd(pdf[~is_last_symbol])
        if buffered is not None:
            yield with_macd(buffered)

    sorted_closes = (
        closes.select("symbol", "day", "close")
        .repartition("symbol")
        .sortWithinPartitions("symbol", "day")
    )
    schema = "symbol string, day date, close double, ema_12 double, ema_26 double, macd double, signal double"
    return sorted_closes.mapInPandas(process_batches, schema)


def read_daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_daily_closes(read_capture(spark, data_dir, "quote_polls"))


def calendar_price_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and quarterly price bars."""
    return calendar_bars(read_daily_closes(spark, data_dir))


def price_moving_statistics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns, moving averages and rolling volatility."""
    return moving_statistics(read_daily_closes(spark, data_dir))


def trailing_52_week_range_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low for each symbol and day."""
    return trailing_range(read_daily_closes(spark, data_dir))


def price_return_horizons_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price returns over six horizons."""
    return return_horizons(read_daily_closes(spark, data_dir))


def max_drawdown_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown for each symbol."""
    return max_drawdown(read_daily_closes(spark, data_dir))


def exponential_price_averages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages and the MACD signal."""
    return exponential_averages(read_daily_closes(spark, data_dir))
