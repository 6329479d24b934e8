"""Build a daily price table with gaps forward-filled, one-day spikes replaced and every repair flagged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_daily_closes, build_market_calendar
from tickerlake.sources.captures import read_capture
from tickerlake.sources.stored import Layout, StoredTable
from tickerlake.workspace import generate_shared_path, stored_copy

SPIKE_FACTOR = 4.0

_SCHEMA = "symbol string, day date, status string, raw_close double, close double, source_day date, stale_days bigint"
_SYMBOL_DAY_WINDOW = "PARTITION BY symbol ORDER BY day"


def repair_closes(closes: DataFrame, spike_factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return one row per symbol and market day from its first close to its last, forward-filling gaps and spikes.

    A close is a spike if it is more than `spike_factor` times both adjacent closes, or less than
    `1 / spike_factor` times both.
    """
    closes = stored_copy(closes)
    calendar = F.broadcast(
        stored_copy(build_market_calendar(closes).select("day", "day_index"))
    )
    with_adjacent = closes.join(calendar, "day").selectExpr(
        "*",
        f"lag(close) OVER ({_SYMBOL_DAY_WINDOW}) AS before",
        f"lead(close) OVER ({_SYMBOL_DAY_WINDOW}) AS after",
        f"coalesce(lead(day_index) OVER ({_SYMBOL_DAY_WINDOW}) - 1, day_index) AS last_index",
    )
    is_outlier = f"close > {spike_factor}D * greatest(before, after) OR close < least(before, after) / {spike_factor}D"
    flagged = with_adjacent.selectExpr(
        "*", f"before IS NOT NULL AND after IS NOT NULL AND ({is_outlier}) AS is_spike"
    )
    valid_close = "IF(is_spike, NULL, struct(close, day, day_index))"
    with_last_valid = flagged.selectExpr(
        "*",
        f"last({valid_close}, true) OVER ({_SYMBOL_DAY_WINDOW} ROWS UNBOUNDED PRECEDING) AS source",
    )
    filled = with_last_valid.selectExpr(
        "symbol",
        "close",
        "is_spike",
        "source",
        "posexplode(sequence(day_index, last_index)) AS (age, day_index)",
    )
    return filled.join(calendar, "day_index").selectExpr(
        "symbol",
        "day",
        "CASE WHEN age > 0 THEN 'missing' WHEN is_spike THEN 'spike' ELSE 'observed' END AS status",
        "IF(age = 0, close, NULL) AS raw_close",
        "source.close",
        "source.day AS source_day",
        "bigint(day_index - source.day_index) AS stale_days",
    )


def store_repaired_prices(
    quotes: DataFrame, table_dir: str, layout: Layout = Layout()
) -> DataFrame:
    """Overwrite the table in `table_dir` with the repaired closes of `quotes` in one commit, and return it."""
    table = StoredTable(
        quotes.sparkSession, table_dir, _SCHEMA, layout, layout.by_period(F.col("day"))
    )
    table.overwrite(table.parts, repair_closes(get_daily_closes(quotes)))
    return table.read()


def repair_price_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the captured daily closes with gaps filled and spikes replaced."""
    layout = Layout.for_capture(spark, data_dir, "quote_polls")
    return store_repaired_prices(
        read_capture(spark, data_dir, "quote_polls"),
        generate_shared_path(spark, "repaired"),
        layout,
    )
