"""DuckDB reference SQL for price statistics. Written for readability; tests compare the Spark results against it."""

from tickerlake.analytics.polls_sql import CLOSES_CTE

CALENDAR_BARS = f"""
WITH {CLOSES_CTE}
SELECT symbol, grain, CAST(date_trunc(grain, day) AS DATE) AS period_start, count(*) AS days,
       first(close ORDER BY day) AS first_close, last(close ORDER BY day) AS last_close,
       max(close) AS high_close, min(close) AS low_close, avg(close) AS mean_close
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM closes)
GROUP BY ALL"""

MOVING_STATISTICS = f"""
WITH {CLOSES_CTE}, returns AS (SELECT symbol, day, close, close / previous - 1 AS daily_return FROM closes)
SELECT *,
       IF(count(*) OVER short = 20, avg(close) OVER short, NULL) AS sma_20,
       IF(count(*) OVER long = 50, avg(close) OVER long, NULL) AS sma_50,
       IF(count(daily_return) OVER short = 20, stddev_samp(daily_return) OVER short * sqrt(252), NULL)
           AS volatility_20
FROM returns
WINDOW short AS (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING),
       long AS (PARTITION BY symbol ORDER BY day ROWS 49 PRECEDING)"""

TRAILING_RANGE = f"""
WITH {CLOSES_CTE}
SELECT today.symbol, today.day, today.close, count(*) AS closes,
       max(past.close) AS high_52w, arg_max(past.day, (past.close, past.day)) AS high_date,
       min(past.close) AS low_52w, arg_max(past.day, (-past.close, past.day)) AS low_date
FROM closes today
JOIN closes past ON past.symbol = today.symbol AND past.day BETWEEN today.day - 363 AND today.day
GROUP BY ALL"""

RETURN_HORIZONS = f"""
WITH {CLOSES_CTE},
dated AS (SELECT *, max(day) OVER (PARTITION BY symbol) AS as_of FROM closes),
bases AS (
    SELECT symbol, as_of, arg_max(close, day) AS last_close,
           list(close ORDER BY day DESC)[6] AS days_5,
           arg_max(close, day) FILTER (as_of - day >= 91) AS weeks_13,
           arg_max(close, day) FILTER (as_of - day >= 182) AS weeks_26,
           arg_max(close, day) FILTER (as_of - day >= 364) AS weeks_52,
           arg_max(close, day) FILTER (last_day(day) < as_of) AS month_end,
           arg_max(close, day) FILTER (year(day) < year(as_of)) AS year_end
    FROM dated GROUP BY ALL
)
SELECT symbol, as_of, last_close AS close,
       100 * (last_close / days_5 - 1) AS return_5d, 100 * (last_close / weeks_13 - 1) AS return_13w,
       100 * (last_close / weeks_26 - 1) AS return_26w, 100 * (last_close / weeks_52 - 1) AS return_52w,
       100 * (last_close / month_end - 1) AS return_mtd, 100 * (last_close / year_end - 1) AS return_ytd
FROM bases"""

MAX_DRAWDOWN = f"""
WITH {CLOSES_CTE},
peaks AS (SELECT *, max(close) OVER (PARTITION BY symbol ORDER BY day) AS peak FROM closes),
troughs AS (
    SELECT symbol, day, peak, close / peak AS ratio FROM peaks WHERE ratio < 1
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ratio, day) = 1
)
SELECT symbol, coalesce(1 - trough.ratio, 0) AS drawdown,
       max(closes.day) FILTER (closes.day < trough.day AND close = trough.peak) AS peak_date,
       trough.day AS trough_date,
       min(closes.day) FILTER (closes.day > trough.day AND close >= trough.peak) AS recovery_date
FROM closes LEFT JOIN troughs trough USING (symbol)
GROUP BY ALL"""

EXPONENTIAL_AVERAGES = f"""
WITH RECURSIVE {CLOSES_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY day) AS nth FROM closes),
steps(symbol, nth, day, close, ema_12, ema_26, signal) AS (
    SELECT symbol, nth, day, close, close, close, CAST(0 AS DOUBLE) FROM numbered WHERE nth = 1
    UNION ALL
    SELECT new.symbol, new.nth, new.day, new.close,
           old.ema_12 + 2 / 13 * (new.close - old.ema_12) AS fast,
           old.ema_26 + 2 / 27 * (new.close - old.ema_26) AS slow,
           old.signal + 2 / 10 * (fast - slow - old.signal)
    FROM steps old JOIN numbered new ON new.symbol = old.symbol AND new.nth = old.nth + 1
)
SELECT symbol, day, close, ema_12, ema_26, ema_12 - ema_26 AS macd, signal FROM steps"""
