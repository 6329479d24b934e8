"""DuckDB reference SQL for the repaired prices, written for readability. Tests compare the Spark plan against it."""

from tickerlake.analytics.polls_sql import CLOSES_CTE

REPAIRED_PRICES = f"""
WITH {CLOSES_CTE},
judged AS (
    SELECT *, lead(close) OVER (PARTITION BY symbol ORDER BY day) AS following,
           IF(close > 4 * previous AND close > 4 * following OR close < previous / 4 AND close < following / 4,
              'spike', 'observed') AS status
    FROM closes
),
spans AS (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM closes GROUP BY symbol),
grid AS (
    SELECT symbol, day, coalesce(status, 'missing') AS status, close AS raw_close,
           row_number() OVER (PARTITION BY symbol ORDER BY day) AS nth
    FROM spans JOIN (SELECT DISTINCT day FROM closes) ON day BETWEEN first_day AND last_day
    LEFT JOIN judged USING (symbol, day)
)
SELECT grid.* EXCLUDE (nth), good.raw_close AS close, good.day AS source_day, grid.nth - good.nth AS stale_days
FROM grid ASOF JOIN (FROM grid WHERE status = 'observed') good ON grid.symbol = good.symbol AND grid.day >= good.day"""
