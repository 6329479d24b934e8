"""DuckDB reference SQL for the company reports, written for readability. Tests compare Spark results against it."""

from tickerlake.analytics.polls_sql import PROFILES_CTE
from tickerlake.functions.values_sql import utc_timestamp

MARKET_CAP_ROLLUP = f"""
WITH {PROFILES_CTE},
levels AS (SELECT *, market_cap AS cap, unnest(range(1, 4)) AS level FROM profiles WHERE market_cap > 0)
SELECT level, currency, IF(level >= 2, exchange_name, NULL) AS exchange_name,
       IF(level = 3, industry, NULL) AS industry, count(*) AS companies, sum(cap) AS market_cap,
       first(symbol ORDER BY cap DESC, symbol) AS largest_symbol, max(cap) / sum(cap) AS largest_share
FROM levels GROUP BY 1, 2, 3, 4"""

LISTING_CHANGES = f"""
WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY exchange_code ORDER BY fetched_at) AS nth FROM listing_polls
),
records AS (
    SELECT exchange_code, nth, symbol, seq, description, security_type FROM numbered WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exchange_code, nth, symbol ORDER BY seq DESC) = 1
)
SELECT exchange_code, {utc_timestamp("fetched_at")} AS fetched_at, symbol,
       CASE WHEN earlier.seq IS NULL THEN 'added' WHEN later.seq IS NULL THEN 'removed' ELSE 'changed' END AS change,
       earlier.description AS old_description, earlier.security_type AS old_type,
       later.description AS new_description, later.security_type AS new_type
FROM records later
FULL JOIN (SELECT * REPLACE (nth + 1 AS nth) FROM records) earlier USING (exchange_code, nth, symbol)
JOIN (SELECT DISTINCT exchange_code, nth, fetched_at FROM numbered WHERE nth > 1) USING (exchange_code, nth)
WHERE change <> 'changed' OR old_description IS DISTINCT FROM new_description OR old_type IS DISTINCT FROM new_type"""
