"""DuckDB reference SQL for data quality checks. Written for readability; tests compare the Spark results against it."""

from tickerlake.analytics.polls_sql import CLOSES_CTE

QUOTE_QUALITY = """
WITH once AS (SELECT *, count(*) AS copies FROM quote_polls GROUP BY ALL),
ordered AS (SELECT *, max(t) OVER (PARTITION BY symbol ORDER BY seq) AS newest FROM once)
SELECT symbol, count(*) AS quotes, CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       count(*) FILTER (list_count([c, d, dp, h, l, o, pc, t]) < 8) AS incomplete,
       count(*) FILTER (c <= 0) AS unpriced,
       count(*) FILTER (h < l OR c > h OR c < l) AS out_of_range,
       count(*) FILTER (abs(c - pc - d) > 0.015) AS wrong_change,
       count(*) FILTER (t > 0 AND t < newest) AS late
FROM ordered GROUP BY symbol"""

QUOTE_GAPS = f"""
WITH {CLOSES_CTE},
steps AS (SELECT symbol, day, lag(day) OVER (PARTITION BY symbol ORDER BY day) AS last_seen FROM closes),
market AS (SELECT DISTINCT day FROM closes)
SELECT symbol, min(market.day) AS gap_start, max(market.day) AS gap_end, count(*) AS missing_days
FROM steps JOIN market ON market.day > last_seen AND market.day < steps.day
GROUP BY symbol, steps.day"""

SYMBOL_KEY_VIOLATIONS = """
WITH profile AS (SELECT * EXCLUDE (seq, fetched_at) FROM profile_polls),
listing AS (
    SELECT * EXCLUDE (seq, fetched_at) FROM listing_polls
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY exchange_code)
),
loads AS (
    SELECT 'company_info' AS dataset, symbol, to_json(profile) AS content FROM profile
    UNION ALL
    SELECT 'stock_info', symbol, to_json(listing) FROM listing
)
SELECT dataset, symbol, IF(symbol IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count, count(DISTINCT content) AS versions
FROM loads GROUP BY dataset, symbol HAVING symbol IS NULL OR row_count > 1"""
