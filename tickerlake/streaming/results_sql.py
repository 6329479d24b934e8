"""DuckDB reference queries that compute each streaming job's expected final output from its full input."""

from tickerlake.analytics.polls_sql import ARTICLES_CTE, CLOSES_CTE
from tickerlake.functions.values_sql import (
    epoch_day,
    epoch_timestamp,
    is_valid_epoch,
    utc_timestamp,
    whole_number,
)
from tickerlake.plans.star_reports_sql import WATCHLIST_SUMMARY
from tickerlake.plans.star_sql import QUOTE_COLUMNS, TABLES, is_non_empty_object
from tickerlake.plans.topic_audit_sql import MESSAGES

LANDING_ZONE = f"""
WITH {MESSAGES}
SELECT tag AS category, concat('message_', tag, '.json') AS file_name, feed, chunk, msg_offset,
       {utc_timestamp("msg_time")} AS msg_time, len(json_keys(envelope)) - 1 AS symbols, CAST(envelope AS VARCHAR) AS content
FROM messages WHERE feed IS NOT NULL QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY tag)"""

FEED_COUNTS = f"""
WITH {MESSAGES}
SELECT coalesce(feed, 'rejected') AS feed, date_trunc('hour', {utc_timestamp("msg_time")}) AS hour_start, count(*) AS messages,
       CAST(sum(IF(chunk IS NULL, 0, len(json_keys(envelope)) - 1)) AS BIGINT) AS records,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes, max(msg_offset) AS last_offset
FROM messages GROUP BY 1, 2"""

LIVE_WAREHOUSE_SUMMARY = f"""
WITH {MESSAGES},
winners AS (SELECT * FROM topic_records QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY feed, symbol)),
{TABLES}
{WATCHLIST_SUMMARY}"""

QUOTE_BOARD = f"""
WITH {MESSAGES}
SELECT symbol, msg_offset, {QUOTE_COLUMNS}, {epoch_timestamp(whole_number("metrics ->> 't'"))} AS quote_time
FROM (SELECT *, record -> 'metrics' AS metrics FROM topic_records WHERE feed = 'price')
WHERE {is_non_empty_object("metrics")} AND symbol IN (SELECT symbol FROM watchlist)
QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY symbol)"""

HOURLY_BARS = f"""
WITH {CLOSES_CTE}
SELECT symbol, date_trunc('hour', {epoch_timestamp("t")}) AS hour_start, first(c ORDER BY t, seq) AS open,
       max(c) AS high, min(c) AS low, last(c ORDER BY t, seq) AS close, count(*) AS quotes
FROM priced GROUP BY ALL"""

PRICE_ALERTS = f"""
WITH {CLOSES_CTE},
accepted AS (
    SELECT * FROM priced
    QUALIFY t > coalesce(
        max(t) OVER (PARTITION BY symbol ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
)
SELECT seq, symbol, {epoch_timestamp("t")} AS quote_time, c,
       lag(c) OVER (PARTITION BY symbol ORDER BY seq) AS previous_c, IF(c > previous_c, 'up', 'down') AS direction
FROM accepted QUALIFY abs(c / previous_c - 1) > 0.05"""

NEW_ARTICLES = f"""
WITH {ARTICLES_CTE}
SELECT symbol, id, seq AS first_seq, {utc_timestamp("fetched_at")} AS first_seen, headline, source,
       IF(datetime > 0, CAST(floor(epoch(fetched_at)) AS BIGINT) - datetime, NULL) AS delay_seconds
FROM copies WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY seq, position) = 1"""

_EVENTS = f"""{ARTICLES_CTE},
timed AS (SELECT DISTINCT symbol, id, datetime FROM copies WHERE id IS NOT NULL AND {is_valid_epoch("datetime")})"""

NEWS_BURSTS = f"""
WITH {_EVENTS},
gaps AS (SELECT *, datetime - lag(datetime) OVER (PARTITION BY symbol ORDER BY datetime) AS gap FROM timed),
numbered AS (
    SELECT *, count(*) FILTER (gap > 86400) OVER (PARTITION BY symbol ORDER BY datetime) AS burst FROM gaps
)
SELECT symbol, {epoch_timestamp("min(datetime)")} AS burst_start, {epoch_timestamp("max(datetime)")} AS burst_end,
       count(DISTINCT id) AS articles
FROM numbered GROUP BY symbol, burst"""

NEWS_ON_BIG_MOVES = f"""
WITH {_EVENTS},
article_days AS (SELECT DISTINCT symbol, id, {epoch_day("datetime")} AS day FROM timed),
moves AS (SELECT DISTINCT *, {epoch_day("t")} AS day FROM quote_polls WHERE t > 0 AND abs(dp) >= 5)
SELECT symbol, id, day, count(*) AS big_moves, {epoch_timestamp("min(t)")} AS first_move, max(abs(dp)) AS max_abs_dp
FROM article_days JOIN moves USING (symbol, day) GROUP BY symbol, id, day"""
