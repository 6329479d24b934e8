"""DuckDB reference SQL for the producer's output. The assignment of records to messages is left unspecified."""

from tickerlake.functions.values_sql import utc_timestamp
from tickerlake.plans.responses_sql import VALID_RESPONSES

PUBLISHED = f"""{VALID_RESPONSES},
candidates AS (
    SELECT feed, element ->> 'symbol' AS symbol, seq, position, element AS record, fetched_at
    FROM answer_elements WHERE feed = 'stock_info'
    UNION ALL
    SELECT feed, request_key, seq, 0, json_object('symbol', request_key, 'metrics', CAST(body AS JSON)), fetched_at
    FROM answers
    WHERE feed IN ('company_info', 'basic_financial', 'price', 'news')
      AND request_key IN (SELECT symbol FROM watchlist)
),
winners AS (
    SELECT feed, symbol, seq AS source_seq, record FROM candidates WHERE symbol <> 'category'
    QUALIFY row_number() OVER (PARTITION BY feed, symbol ORDER BY seq DESC, position DESC) = 1
)"""

PUBLISHED_RECORDS = f"WITH {PUBLISHED} SELECT * FROM winners"

DAILY_RECORDS = f"""
WITH {PUBLISHED}
SELECT CAST({utc_timestamp("fetched_at")} AS DATE) AS run_day, feed, symbol, record,
       run_day = max(run_day) OVER (PARTITION BY feed, symbol) AS is_latest
FROM candidates WHERE symbol <> 'category'
QUALIFY row_number() OVER (PARTITION BY run_day, feed, symbol ORDER BY seq DESC, position DESC) = 1"""

CHUNKS_BY_COUNT = f"""
WITH {VALID_RESPONSES},
latest AS (
    SELECT feed, request_key AS symbol, seq, 28 + strlen(body) + 2 * strlen(request_key) AS record_bytes
    FROM answers WHERE feed <> 'stock_info' QUALIFY seq = max(seq) OVER (PARTITION BY feed, request_key)
),
sized AS (
    SELECT *, row_number() OVER (plan ORDER BY seq) AS nth, count(*) OVER plan AS records,
           CAST(ceil(sum(record_bytes) OVER plan / (max_bytes - 16 - strlen(feed))) AS BIGINT) AS planned_chunks
    FROM (SELECT *, CAST(unnest([1000000, 20000]) AS BIGINT) AS max_bytes FROM latest)
    WINDOW plan AS (PARTITION BY max_bytes, feed)
)
SELECT max_bytes, feed, symbol, record_bytes, planned_chunks,
       CAST(ceil(records / planned_chunks) AS BIGINT) AS chunk_length,
       concat(feed, '_', CAST(ceil(nth / chunk_length) AS BIGINT)) AS category
FROM sized"""

REPLAYED_QUOTES = f"""
SELECT CAST({utc_timestamp("fetched_at")} AS DATE) AS run_day, symbol, CAST(8 AS BIGINT) AS metric_keys,
       c, d, dp, h, l, o, pc, t
FROM quote_polls WHERE symbol <> 'category'
QUALIFY row_number() OVER (PARTITION BY run_day, symbol ORDER BY seq DESC) = 1"""
