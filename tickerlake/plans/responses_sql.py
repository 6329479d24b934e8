"""DuckDB reference SQL for the API response views, written for readability. Tests compare the Spark plans to it."""

from tickerlake.functions.values_sql import epoch_day, utc_timestamp, whole_number

VALID_RESPONSES = """
answers AS MATERIALIZED (SELECT * FROM api_responses WHERE status = 200 AND json_valid(body)),
answer_elements AS (
    SELECT seq, feed, request_key, fetched_at, unnest(body -> '$[*]') AS element,
           generate_subscripts(body -> '$[*]', 1) - 1 AS position
    FROM answers
)"""

FAILED_RESPONSES = f"""
WITH {VALID_RESPONSES}
SELECT seq, feed, request_key, status,
       CASE WHEN status IS NULL THEN 'no_answer' WHEN status = 200 THEN 'invalid_json' ELSE 'http_error' END AS reason,
       IF(status <> 200, concat('Error ', status, ': ', body), NULL) AS message,
       EXISTS (FROM answers later
               WHERE later.feed = failed.feed AND later.request_key = failed.request_key
                 AND later.seq > failed.seq) AS recovered
FROM api_responses failed WHERE seq NOT IN (SELECT seq FROM answers)"""

LISTING_RECORDS = f"""
WITH {VALID_RESPONSES}
SELECT seq, position, request_key AS exchange_code, element ->> 'symbol' AS symbol,
       element ->> 'description' AS description, element ->> 'type' AS type,
       row_number() OVER (PARTITION BY symbol ORDER BY seq DESC, position DESC) = 1 AS is_latest
FROM answer_elements WHERE feed = 'stock_info' AND symbol IS NOT NULL"""

RECENT_ARTICLES = f"""
WITH {VALID_RESPONSES},
dated AS (
    SELECT *, CAST({utc_timestamp("fetched_at")} AS DATE) AS call_day,
           {epoch_day(whole_number("element ->> 'datetime'"))} AS published
    FROM answer_elements WHERE feed = 'news'
)
SELECT seq, position, request_key AS symbol, CAST(call_day - 7 AS VARCHAR) AS from_date,
       CAST(call_day AS VARCHAR) AS to_date, published, {whole_number("element ->> 'id'")} AS id,
       element ->> 'headline' AS headline
FROM dated WHERE call_day - published BETWEEN 0 AND 7"""
