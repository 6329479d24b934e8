"""DuckDB reference SQL for the expected final state of the history tables, computed over all polls at once."""

from tickerlake.analytics.polls_sql import ARTICLES_CTE, POINTS_CTE
from tickerlake.functions.values_sql import (
    epoch_day,
    epoch_timestamp,
    is_valid_epoch,
    utc_timestamp,
)

PRICE_HISTORY = f"""
SELECT symbol, day AS t, seq, c, d, dp, h, l, o, pc
FROM (SELECT *, {epoch_day("t")} AS day FROM quote_polls WHERE {is_valid_epoch("t")})
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY seq DESC) = 1"""

NEWS_ARCHIVE = f"""
WITH {ARTICLES_CTE},
sightings AS (
    SELECT symbol, id, min({utc_timestamp("fetched_at")}) AS first_fetched, max({utc_timestamp("fetched_at")}) AS last_fetched,
           count(DISTINCT headline) > 1 AS edited
    FROM copies GROUP BY ALL
)
SELECT symbol, id, headline, summary, source, url, {epoch_timestamp("nullif(datetime, 0)")} AS published,
       first_fetched, last_fetched, edited
FROM last_copies JOIN sightings USING (symbol, id)"""

FINANCIAL_HISTORY = f"""
WITH {POINTS_CTE},
reported AS (
    SELECT * RENAME (v AS figure) FROM all_points WHERE v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY seq, frequency, metric, period ORDER BY position) = 1
)
SELECT symbol, frequency, metric, period, arg_max(figure, seq) AS v, max(seq) AS last_seq,
       arg_min(figure, seq) AS first_v, count(DISTINCT figure) > 1 AS restated
FROM reported GROUP BY ALL"""

PROFILE_VERSIONS = f"""
WITH sightings AS (
    SELECT DISTINCT symbol, seq, {utc_timestamp("fetched_at")} AS seen_at, company_name, exchange_name, industry, country,
           to_json([company_name, exchange_name, industry, country]) AS profile
    FROM profile_polls WHERE company_name IS NOT NULL
),
marked AS (
    SELECT *, profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY symbol ORDER BY seen_at, seq) AS is_start
    FROM sightings
),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY symbol ORDER BY seen_at, seq) AS version FROM marked
)
SELECT symbol, version, company_name, exchange_name, industry, country, min(seen_at) AS valid_from,
       lead(min(seen_at)) OVER (PARTITION BY symbol ORDER BY version) AS valid_to,
       version = max(version) OVER (PARTITION BY symbol) AS is_current, count(*) AS polls
FROM numbered GROUP BY symbol, version, company_name, exchange_name, industry, country"""
