"""DuckDB reference SQL for the market reports, written for readability. Tests compare Spark results against it."""

from tickerlake.analytics.polls_sql import CLOSES_CTE
from tickerlake.functions.values_sql import epoch_day, utc_timestamp
from tickerlake.plans.star_sql import CALENDAR

LATEST_QUOTE_CALENDAR = f"""
WITH {CALENDAR},
latest AS (
    SELECT symbol, c, dp, {epoch_day("t")} AS t FROM quote_polls WHERE symbol IN (SELECT symbol FROM watchlist)
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1
)
SELECT latest.*, year, quarter, month, week_of_year, day_of_week
FROM latest LEFT JOIN dim_date ON dim_date.date = latest.t"""

TOP_MOVERS = f"""
WITH {CLOSES_CTE}
SELECT day, IF(dp > 0, 'gainer', 'loser') AS side,
       row_number() OVER (PARTITION BY day, dp > 0 ORDER BY abs(dp) DESC, symbol) AS position,
       symbol, close AS c, dp
FROM closes WHERE dp <> 0 AND symbol IN (SELECT symbol FROM watchlist)
QUALIFY position <= 10"""

MARKET_BETA = f"""
WITH {CLOSES_CTE},
returns AS (
    SELECT symbol, close / previous - 1 AS own, avg(close / previous - 1) OVER (PARTITION BY day) AS market
    FROM closes WHERE previous IS NOT NULL
)
SELECT symbol, count(*) AS days,
       IF(count(DISTINCT market) > 1, regr_slope(own, market), NULL) AS beta,
       IF(count(DISTINCT market) > 1, regr_intercept(own, market), NULL) AS alpha,
       IF(count(DISTINCT market) > 1 AND count(DISTINCT own) > 1, corr(own, market), NULL) AS correlation
FROM returns GROUP BY symbol HAVING days >= 20"""

INDUSTRY_INDEX = f"""
WITH {CLOSES_CTE},
described AS (
    SELECT closes.*, currency, industry, shares_outstanding AS shares
    FROM closes JOIN profile_polls poll ON poll.symbol = closes.symbol AND {utc_timestamp("fetched_at")} < day
    WHERE company_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY closes.symbol, day ORDER BY fetched_at DESC, seq DESC) = 1
),
factors AS (
    SELECT currency, industry, day, count(*) AS members, sum(shares * close) / sum(shares * previous) AS factor
    FROM described WHERE previous IS NOT NULL AND currency IS NOT NULL AND industry IS NOT NULL AND shares > 0
    GROUP BY ALL
)
SELECT *, 100 * product(factor) OVER (PARTITION BY currency, industry ORDER BY day) AS index_level FROM factors"""
