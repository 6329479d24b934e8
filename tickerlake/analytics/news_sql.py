"""DuckDB reference SQL for the news reports. Written for readability; tests compare the Spark results against it."""

from tickerlake.analytics.polls_sql import ARTICLES_CTE, CLOSES_CTE
from tickerlake.functions.values_sql import epoch_timestamp

PRICE_REACTION = f"""
WITH {ARTICLES_CTE}, {CLOSES_CTE},
around AS (
    SELECT standing.symbol, id, {epoch_timestamp("datetime")} AS published,
           first(c ORDER BY t DESC, priced.seq DESC) FILTER (t <= datetime) AS price_before,
           first(c ORDER BY t, priced.seq DESC) FILTER (t > datetime) AS price_after
    FROM standing LEFT JOIN priced ON priced.symbol = standing.symbol AND abs(t - datetime) <= 604800
    GROUP BY ALL
)
SELECT *, 100 * (price_after / price_before - 1) AS change_pct FROM around"""

WEEKLY_VOLUME = f"""
WITH {ARTICLES_CTE},
dated AS (
    SELECT symbol, source, CAST(date_trunc('week', day) AS DATE) AS week_start,
           count(*) OVER (PARTITION BY symbol, date_trunc('week', day), source) AS from_source
    FROM standing
),
weeks AS (
    SELECT symbol, week_start, count(*) AS articles, count(DISTINCT source) AS sources,
           first(source ORDER BY from_source DESC, source) FILTER (source IS NOT NULL) AS top_source
    FROM dated GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM dated past
           WHERE past.symbol = weeks.symbol AND weeks.week_start - past.week_start BETWEEN 7 AND 28) AS prior_articles
FROM weeks"""
