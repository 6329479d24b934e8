"""DuckDB common table expressions (CTEs) for the cleaned poll views."""

from tickerlake.functions.values_sql import epoch_day, is_valid_epoch, real_date

CLOSES_CTE = f"""
priced AS (
    SELECT DISTINCT *, {epoch_day("t")} AS day FROM quote_polls WHERE c > 0 AND {is_valid_epoch("t")}
),
closing AS (
    SELECT symbol, day, c AS close, dp FROM priced
    QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY t DESC, seq DESC) = 1
),
closes AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous FROM closing)"""

PROFILES_CTE = """
profiles AS (
    SELECT * FROM profile_polls WHERE company_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY seq DESC) = 1
)"""

POINTS_CTE = f"""
distinct_financials AS (SELECT * FROM financial_polls QUALIFY row_number() OVER (PARTITION BY seq) = 1),
financials AS (SELECT * FROM distinct_financials QUALIFY seq = max(seq) OVER (PARTITION BY symbol)),
lists AS (
    SELECT seq, symbol, 'quarterly' AS frequency, unnest(map_entries(quarterly)) AS entry FROM distinct_financials
    UNION ALL
    SELECT seq, symbol, 'annual', unnest(map_entries(annual)) FROM distinct_financials
),
raw_points AS (
    SELECT seq, symbol, frequency, entry.key AS metric, unnest(entry.value) AS point,
           generate_subscripts(entry.value, 1) - 1 AS position
    FROM lists
),
all_points AS (
    SELECT seq, symbol, frequency, metric, position, {real_date("point.period")} AS period, point.v AS v
    FROM raw_points WHERE period IS NOT NULL
),
points AS (SELECT * EXCLUDE (seq) FROM all_points WHERE seq IN (SELECT seq FROM financials)),
quarter_values AS (
    SELECT symbol, metric, CAST(date_trunc('quarter', period) AS DATE) AS start, v
    FROM points WHERE frequency = 'quarterly' AND v IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, metric, start ORDER BY period DESC, position) = 1
)"""

ARTICLES_CTE = f"""
elements AS (
    SELECT seq, symbol, fetched_at, unnest(articles) AS article, generate_subscripts(articles, 1) - 1 AS position
    FROM (SELECT * FROM news_polls QUALIFY row_number() OVER (PARTITION BY seq) = 1)
),
copies AS (SELECT seq, symbol, fetched_at, position, article.* FROM elements WHERE article IS NOT NULL),
last_copies AS (
    SELECT * FROM copies WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, id ORDER BY seq DESC, position DESC) = 1
),
standing AS (SELECT *, {epoch_day("datetime")} AS day FROM last_copies WHERE {is_valid_epoch("datetime")})"""
