"""DuckDB reference SQL for the fundamentals reports, written for readability. Tests compare Spark results against it."""

from tickerlake.analytics.polls_sql import CLOSES_CTE, POINTS_CTE, PROFILES_CTE
from tickerlake.functions.values_sql import numeric, utc_timestamp

SERIES_POINTS = f"WITH {POINTS_CTE} SELECT * FROM points"

EPS_GROWTH = f"""
WITH {POINTS_CTE}, eps AS (SELECT * FROM quarter_values WHERE metric = 'eps'),
paired AS (
    SELECT own.symbol, own.start, own.v, past.v AS past_v, date_diff('quarter', past.start, own.start) AS age
    FROM eps own JOIN eps past ON past.symbol = own.symbol AND past.start <= own.start
)
SELECT symbol, start AS period, v AS eps,
       IF(count(*) FILTER (age < 4) = 4, sum(past_v) FILTER (age < 4), NULL) AS eps_ttm,
       max(100 * (v - past_v) / abs(past_v)) FILTER (age = 4 AND past_v <> 0) AS growth_yoy
FROM paired GROUP BY symbol, start, v"""

YEAR_RECONCILIATION = f"""
WITH {POINTS_CTE},
figures AS (
    SELECT * FROM points WHERE v IS NOT NULL AND metric IN ('eps', 'ebitPerShare', 'salesPerShare')
    QUALIFY row_number() OVER (PARTITION BY symbol, frequency, metric, period ORDER BY position) = 1
),
years AS (
    SELECT whole.symbol, whole.metric, whole.period, whole.v AS annual_v,
           count(part.v) AS quarters, sum(part.v) AS quarter_sum
    FROM figures whole
    LEFT JOIN figures part ON part.frequency = 'quarterly' AND part.symbol = whole.symbol
         AND part.metric = whole.metric AND part.period BETWEEN whole.period - 350 AND whole.period
    WHERE whole.frequency = 'annual' GROUP BY ALL
)
SELECT *, CASE WHEN quarters <> 4 THEN 'incomplete'
               WHEN abs(quarter_sum - annual_v) <= 0.0005 + 0.01 * abs(annual_v) THEN 'match'
               ELSE 'mismatch' END AS status
FROM years"""

POINT_IN_TIME_PE = f"""
WITH {CLOSES_CTE},
earnings AS (
    SELECT symbol, seq, {utc_timestamp("fetched_at")} AS known_at, {numeric("metric['epsTTM']")} AS eps_ttm
    FROM financial_polls WHERE eps_ttm IS NOT NULL
)
SELECT closes.symbol, day, close, eps_ttm, known_at, IF(eps_ttm > 0, close / eps_ttm, NULL) AS pe
FROM closes LEFT JOIN earnings ON earnings.symbol = closes.symbol AND known_at < day
QUALIFY row_number() OVER (PARTITION BY closes.symbol, day ORDER BY known_at DESC, seq DESC) = 1"""

INDUSTRY_TRENDS = f"""
WITH {POINTS_CTE}, {PROFILES_CTE}
SELECT industry, metric, year(start) AS year, quarter(start) AS quarter, count(*) AS companies,
       avg(v) AS mean_value, median(v) AS median_value, count(*) FILTER (v < 0) AS negatives
FROM quarter_values LEFT JOIN profiles USING (symbol)
WHERE metric IN ('netMargin', 'roeTTM', 'eps') GROUP BY ALL"""

VALUATION_RANKS = f"""
WITH {POINTS_CTE}, {PROFILES_CTE},
ratios AS (
    SELECT symbol, industry, {numeric("metric['peTTM']")} AS pe_ttm FROM financials JOIN profiles USING (symbol)
    WHERE industry IS NOT NULL AND pe_ttm > 0
)
SELECT *, count(*) OVER peer_group AS peers, rank() OVER (peer_group ORDER BY pe_ttm) AS pe_rank,
       median(pe_ttm) OVER peer_group AS industry_median, pe_ttm / median(pe_ttm) OVER peer_group AS relative_pe
FROM ratios WINDOW peer_group AS (PARTITION BY industry)"""
