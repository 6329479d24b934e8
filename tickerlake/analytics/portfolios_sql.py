"""DuckDB reference SQL for portfolio reports. Written for readability; tests compare the Spark results against it."""

from tickerlake.analytics.polls_sql import CLOSES_CTE
from tickerlake.functions.values_sql import numeric, utc_timestamp

VALUE_PORTFOLIOS = f"""
WITH {CLOSES_CTE},
prices AS (
    SELECT symbol, CAST(date_trunc('month', day) AS DATE) AS month, arg_max(close, day) AS price
    FROM closes GROUP BY ALL
),
earnings AS (SELECT symbol, fetched_at, seq, {numeric("metric['epsTTM']")} AS eps FROM financial_polls),
starts AS (SELECT symbol, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, price AS entry FROM prices),
entrants AS (
    SELECT starts.*, eps FROM starts JOIN earnings USING (symbol)
    WHERE eps IS NOT NULL AND {utc_timestamp("fetched_at")} < month AND month <= (SELECT max(month) FROM prices)
    QUALIFY row_number() OVER (PARTITION BY symbol, month ORDER BY fetched_at DESC, seq DESC) = 1
),
members AS (
    SELECT *, 1 + 5 * (row_number() OVER (PARTITION BY month ORDER BY eps / entry, symbol) - 1)
                  // count(*) OVER (PARTITION BY month) AS quintile
    FROM entrants
),
stayers AS (SELECT symbol, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, quintile, true AS stayed FROM members),
portfolios AS (
    SELECT month, quintile, count(*) AS members, count(*) - count(stayed) AS joined,
           count(*) - count(price) AS unpriced, avg(coalesce(price / entry - 1, 0)) AS mean_return
    FROM members LEFT JOIN prices USING (symbol, month) LEFT JOIN stayers USING (symbol, month, quintile)
    GROUP BY ALL
)
SELECT *, product(1 + mean_return) OVER (PARTITION BY quintile ORDER BY month) AS growth FROM portfolios"""


def value_at_risk(history_days: int, worst_days: int) -> str:
    return f"""
    WITH {CLOSES_CTE},
    watched AS (
        SELECT *, dense_rank() OVER (ORDER BY day) AS nth FROM closes WHERE symbol IN (SELECT symbol FROM watchlist)
    ),
    days AS (SELECT DISTINCT day, nth FROM watched),
    losses AS (
        SELECT days.day, days.nth - past.nth AS age, count(*) AS holdings,
               coalesce(-avg(moved.close / moved.previous - 1), 0) AS loss
        FROM days
        JOIN days past ON past.nth BETWEEN days.nth - {history_days} AND days.nth
        JOIN watched held ON held.nth = days.nth - 1
        LEFT JOIN watched moved ON moved.symbol = held.symbol AND moved.nth = past.nth
        WHERE days.nth > {history_days} + 1
        GROUP BY ALL
    ),
    worst AS (
        SELECT day, loss AS past_loss FROM losses WHERE age > 0
        QUALIFY row_number() OVER (PARTITION BY day ORDER BY loss DESC) <= {worst_days}
    )
    SELECT day, holdings, min(past_loss) AS value_at_risk, avg(past_loss) AS expected_shortfall, loss,
           loss > value_at_risk AS breach
    FROM losses JOIN worst USING (day) WHERE age = 0 GROUP BY day, holdings, loss"""


WATCHLIST_VALUE_AT_RISK = value_at_risk(100, 5)
