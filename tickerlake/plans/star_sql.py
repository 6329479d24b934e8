"""DuckDB reference SQL for the warehouse tables, written for readability. Tests compare the Spark plans to it."""

from collections.abc import Sequence

from tickerlake.functions.values_sql import epoch_day, numeric, real_date, whole_number
from tickerlake.model.feeds import QUOTE_VALUES
from tickerlake.model.metrics import (
    ANNUAL_METRICS,
    QUARTERLY_METRICS,
    SNAPSHOT_DATES,
    SNAPSHOT_METRICS,
)

TAG_PATTERN = r"(stock_info|company_info|basic_financial|price|news)_([1-9]\d{0,17})"

CALENDAR = """
dim_date AS (
    SELECT date, year(date) AS year, month(date) AS month, day(date) AS day, dayofweek(date) + 1 AS day_of_week,
           weekofyear(date) AS week_of_year, quarter(date) AS quarter
    FROM (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS date)
)"""

LANDED = rf"""
files AS MATERIALIZED (
    SELECT *, nullif(regexp_extract(file_name, '^message_{TAG_PATTERN}\.json$', 1), '') AS feed,
           TRY_CAST(regexp_extract(file_name, '^message_{TAG_PATTERN}\.json$', 2) AS BIGINT) AS chunk,
           IF(json_type(TRY_CAST(content AS JSON)) = 'OBJECT', TRY_CAST(content AS JSON), NULL) AS envelope
    FROM landed_files
),
landed AS (
    SELECT file_name, modified_at, feed, chunk, entry.key AS symbol, entry.value AS record
    FROM (FROM files WHERE feed IS NOT NULL), json_each(envelope) entry WHERE entry.key <> 'category'
),
winners AS (SELECT * FROM landed QUALIFY chunk = min(chunk) OVER (PARTITION BY feed, symbol))"""


def is_non_empty_object(expr: str) -> str:
    return f"coalesce(len(json_keys({expr})), 0) > 0"


def _field_sql(name: str) -> str:
    return f"""metrics ->> '$."{name}"'"""


QUOTE_COLUMNS = ", ".join(
    f"{numeric(_field_sql(name))} AS {name}" for name in QUOTE_VALUES
)

_SNAPSHOT_COLUMNS = ", ".join(
    f'{(real_date if name in SNAPSHOT_DATES else numeric)(_field_sql(name))} AS "{name.replace("/", "_")}"'
    for name in SNAPSHOT_METRICS
)


def _series_points_sql(frequency: str, metrics: Sequence[str], grain: str) -> str:
    return f"""
    SELECT symbol, metric, position, {real_date("point ->> 'period'")} AS day, {numeric("point ->> 'v'")} AS v,
           CAST(date_trunc('{grain}', day) AS DATE) AS period
    FROM (SELECT symbol, series.key AS metric, unnest(series.value -> '$[*]') AS point,
                 generate_subscripts(series.value -> '$[*]', 1) AS position
          FROM watched, json_each(metrics -> '$.series.{frequency}') series
          WHERE feed = 'basic_financial' AND series.key IN {tuple(metrics)})
    WHERE day IS NOT NULL"""


def _pivot_by_period_sql(points_cte: str, metrics: Sequence[str]) -> str:
    columns = ", ".join(
        f"arg_max(v, (day, -position)) FILTER (metric = '{name}' AND v IS NOT NULL) AS {name}_v"
        for name in metrics
    )
    return f"SELECT symbol, period, {columns} FROM {points_cte} GROUP BY symbol, period"


def _pivot_by_position_sql(points_cte: str, metrics: Sequence[str]) -> str:
    columns = ", ".join(
        f"arg_min(offer, position) FILTER (metric = '{name}' AND offer IS NOT NULL) AS {name}_v"
        for name in metrics
    )
    return f"""
    SELECT symbol, period, {columns}
    FROM (SELECT symbol, position, metric, claim.period, IF(year(own.day) = year(claim.period), own.v, 0) AS offer
          FROM (SELECT *, unnest({list(metrics)}) AS metric
                FROM (SELECT DISTINCT symbol, position, period FROM {points_cte})) claim
          LEFT JOIN {points_cte} own USING (symbol, position, metric))
    GROUP BY symbol, period"""


# CTEs for all tables. Requires a preceding `winners` CTE with one `record` per `feed` and `symbol`.
TABLES = rf"""{CALENDAR},
watched AS (
    SELECT feed, symbol, record -> 'metrics' AS metrics FROM winners WHERE symbol IN (SELECT symbol FROM watchlist)
),
stock_info AS (
    SELECT symbol, record ->> 'description' AS description, record ->> 'type' AS type
    FROM winners WHERE feed = 'stock_info' AND {is_non_empty_object("record")}
),
dim_company_info AS (
    SELECT symbol, metrics ->> 'country' AS country, metrics ->> 'currency' AS currency,
           metrics ->> 'estimateCurrency' AS estimateCurrency, metrics ->> 'exchange' AS exchange,
           metrics ->> 'industry' AS industry, {real_date(_field_sql("ipo"))} AS ipo, metrics ->> 'logo' AS logo,
           {numeric(_field_sql("marketCapitalization"))} AS marketCapitalization, metrics ->> 'name' AS name,
           TRY_CAST(regexp_extract(metrics ->> 'phone', '^(\d{{1,18}})(\.0+)?$', 1) AS BIGINT) AS phone,
           {numeric(_field_sql("shareOutstanding"))} AS shareOutstanding, metrics ->> 'ticker' AS ticker,
           metrics ->> 'weburl' AS weburl
    FROM watched WHERE feed = 'company_info' AND {is_non_empty_object("metrics")}
),
fact_price AS (
    SELECT symbol, {QUOTE_COLUMNS}, {epoch_day(whole_number(_field_sql("t")))} AS t
    FROM watched WHERE feed = 'price' AND {is_non_empty_object("metrics")}
),
fact_news AS (
    SELECT article ->> 'url' AS url, replace(article ->> 'summary', ',', ';') AS summary,
           {whole_number("article ->> 'id'")} AS id, article ->> 'source' AS source,
           article ->> 'headline' AS headline, article ->> 'image' AS image, article ->> 'category' AS category,
           article ->> 'related' AS related, {epoch_day(whole_number("article ->> 'datetime'"))} AS datetime, symbol
    FROM (SELECT symbol, unnest(metrics -> '$[*]') AS article FROM watched WHERE feed = 'news')
    WHERE json_type(article) = 'OBJECT'
),
fact_basic_financial AS (
    SELECT symbol, {_SNAPSHOT_COLUMNS}
    FROM (SELECT symbol, metrics -> 'metric' AS metrics FROM watched WHERE feed = 'basic_financial')
    WHERE {is_non_empty_object("metrics")}
),
quarterly_points AS ({_series_points_sql("quarterly", QUARTERLY_METRICS, "quarter")}),
annual_points AS ({_series_points_sql("annual", ANNUAL_METRICS, "year")}),
fact_quarterly_financial AS ({_pivot_by_period_sql("quarterly_points", QUARTERLY_METRICS)}),
fact_yearly_financial AS ({_pivot_by_period_sql("annual_points", ANNUAL_METRICS)})"""

WITH_LANDED_TABLES = f"WITH {LANDED}, {TABLES}"

STOCK_INFO = f"{WITH_LANDED_TABLES} SELECT * FROM stock_info"
DIM_COMPANY_INFO = f"{WITH_LANDED_TABLES} SELECT * FROM dim_company_info"
FACT_PRICE = f"{WITH_LANDED_TABLES} SELECT * FROM fact_price"
FACT_NEWS = f"{WITH_LANDED_TABLES} SELECT * FROM fact_news"
FACT_BASIC_FINANCIAL = f"{WITH_LANDED_TABLES} SELECT * FROM fact_basic_financial"
FACT_QUARTERLY_FINANCIAL = (
    f"{WITH_LANDED_TABLES} SELECT * FROM fact_quarterly_financial"
)
FACT_YEARLY_FINANCIAL = f"{WITH_LANDED_TABLES} SELECT * FROM fact_yearly_financial"
QUARTERS_BY_POSITION = f"{WITH_LANDED_TABLES} {_pivot_by_position_sql('quarterly_points', QUARTERLY_METRICS)}"
YEARS_BY_POSITION = (
    f"{WITH_LANDED_TABLES} {_pivot_by_position_sql('annual_points', ANNUAL_METRICS)}"
)

LISTING_PREVIEW = f"""{WITH_LANDED_TABLES}
SELECT row_number() OVER (ORDER BY symbol) AS position, * FROM stock_info QUALIFY position <= 51"""
