"""DuckDB reference SQL for the warehouse reports, written for readability. Tests compare the Spark plans to it."""

from tickerlake.model.tables import ALL_TABLES, FACTS, STAR_TABLES, Table
from tickerlake.plans.producer_sql import PUBLISHED
from tickerlake.plans.star_sql import TABLES, WITH_LANDED_TABLES


def _lookup_sql(expr: str, table: str, condition: str = "true") -> str:
    return f"(SELECT {expr} FROM {table} other WHERE other.symbol = own.symbol AND {condition})"


def _orphans_sql(fact: Table) -> str:
    parent_keys_sql = f"SELECT {fact.parent.primary_key} FROM {fact.parent.name}"
    return f"{fact.name} WHERE {fact.foreign_key} IS NOT NULL AND {fact.foreign_key} NOT IN ({parent_keys_sql})"


COMPANY_OVERVIEW = f"""{WITH_LANDED_TABLES}
SELECT *, IF(c > 0 AND high_52w > 0, c / high_52w, NULL) AS share_of_high
FROM (SELECT symbol, peTTM AS pe_ttm, "52WeekHigh" AS high_52w,
             {_lookup_sql("name", "dim_company_info")} AS name,
             {_lookup_sql("industry", "dim_company_info")} AS industry,
             {_lookup_sql("c", "fact_price")} AS c,
             {_lookup_sql("max(period)", "fact_quarterly_financial", "eps_v IS NOT NULL")} AS quarter,
             {_lookup_sql("arg_max(eps_v, period)", "fact_quarterly_financial")} AS quarter_eps,
             {_lookup_sql("arg_max(eps_v, period)", "fact_yearly_financial")} AS year_eps,
             {_lookup_sql("count(*)", "fact_news")} AS news_rows
      FROM fact_basic_financial own)"""

# Append to any WITH clause that defines the warehouse tables.
WATCHLIST_SUMMARY = f"""
SELECT symbol, {_lookup_sql("count(*)", "stock_info")} > 0 AS listed,
       {_lookup_sql("name", "dim_company_info")} AS name,
       {_lookup_sql("c", "fact_price")} AS c,
       {_lookup_sql("t", "fact_price")} AS t,
       {_lookup_sql("peTTM", "fact_basic_financial")} AS pe_ttm,
       {_lookup_sql("arg_max(eps_v, period)", "fact_quarterly_financial")} AS latest_eps,
       {_lookup_sql("count(*)", "fact_quarterly_financial")} AS quarterly_rows,
       {_lookup_sql("count(*)", "fact_yearly_financial")} AS yearly_rows,
       {_lookup_sql("count(*)", "fact_news")} AS news_rows
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL) own"""

SUMMARY_AFTER_DAILY_RUN = f"WITH {PUBLISHED}, {TABLES} {WATCHLIST_SUMMARY}"

FOREIGN_KEY_ORPHANS = WITH_LANDED_TABLES + " UNION ALL ".join(f"""
    SELECT '{fact.name}' AS table_name, '{fact.foreign_key}' AS column_name,
           CAST({fact.foreign_key} AS VARCHAR) AS key_value, count(*) AS orphan_rows,
           count(DISTINCT symbol) AS symbols
    FROM {_orphans_sql(fact)} GROUP BY {fact.foreign_key}""" for fact in FACTS)

CALENDAR_ACTIVITY = f"""{WITH_LANDED_TABLES}
SELECT *, (SELECT count(*) FROM fact_quarterly_financial WHERE period = date) AS quarterly_rows,
       (SELECT count(*) FROM fact_yearly_financial WHERE period = date) AS yearly_rows,
       (SELECT count(*) FROM fact_price WHERE t = date) AS price_rows,
       (SELECT count(*) FROM fact_news WHERE datetime = date) AS news_rows
FROM dim_date"""

EXPORT_SUMMARY = WITH_LANDED_TABLES + " UNION ALL ".join(f"""
    SELECT '{table.export_name}' AS dataset, '{table.export_format}' AS format, count(*) AS row_count,
           {"count(DISTINCT symbol)" if table.feed else "NULL"} AS symbols,
           min(CAST({table.date_key or "NULL"} AS DATE)) AS first_date,
           max(CAST({table.date_key or "NULL"} AS DATE)) AS last_date
    FROM {table.name}""" for table in ALL_TABLES)


def _load_stats_sql(table: Table) -> str:
    non_null_count_sql = " + ".join(f'count("{column}")' for column in table.columns)
    key = table.primary_key
    violations_sql = f"(FROM {table.name} QUALIFY {key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1)"
    return f"""
    SELECT '{table.name}' AS table_name, CAST({len(table.columns)} AS BIGINT) AS column_count, count(*) AS row_count,
           {len(table.columns)} * count(*) - ({non_null_count_sql}) AS null_cells,
           {f"(SELECT count(*) FROM {violations_sql})" if key else "NULL"} AS key_violations,
           {f"(SELECT count(*) FROM {_orphans_sql(table)})" if table.parent else "NULL"} AS orphan_rows
    FROM {table.name}"""


LOAD_REPORT = WITH_LANDED_TABLES + " UNION ALL ".join(map(_load_stats_sql, STAR_TABLES))
