"""DuckDB reference SQL for the expected contents of the poll exports, computed directly from the polls."""

from tickerlake.analytics.polls_sql import ARTICLES_CTE, POINTS_CTE
from tickerlake.functions.values_sql import numeric

WIDE_SNAPSHOT_PROFILE = f"""
WITH {POINTS_CTE},
cells AS (SELECT symbol, unnest(map_keys(metric)) AS name, unnest(map_values(metric)) AS cell FROM financials)
SELECT replace(name, '/', '_') AS column_name, count(cell) AS filled,
       (SELECT count(DISTINCT symbol) FROM cells) - count(cell) AS missing,
       count(number) AS numeric_values, min(number) AS min_value, max(number) AS max_value
FROM (SELECT *, {numeric("cell")} AS number FROM cells) GROUP BY name"""

EXPORTED_ARTICLES = f"""
WITH {ARTICLES_CTE}
SELECT unnest(['csv', 'json']) AS format, seq, position, symbol, id, headline, summary, source FROM copies"""
