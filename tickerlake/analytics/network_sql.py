"""DuckDB reference SQL for the co-mention reports, written for readability. Tests compare Spark results against it."""

from tickerlake.analytics.polls_sql import ARTICLES_CTE

PAIRS_CTE = f"""{ARTICLES_CTE},
mentions AS (
    SELECT symbol, id, count(*) OVER (PARTITION BY symbol) AS articles FROM last_copies
),
pairs AS (
    SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared,
           a.articles AS articles_a, b.articles AS articles_b
    FROM mentions a JOIN mentions b ON a.id = b.id AND a.symbol <> b.symbol GROUP BY ALL
)"""

CO_MENTIONS = f"""
WITH {PAIRS_CTE}
SELECT *, shared / (articles_a + articles_b - shared) AS jaccard FROM pairs WHERE symbol_a < symbol_b"""

CO_MENTION_GROUPS = f"""
WITH RECURSIVE {PAIRS_CTE},
reach(symbol, reached) AS (
    SELECT symbol, symbol FROM mentions
    UNION
    SELECT symbol, symbol_b FROM reach JOIN pairs ON symbol_a = reached AND shared >= 2
)
SELECT symbol, min(reached) AS group_symbol, count(*) AS group_size FROM reach GROUP BY symbol"""
