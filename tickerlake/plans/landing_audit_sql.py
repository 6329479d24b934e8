"""DuckDB reference SQL for the landing audits, written for readability. Tests compare the Spark plans against it."""

import string

from tickerlake.model.feeds import FEEDS
from tickerlake.plans.landing_audit import SECTIONS
from tickerlake.plans.star_sql import LANDED, is_non_empty_object

LANDING_REJECTS = f"""
WITH {LANDED},
judged AS (
    SELECT file_name, NULL AS symbol, feed,
           CASE WHEN feed IS NULL THEN 'bad_name' WHEN envelope IS NULL THEN 'bad_file' END AS reason
    FROM files
    UNION ALL
    SELECT file_name, symbol, feed,
           CASE WHEN NOT {is_non_empty_object("record")} THEN 'bad_record'
                WHEN feed = 'stock_info' THEN NULL
                WHEN coalesce(json_type(record -> 'metrics'), 'NULL') = 'NULL' THEN 'no_metrics'
                WHEN feed = 'news' THEN IF(json_type(record -> 'metrics') = 'ARRAY', NULL, 'bad_metrics')
                WHEN NOT {is_non_empty_object("record -> 'metrics'")} THEN 'bad_metrics' END
    FROM landed
)
SELECT * FROM judged WHERE reason IS NOT NULL"""

SHADOWED_RECORDS = f"""
WITH {LANDED}
SELECT landed.file_name, symbol, feed, winners.file_name AS winning_file,
       landed.modified_at < winners.modified_at AS is_older,
       landed.file_name NOT IN (SELECT file_name FROM winners) AS file_obsolete
FROM landed JOIN winners USING (feed, symbol) WHERE landed.file_name <> winners.file_name"""

_SECTION_ROWS = ", ".join(
    f"('{section}', '{feed}', '{path}', {list(fields)})"
    for section, (feed, path, fields) in SECTIONS.items()
)

SCHEMA_DRIFT = f"""
WITH {LANDED},
sections(section, feed, place, fields) AS (VALUES {_SECTION_ROWS}),
declared AS (SELECT section, unnest(fields) AS field, true AS is_declared FROM sections),
objects AS (
    SELECT section, json_extract(record, place) AS content FROM landed JOIN sections USING (feed)
    WHERE json_type(content) = 'OBJECT'
),
arrived AS (
    SELECT section, entry.key AS field, count(*) AS seen, count(*) FILTER (entry.type = 'NULL') AS seen_null
    FROM objects, json_each(content) entry GROUP BY ALL
)
SELECT section, field, coalesce(seen, 0) AS records, coalesce(seen_null, 0) AS null_values,
       CASE WHEN is_declared IS NULL THEN 'undeclared' WHEN seen IS NULL THEN 'unseen' ELSE 'ok' END AS status
FROM declared FULL JOIN arrived USING (section, field)"""

_CASE_FOLD_ARGS = f"'{string.ascii_lowercase}', '{string.ascii_uppercase}'"

WATCHLIST_COVERAGE = f"""
WITH {LANDED},
wanted AS (
    SELECT symbol, unnest({list(FEEDS)}) AS feed, count(*) AS entries
    FROM watchlist WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT wanted.symbol, wanted.feed, entries, count(*) FILTER (landed.symbol = wanted.symbol) AS files,
       IF(bool_or(landed.symbol = wanted.symbol), NULL, min(landed.symbol)) AS suggestion
FROM wanted
LEFT JOIN landed ON landed.feed = wanted.feed
     AND translate(trim(landed.symbol, ' '), {_CASE_FOLD_ARGS}) = translate(trim(wanted.symbol, ' '), {_CASE_FOLD_ARGS})
GROUP BY wanted.symbol, wanted.feed, entries"""
