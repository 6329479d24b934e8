"""Reference DuckDB SQL for the topic audit, written for readability. Tests compare the Spark plans against it."""

from tickerlake.plans.star_sql import TAG_PATTERN

MESSAGES = f"""
delivered AS (SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL),
decoded AS MATERIALIZED (SELECT *, TRY_CAST(TRY(decode(msg_value)) AS JSON) AS envelope FROM delivered),
messages AS (
    SELECT *, envelope ->> 'category' AS tag, nullif(regexp_extract(tag, '^{TAG_PATTERN}$', 1), '') AS feed,
           TRY_CAST(regexp_extract(tag, '^{TAG_PATTERN}$', 2) AS BIGINT) AS chunk
    FROM decoded
),
topic_records AS (
    SELECT msg_offset, entry.key AS symbol, feed, chunk, entry.value AS record
    FROM (FROM messages WHERE feed IS NOT NULL), json_each(envelope) entry WHERE entry.key <> 'category'
)"""

TOPIC_RECORDS = f"""
WITH {MESSAGES}
SELECT *, json_type(record) = 'OBJECT' AS is_object,
       msg_offset = max(msg_offset) OVER (PARTITION BY feed, symbol) AS is_latest
FROM topic_records"""

BAD_MESSAGES = f"""
WITH {MESSAGES}
SELECT msg_offset,
       CASE WHEN msg_value IS NULL OR octet_length(msg_value) = 0 THEN 'no_value'
            WHEN json_type(envelope) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
            WHEN tag IS NULL THEN 'no_tag'
            ELSE 'bad_tag' END AS reason,
       tag, octet_length(msg_value) AS value_bytes, deliveries
FROM messages WHERE feed IS NULL"""
