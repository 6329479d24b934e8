"""Pack records into symbol-keyed envelopes, and parse envelopes from messages and landed files.

Symbols are read as map keys, never as column names, so query plan size is independent of the number of symbols.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.hashing import symbol_hash_bucket
from tickerlake.functions.tags import (
    landing_file_prefix,
    make_tag,
    parse_landing_file_name,
    parse_tag,
)
from tickerlake.functions.variants import is_array, is_non_empty_object, json_string
from tickerlake.model.feeds import LISTING, NEWS, TAG_KEY
from tickerlake.operators.chunking import chunk_by_bytes
from tickerlake.operators.decoding import (
    decode_object,
    unescape_numbers,
    escape_numbers,
)
from tickerlake.operators.lookup import lookup_join

# Bytes reserved in every message for its braces and tag.
TAG_BYTES = 64


def build_entries(records: DataFrame, max_bytes: int) -> DataFrame:
    """Serialize each `record` (JSON text) as an `entry` for a message of at most `max_bytes`.

    Also adds `record_bytes`, `capacity` and `reason`, which is null unless the entry is rejected.
    """
    if max_bytes <= TAG_BYTES:
        raise ValueError(
            f"A message limit of {max_bytes} bytes leaves no room beside the tag"
        )
    entry = F.concat(json_string("symbol"), F.lit(":"), "record", F.lit(","))
    return records.withColumn("entry", entry).selectExpr(
        "* EXCEPT (record)",
        "octet_length(entry) AS record_bytes",
        f"{max_bytes - TAG_BYTES} AS capacity",
        f"""CASE WHEN symbol = '{TAG_KEY}' THEN 'reserved_symbol'
                 WHEN record_bytes > capacity THEN 'oversize'
            END AS reason""",
    )


def pack_messages(entries: DataFrame, num_shards: int = 1) -> DataFrame:
    """Pack valid entries (null `reason`) into `(run, feed, shard, chunk, msg_value)` messages.

    Each message holds symbols from one shard, and shard assignment is stable across runs. Chunks are numbered per
    `run` and feed. Sizes are read in a separate pass, so `entries` should ideally be materialized.
    """
    group_cols = ["run", "feed", "shard"]
    chunked = chunk_by_bytes(
        entries.filter("reason IS NULL").withColumn(
            "shard", symbol_hash_bucket(num_shards)
        ),
        group_cols,
    )
    if num_shards > 1:
        chunk_counts = chunked.groupBy(*group_cols).agg(F.max("chunk").alias("chunks"))
        chunk_offset = F.sum("chunks").over(
            Window.partitionBy("run", "feed").orderBy("shard")
        ) - F.col("chunks")
        chunked = lookup_join(
            chunked,
            chunk_counts.select(*group_cols, chunk_offset.alias("earlier")),
            group_cols,
            ["symbol"],
        )
        chunked = chunked.withColumn("chunk", F.col("earlier") + F.col("chunk"))
    body = F.array_join(F.sort_array(F.collect_list("entry")), "")
    text = F.concat(
        F.lit("{"),
        body,
        F.lit(f'"{TAG_KEY}":"'),
        make_tag("feed", "chunk"),
        F.lit('"}'),
    )
    return chunked.groupBy(*group_cols, "chunk").agg(
        text.cast("binary").alias("msg_value")
    )


def parse_messages(messages: DataFrame, verbatim: bool = False) -> DataFrame:
    """Add `envelope`, `tag`, `feed`, `chunk` and `reason` to topic messages, batch or streaming.

    `reason` is the reject reason, and is null if and only if `feed` is non-null. Set `verbatim` only to forward
    records with `record_text`, not to read values from them.
    """
    text = F.try_validate_utf8(F.col("msg_value").cast("string"))
    parsed = decode_object(
        messages, escape_numbers(text) if verbatim else text, "envelope"
    )
    parsed = parsed.withColumn("tag", F.col("envelope")[TAG_KEY].try_cast("string"))
    reason = F.expr(
        """CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
                WHEN envelope IS NULL THEN 'not_json_object'
                WHEN tag IS NULL THEN 'no_tag'
                WHEN feed IS NULL THEN 'bad_tag'
           END"""
    )
    return parsed.withColumns(parse_tag(F.col("tag"))).withColumn("reason", reason)


def may_match_feed(feed: str) -> Column:
    """Return a cheap pre-filter for raw messages. It has no false negatives: a tag is either literal or escaped."""
    text = F.col("msg_value").cast("string")
    return text.contains(f'"{feed}_') | text.contains("\\u")


def parse_files(files: DataFrame, feed: str | None = None) -> DataFrame:
    """Add `feed`, `chunk` and `envelope` to landed files, optionally filtering to one feed.

    The feed comes from the file name, not the embedded tag. `envelope` is null for unrecognized or unreadable files.
    """
    with_metadata = files.withColumns(parse_landing_file_name(F.col("file_name")))
    if feed:
        with_metadata = with_metadata.filter(
            F.col("file_name").startswith(landing_file_prefix(feed))
        )
    text = F.expr("IF(feed IS NOT NULL, try_validate_utf8(content), NULL)")
    return decode_object(with_metadata, text, "envelope")


def explode_records(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each envelope into one row per `symbol` and `record`, keeping the given columns."""
    # Project first: in the generator's select, an expression would be evaluated per record instead of per message.
    messages = parsed.select(*columns, "envelope")
    entries = messages.selectExpr(
        "* EXCEPT (envelope)", "explode(envelope) AS (symbol, record)"
    )
    return entries.filter(f"symbol <> '{TAG_KEY}'")


def record_text() -> Column:
    """Serialize a `record` parsed with `verbatim` back to JSON, preserving its numbers exactly."""
    return unescape_numbers(F.to_json("record"))


def symbol_count() -> Column:
    """Return the number of symbols in `envelope`."""
    return F.expr(f"size(envelope) - bigint(map_contains_key(envelope, '{TAG_KEY}'))")


def record_reject_reason() -> Column:
    """Return the reason a `record` of this `feed` can't be expanded into table rows, or null if it is valid."""
    feed = F.col("feed")
    has_metrics = F.when(feed == NEWS, is_array("record", "$.metrics")).otherwise(
        is_non_empty_object("record", "$.metrics")
    )
    return (
        F.when(~is_non_empty_object("record"), "bad_record")
        .when((feed == LISTING) | has_metrics, None)
        .when(F.try_variant_get("record", "$.metrics", "string").isNull(), "no_metrics")
        .otherwise("bad_metrics")
    )


def get_invalid_records(parsed: DataFrame, source_col: str) -> DataFrame:
    """Return `source_col`, `symbol`, `feed`, `reason` and `payload` for records with a `record_reject_reason`."""
    with_reason = explode_records(
        parsed.filter("feed IS NOT NULL"), source_col, "feed"
    ).withColumn("reason", record_reject_reason())
    return with_reason.filter("reason IS NOT NULL").selectExpr(
        source_col, "symbol", "feed", "reason", "to_json(record) AS payload"
    )
