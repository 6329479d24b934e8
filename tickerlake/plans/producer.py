"""Producer that publishes captured API responses to a single topic as tagged, size-limited messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.clock import DAY_SECONDS, utc_day
from tickerlake.functions.tags import make_tag
from tickerlake.functions.variants import json_string
from tickerlake.model.feeds import (
    FEEDS,
    LISTING,
    MAX_MESSAGE_BYTES,
    PRICE,
    QUOTE_VALUES,
    TAG_KEY,
)
from tickerlake.operators.chunking import chunk_by_bytes, chunk_by_count
from tickerlake.operators.decoding import (
    decode_array,
    unescape_numbers,
    with_computed_once,
    escape_numbers,
)
from tickerlake.operators.envelopes import (
    TAG_BYTES,
    build_entries,
    parse_messages,
    pack_messages,
    record_text,
    explode_records,
)
from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.selection import keep_last, filter_by_watchlist
from tickerlake.plans.responses import validate_responses, require_success
from tickerlake.sources.captures import read_capture
from tickerlake.sources.quarantine import set_aside
from tickerlake.sources.topics import (
    MAX_RUN_ID,
    FolderTopic,
    PartitionedFolderTopic,
    Topic,
    from_kafka_rows,
    extract_run_id,
)
from tickerlake.workspace import (
    checkpoint_dataframe,
    generate_shared_path,
    run_concurrently,
    stored_copy,
)

# Fixed overhead per response in a message: "<symbol>":{"symbol":"<symbol>","metrics":<body>} plus a comma.
_WRAPPER_BYTES = 28
# Size of {"category": ""}. Count-based chunking reserves this plus the length of the feed name.
_BARE_TAG_BYTES = 16


def publish(
    responses: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    quarantine_dir: str,
    max_bytes: int = MAX_MESSAGE_BYTES,
    *,
    run: int,
    strict: bool = False,
) -> DataFrame:
    """Publish the latest record of every listed symbol, and of every watchlist symbol in the other four feeds.

    Failed responses and records that can't be packed into a message are quarantined. With `strict`, a failed
    response aborts the job before anything is sent. Use a higher `run` for each new capture: retrying a run
    completes it, while reusing its number for different records raises an error. Returns the `feed`, `symbol`
    and `source_seq` of each published record.
    """
    if not 0 <= run <= MAX_RUN_ID:
        raise ValueError(f"Runs are numbered from 0 to {MAX_RUN_ID}, not {run}")
    with_run = responses.withColumn("run", F.lit(run))
    return publish_runs(
        with_run, watchlist, topic, quarantine_dir, f"run-{run}", max_bytes, strict
    ).drop("run")


def publish_runs(
    responses: DataFrame,
    watchlist: DataFrame,
    topic: Topic,
    quarantine_dir: str,
    delivery_id: str,
    max_bytes: int = MAX_MESSAGE_BYTES,
    strict: bool = False,
) -> DataFrame:
    """Publish a backlog of runs in one delivery. Like `publish`, but `responses` must have a `run` column."""
    validated = stored_copy(_get_validation_results(responses))
    if strict:
        require_success(validated)
    records = stored_copy(
        build_entries(get_latest_records(responses, validated, watchlist), max_bytes)
    )
    messages = pack_messages(records, topic.shards).withColumn(
        "msg_time", F.current_timestamp()
    )
    run_concurrently(
        responses.sparkSession,
        [
            lambda: topic.publish(messages, delivery_id),
            lambda: set_aside(
                validated.filter("reason IS NOT NULL"),
                quarantine_dir,
                "responses",
                delivery_id,
            ),
            lambda: set_aside(
                records.filter("reason IS NOT NULL"),
                quarantine_dir,
                "unsent_records",
                delivery_id,
            ),
        ],
    )
    return records.filter("reason IS NULL").selectExpr(
        "run", "feed", "symbol", "seq AS source_seq"
    )


def _get_validation_results(responses: DataFrame) -> DataFrame:
    """Validate the responses, keeping `body` only for those that failed."""
    reason = F.when(~F.col("feed").isin(*FEEDS), "unknown_feed").otherwise(
        F.col("reason")
    )
    return (
        validate_responses(responses)
        .withColumn("reason", reason)
        .withColumn("body", F.expr("IF(reason IS NULL, NULL, body)"))
    )


def get_latest_records(
    responses: DataFrame, validated: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the `record` (JSON text) and `seq` of the latest valid response per run, feed and symbol.

    The latest responses are selected from the narrow validation results before being joined to their bodies.
    """
    valid = validated.filter(f"reason IS NULL AND feed <> '{LISTING}'")
    latest = valid.groupBy("run", "feed", F.col("request_key").alias("symbol")).agg(
        F.max("seq").alias("seq")
    )
    details = responses.filter(f"status = 200 AND feed <> '{LISTING}'")
    joined = lookup_join(
        details,
        filter_by_watchlist(latest, watchlist).select("seq", "symbol"),
        ["seq"],
        salt_by=[],
    )
    return _get_latest_listings(responses).unionByName(
        _wrap_response_bodies(joined.filter("symbol IS NOT NULL"))
    )


def _wrap_response_bodies(responses: DataFrame) -> DataFrame:
    """Embed each response body verbatim in its record, preserving numeric precision and nulls."""
    record = F.concat(
        F.lit('{"symbol":'),
        json_string("symbol"),
        F.lit(',"metrics":'),
        "body",
        F.lit("}"),
    )
    return responses.select("run", "feed", "symbol", "seq", record.alias("record"))


def _get_latest_listings(responses: DataFrame) -> DataFrame:
    listings = responses.filter(f"status = 200 AND feed = '{LISTING}'")
    decoded = decode_array(listings, escape_numbers(F.col("body")), "elements")
    records = with_computed_once(
        decoded.selectExpr(
            "run", "feed", "seq", "posexplode(elements) AS (position, element)"
        ),
        unescape_numbers(F.try_variant_get("element", "$.symbol", "string")).alias(
            "symbol"
        ),
        unescape_numbers(F.to_json("element")).alias("record"),
    ).drop("element")
    latest = keep_last(
        records.filter("symbol IS NOT NULL"),
        ["run", "feed", "symbol"],
        "struct(seq, position)",
    )
    return latest.drop("position")


def published_records(messages: DataFrame, *further: str) -> DataFrame:
    """Explode messages into records, each with its message's tag, size and any extra columns named in `further`."""
    size = F.expr("bigint(octet_length(msg_value)) AS message_bytes")
    records = explode_records(
        parse_messages(messages, verbatim=True),
        "feed",
        F.col("tag").alias("category"),
        size,
        *further,
    )
    return records.select(
        "feed",
        "symbol",
        record_text().alias("record"),
        "category",
        "message_bytes",
        *further,
    )


def _compute_record_sizes(
    responses: DataFrame, size_limits: Sequence[int]
) -> DataFrame:
    """Return the size of each symbol's latest record, once per message size limit. Bodies are never shuffled."""
    valid_responses = validate_responses(
        responses.filter(F.col("feed") != LISTING)
    ).filter("reason IS NULL")
    sizes = valid_responses.selectExpr(
        "feed",
        "request_key AS symbol",
        "seq",
        f"{_WRAPPER_BYTES}L + octet_length(body) + 2 * octet_length(request_key) AS record_bytes",
    )
    latest = checkpoint_dataframe(keep_last(sizes, ["feed", "symbol"], "seq"))
    return latest.withColumn(
        "max_bytes", F.explode(F.lit(list(size_limits)).cast("array<bigint>"))
    )


def plan_chunks_by_count(
    responses: DataFrame, size_limits: Sequence[int] = (MAX_MESSAGE_BYTES,)
) -> DataFrame:
    """For each message size limit, assign records to chunks of equal record count and return their tags."""
    capacity = F.expr(f"max_bytes - {_BARE_TAG_BYTES} - octet_length(feed)")
    records = _compute_record_sizes(responses, size_limits).withColumn(
        "capacity", capacity
    )
    return chunk_by_count(records, ["max_bytes", "feed"]).select(
        "max_bytes",
        "feed",
        "symbol",
        "record_bytes",
        "planned_chunks",
        "chunk_length",
        make_tag("feed", "chunk").alias("category"),
    )


def plan_chunks_by_bytes(
    responses: DataFrame, size_limits: Sequence[int] = (MAX_MESSAGE_BYTES,)
) -> DataFrame:
    """For each message size limit, assign records to chunks that stay within that limit."""
    records = _compute_record_sizes(responses, size_limits).withColumn(
        "capacity", F.col("max_bytes") - TAG_BYTES
    )
    return chunk_by_bytes(records, ["max_bytes", "feed"]).selectExpr(
        "max_bytes",
        "feed",
        "symbol",
        "record_bytes",
        "chunk IS NULL AS oversize",
        "chunk",
    )


def replay_quotes(
    quotes: DataFrame,
    topic: Topic,
    quarantine_dir: str,
    delivery_id: str,
    max_bytes: int = MAX_MESSAGE_BYTES,
) -> None:
    """Publish archived quotes as price messages: one run per day, with each symbol's last quote.

    Records that can't be packed into a message are quarantined.
    """
    fields = [*QUOTE_VALUES, "t"]
    with_run = quotes.select(_fetch_epoch_day().alias("run"), "symbol", "seq", *fields)
    record = F.to_json(
        F.struct("symbol", F.struct(*fields).alias("metrics")),
        {"ignoreNullFields": "false"},
    )
    records = keep_last(with_run, ["run", "symbol"], "seq").select(
        "run", F.lit(PRICE).alias("feed"), "symbol", "seq", record.alias("record")
    )
    entries = stored_copy(build_entries(records, max_bytes))
    set_aside(
        entries.filter("reason IS NOT NULL"),
        quarantine_dir,
        "unsent_records",
        delivery_id,
    )
    midnight = F.timestamp_seconds(F.col("run").cast("bigint") * DAY_SECONDS)
    topic.publish(
        pack_messages(entries, topic.shards).withColumn("msg_time", midnight),
        delivery_id,
    )


def _fetch_epoch_day() -> Column:
    return F.unix_date(utc_day("fetched_at"))


def quotes_in_messages(messages: DataFrame) -> DataFrame:
    """Decode the messages written by `replay_quotes`. They are well typed, so numeric fields are parsed directly."""
    parsed = with_computed_once(
        messages,
        F.expr("from_json(string(msg_value), 'map<string,string>') AS envelope"),
    )
    records = explode_records(
        parsed,
        utc_day("msg_time").alias("run_day"),
        F.col("envelope")[TAG_KEY].alias("category"),
    )
    fields_ddl = ", ".join(f"{name}: double" for name in QUOTE_VALUES)
    decoded = with_computed_once(
        records,
        F.expr(
            "bigint(size(from_json(record, 'metrics map<string,double>').metrics)) AS metric_keys"
        ),
        F.from_json("record", f"metrics struct<{fields_ddl}, t: bigint>").alias(
            "quote"
        ),
    )
    return decoded.select(
        "run_day", "symbol", "category", "metric_keys", "quote.metrics.*"
    )


def publish_feed_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the captured responses to a new folder topic and return the records in its messages."""
    output_dir = generate_shared_path(spark, "producer")
    topic = FolderTopic(f"{output_dir}/topic")
    responses = read_capture(spark, data_dir, "api_responses")
    published = publish(
        responses,
        read_capture(spark, data_dir, "watchlist"),
        topic,
        f"{output_dir}/quarantine",
        run=1,
    )
    records = published_records(topic.read(spark)).join(
        published, ["feed", "symbol"], "left"
    )
    return records.select(
        "feed", "symbol", "source_seq", "record", "category", "message_bytes"
    )


def chunk_by_count_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan chunks of equal record count for the default message size limit and a smaller one."""
    return plan_chunks_by_count(
        read_capture(spark, data_dir, "api_responses"), (MAX_MESSAGE_BYTES, 20_000)
    )


def chunk_by_bytes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan size-bounded chunks for the default message size limit and a smaller one."""
    return plan_chunks_by_bytes(
        read_capture(spark, data_dir, "api_responses"), (MAX_MESSAGE_BYTES, 100_000)
    )


def encode_quote_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived quotes to a new folder topic, then read and decode them."""
    output_dir = generate_shared_path(spark, "quote-replay")
    topic = FolderTopic(f"{output_dir}/topic")
    replay_quotes(
        read_capture(spark, data_dir, "quote_polls"),
        topic,
        f"{output_dir}/quarantine",
        "replay",
    )
    return quotes_in_messages(topic.read(spark))


def kafka_frame_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each day's responses as Kafka rows to a new eight-partition topic, and read them back."""
    output_dir = generate_shared_path(spark, "keyed-topic")
    topic = PartitionedFolderTopic(f"{output_dir}/topic", "feeds", partitions=8)
    responses = read_capture(spark, data_dir, "api_responses").withColumn(
        "run", _fetch_epoch_day()
    )
    publish_runs(
        responses,
        read_capture(spark, data_dir, "watchlist"),
        topic,
        f"{output_dir}/quarantine",
        "backlog",
    )

    kafka_cols = ("key", "partition", "offset")
    records = stored_copy(
        published_records(
            from_kafka_rows(topic.kafka_rows(spark), *kafka_cols),
            "msg_offset",
            *kafka_cols,
        )
    )
    # A symbol has one record per feed and day, so each window partition is bounded by the number of days.
    return records.withColumn(
        "run_day", F.date_from_unix_date(extract_run_id(F.col("msg_offset")))
    ).selectExpr(
        "run_day",
        "feed",
        "symbol",
        "record",
        "`offset` = max(`offset`) OVER (PARTITION BY feed, symbol) AS is_latest",
        "category",
        "string(key) AS message_key",
        "`partition` AS topic_partition",
        "`offset` AS topic_offset",
    )
