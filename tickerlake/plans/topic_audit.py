"""Topic audit queries: the records in the topic and the invalid messages that can't be landed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators.envelopes import parse_messages, record_text, explode_records
from tickerlake.operators.totals import Aggregate, with_group_aggregates
from tickerlake.sources.captures import read_capture
from tickerlake.sources.quarantine import set_aside
from tickerlake.workspace import generate_shared_path, stored_copy


def topic_records(messages: DataFrame) -> DataFrame:
    """Explode valid messages into one row per record, flagging the latest for each feed and symbol."""
    deduplicated = messages.select("msg_offset", "msg_value").dropDuplicates(
        ["msg_offset"]
    )
    valid = parse_messages(deduplicated, verbatim=True).filter("feed IS NOT NULL")
    records = stored_copy(
        explode_records(valid, "msg_offset", "feed", "chunk").withColumn(
            "record", record_text()
        )
    )
    aggregates = {"latest": Aggregate(F.max, F.col("msg_offset"))}
    return with_group_aggregates(
        records, ["feed", "symbol"], ["msg_offset"], aggregates
    ).selectExpr(
        "msg_offset",
        "symbol",
        "feed",
        "chunk",
        "record",
        "startswith(record, '{') AS is_object",
        "msg_offset = latest AS is_latest",
    )


def get_bad_messages(parsed_messages: DataFrame) -> DataFrame:
    """Return deduplicated invalid messages with their rejection reason, raw payload and delivery count."""
    return (
        parsed_messages.filter("reason IS NOT NULL")
        .groupBy("msg_offset", "msg_time", "reason", "tag")
        .agg(F.first("msg_value").alias("msg_value"), F.count("*").alias("deliveries"))
    )


def quarantine_bad_messages(messages: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine invalid messages with their payloads unchanged and return a summary row for each."""
    return set_aside(
        get_bad_messages(parse_messages(messages)), quarantine_dir, "messages"
    ).selectExpr(
        "msg_offset",
        "reason",
        "tag",
        "bigint(octet_length(msg_value)) AS value_bytes",
        "deliveries",
    )


def unpack_topic_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records in the captured topic."""
    return topic_records(read_capture(spark, data_dir, "topic_messages"))


def rejected_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and report the invalid messages in the captured topic."""
    messages = read_capture(spark, data_dir, "topic_messages")
    return quarantine_bad_messages(messages, generate_shared_path(spark, "quarantine"))
