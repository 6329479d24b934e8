"""Streaming jobs that write topic messages to the landing zone and count them."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.clock import hour_start, utc_day
from tickerlake.functions.tags import make_landing_file_name
from tickerlake.operators.envelopes import parse_messages, symbol_count
from tickerlake.operators.selection import keep_last
from tickerlake.plans.topic_audit import get_bad_messages
from tickerlake.sources.quarantine import set_aside
from tickerlake.streaming.job import StreamJob
from tickerlake.streaming.once import DistinctAggregationJob

log = logging.getLogger(__name__)

# Consecutive chunks arrive together, so they share a partition of the landing zone.
_CHUNKS_PER_RANGE = 512


class Consumer(StreamJob):
    """Upserts valid messages into the landing zone, keeping the highest offset per category.

    The landing zone is a table partitioned by feed and chunk range, because one file per message would create
    millions of small files. Invalid messages are quarantined.
    """

    inputs = ("topic_messages",)

    def open_tables(self) -> None:
        self.zone = self.stored_table(
            "landing",
            "category string, feed string, chunk bigint, msg_offset bigint, msg_time timestamp, "
            "symbols bigint, content string",
            F.expr(
                f"concat(feed, '-', pmod(chunk div {_CHUNKS_PER_RANGE}, {self.layout.buckets}))"
            ),
        )

    @property
    def consumed(self) -> int:
        """The total number of messages consumed, including invalid ones, persisted across restarts."""
        return self.zone.notes.get("consumed", 0)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            parse_messages(stream)
            .withColumn("symbols", symbol_count())
            .drop("envelope")
        )

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        if self.zone.notes.get("delivery") == delivery_id:
            return
        set_aside(get_bad_messages(batch), self.quarantine, "messages", delivery_id)
        valid_messages = batch.filter("reason IS NULL").selectExpr(
            "tag AS category",
            "feed",
            "chunk",
            "msg_offset",
            "msg_time",
            "symbols",
            "string(msg_value) AS content",
        )
        metadata = {"delivery": delivery_id, "consumed": self.consumed + batch.count()}
        self.zone.upsert(
            valid_messages,
            lambda df: keep_last(df, ["category", "feed", "chunk"], "msg_offset"),
            metadata,
        )
        log.info("Consumed %d messages so far", self.consumed)

    def result(self) -> DataFrame:
        messages = self.zone.read()
        return messages.select(
            "category",
            make_landing_file_name("category").alias("file_name"),
            *messages.columns[1:],
        )

    def files(self) -> DataFrame:
        """Return the landing zone in the landing folder schema expected by the batch job and the audits."""
        return self.result().selectExpr(
            "file_name", "msg_time AS modified_at", "content"
        )


class FeedCounts(DistinctAggregationJob):
    """Counts messages, records and bytes per feed and hour. Invalid messages count under the feed `rejected`."""

    inputs = ("topic_messages",)

    def open_tables(self) -> None:
        period = self.layout.by_period(utc_day("hour_start"))
        key_ddl = "feed string, hour_start timestamp"
        size_ddl = "records bigint, value_bytes bigint"
        self.seen = self.stored_table(
            "seen", f"msg_offset bigint, {key_ddl}, {size_ddl}", period
        )
        self.table = self.stored_table(
            "counts",
            f"{key_ddl}, messages bigint, {size_ddl}, last_offset bigint",
            period,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_messages(stream).select(
            "msg_offset",
            F.expr("coalesce(feed, 'rejected') AS feed"),
            hour_start(F.unix_seconds("msg_time")).alias("hour_start"),
            F.when(F.col("reason").isNull(), symbol_count())
            .otherwise(0)
            .alias("records"),
            F.expr("coalesce(octet_length(msg_value), 0L) AS value_bytes"),
        )

    def add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("feed", "hour_start").agg(
            F.count("*").alias("messages"),
            *[F.sum(name).alias(name) for name in ("records", "value_bytes")],
            F.max("msg_offset").alias("last_offset"),
        )


def land_topic_messages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landing zone after consuming the captured topic."""
    return Consumer.backfill(spark, data_dir)


def stream_feed_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly feed counts after consuming the captured topic."""
    return FeedCounts.backfill(spark, data_dir)
