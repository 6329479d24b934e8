"""Kafka and file-backed topics that connect the producer to the consumer.

All implementations expose `(msg_offset, msg_time, msg_value)` rows, where later runs have higher offsets.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.model.feeds import FEEDS
from tickerlake.sources.appended import AppendOnlyTable
from tickerlake.sources.captures import SCHEMAS, stream_parquet

MESSAGE_SCHEMA = SCHEMAS["topic_messages"]

_CHUNK_BITS = 36
_FEED_BITS = 3
_PARTITION_BITS = 12
MAX_RUN_ID = 2 ** (63 - _FEED_BITS - _CHUNK_BITS) - 1

_ORDER_HEADER = "order"
_KAFKA_ROW_SCHEMA = "topic string, key binary, value binary, headers array<struct<key:string,value:binary>>"


class Topic(Protocol):
    # Number of symbol ranges per feed; each message contains symbols from a single shard.
    shards: int

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        """Publish `(run, feed, shard, chunk, msg_time, msg_value)` rows in `FEEDS` order.

        Publishing is idempotent per `delivery_id`. Reusing an ID for different messages raises `DeliveryConflictError`.
        """

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A totally ordered topic backed by Parquet files. Each delivery is published atomically."""

    path: str
    files_per_batch: int | None = 1000
    shards: int = 1

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        rows = messages.select(
            _encode_send_order().alias("msg_offset"), "msg_time", "msg_value"
        )
        sorted_rows = rows.sortWithinPartitions("msg_offset")
        self._table(messages.sparkSession).append(
            sorted_rows, delivery_id, same_in=["msg_offset", "msg_value"]
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        return self._table(spark).read()

    def _table(self, spark: SparkSession) -> AppendOnlyTable:
        return AppendOnlyTable(spark, self.path, MESSAGE_SCHEMA)


@dataclass(frozen=True)
class PartitionedFolderTopic:
    """A keyed, partitioned topic stored in the row format of Spark's Kafka source. Offsets are not contiguous."""

    path: str
    name: str
    partitions: int = 8
    shards: int = 8

    _SCHEMA = (
        f"{_KAFKA_ROW_SCHEMA}, `partition` int, `offset` bigint, `timestamp` timestamp"
    )

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        metadata = {
            "partition": (F.crc32("key") % self.partitions).cast("int"),
            "offset": _parse_order_header(),
        }
        rows = to_kafka_rows(messages, self.name).withColumns(
            metadata | {"timestamp": F.current_timestamp()}
        )
        AppendOnlyTable(messages.sparkSession, self.path, self._SCHEMA).append(
            rows, delivery_id, ["offset", "value"]
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(stream_parquet(spark, self.path, self._SCHEMA))

    def kafka_rows(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as raw Kafka rows."""
        return AppendOnlyTable(spark, self.path, self._SCHEMA).read()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; requires Spark's Kafka connector. Never change `shards` once the topic is in use.

    Publishing requires an `outbox` folder, which records each delivery and which of its feeds have been sent. A
    partially sent feed is resent with the same offsets, so consumers treat it as a redelivery.
    """

    servers: str
    name: str
    messages_per_batch: int = 10_000
    outbox: str | None = None
    shards: int = 256

    def publish(self, messages: DataFrame, delivery_id: str) -> None:
        if self.outbox is None:
            raise ValueError("Publishing to Kafka needs an outbox folder")
        outbox = AppendOnlyTable(
            messages.sparkSession, self.outbox, messages.schema.toDDL()
        )
        outbox.append(messages, delivery_id, same_in=["run", "msg_value"])
        for feed in FEEDS:
            if not outbox.folder.exists(sent_marker := f"{delivery_id}/_sent-{feed}"):
                pending = outbox.read(delivery_id).filter(F.col("feed") == feed)
                self.send(
                    to_kafka_rows(
                        pending.repartition("shard").sortWithinPartitions(
                            "run", "chunk"
                        ),
                        self.name,
                    )
                )
                outbox.folder.create_text(sent_marker, "")

    def send(self, rows: DataFrame) -> None:
        rows.write.save(
            format="kafka", mode="append", **{"kafka.bootstrap.servers": self.servers}
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": True,
            "maxOffsetsPerTrigger": self.messages_per_batch,
            # Split a topic partition's offset range across multiple tasks.
            "minPartitions": spark.sparkContext.defaultParallelism,
        }
        return from_kafka_rows(spark.readStream.load(format="kafka", **options))


def to_kafka_rows(messages: DataFrame, topic: str) -> DataFrame:
    """Build Kafka rows keyed by feed and shard, spreading a feed across partitions while keeping each symbol in one.

    A tag can move between partitions, whose offsets are not comparable, so a header records the send order.
    """
    header = F.struct(
        F.lit(_ORDER_HEADER).alias("key"),
        _encode_send_order().cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        F.lit(topic).alias("topic"),
        F.concat_ws("-", "feed", "shard").cast("binary").alias("key"),
        F.col("msg_value").alias("value"),
        F.array(header).alias("headers"),
    )


def from_kafka_rows(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Convert Kafka rows to messages, taking `msg_offset` from the send-order header.

    Messages from other producers lack the header, so their offsets preserve order only within each partition.
    """
    offset = F.coalesce(
        _parse_order_header(),
        F.shiftleft("offset", _PARTITION_BITS) + F.col("partition"),
    )
    message_columns = F.col("timestamp").alias("msg_time"), F.col("value").alias(
        "msg_value"
    )
    return rows.select(offset.alias("msg_offset"), *message_columns, *extra_columns)


def extract_run_id(offset: Column) -> Column:
    """Extract the ID of the publishing run from a `msg_offset`."""
    return F.shiftright(offset, _FEED_BITS + _CHUNK_BITS).cast("int")


def _encode_send_order() -> Column:
    """Bit-pack run, feed and chunk into an ordered offset. Gaps are allowed, so no global sort is needed."""
    run_id = F.when(F.abs("run") <= MAX_RUN_ID, F.col("run")).otherwise(
        F.raise_error(f"Runs go up to {MAX_RUN_ID}")
    )
    prefix = F.shiftleft(run_id.cast("bigint"), _FEED_BITS) + F.array_position(
        F.lit(list(FEEDS)), F.col("feed")
    )
    return F.shiftleft(prefix, _CHUNK_BITS) + F.col("chunk")


def _parse_order_header() -> Column:
    header = F.get(
        F.filter("headers", lambda header: header["key"] == _ORDER_HEADER), 0
    )
    return header["value"].cast("string").try_cast("bigint")
