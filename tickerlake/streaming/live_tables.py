"""Tables updated per symbol directly from the topic, bypassing the landing zone."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.clock import epoch_timestamp
from tickerlake.functions.values import numeric, whole_number
from tickerlake.model.feeds import LISTING, PRICE, QUOTE_VALUES
from tickerlake.model.tables import DIM_DATE, FEED_TABLES, Table
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.envelopes import (
    may_match_feed,
    parse_messages,
    explode_records,
    get_invalid_records,
)
from tickerlake.operators.selection import (
    keep_last,
    filter_by_watchlist,
    get_watched_symbols,
)
from tickerlake.plans.star import BUILDERS, Tables, dim_date
from tickerlake.plans.star_reports import build_watchlist_summary
from tickerlake.plans.topic_audit import get_bad_messages
from tickerlake.sources.captures import read_capture
from tickerlake.sources.quarantine import set_aside
from tickerlake.streaming.job import StreamJob
from tickerlake.workspace import cached, run_concurrently


class WatchlistJob(StreamJob):
    """Base class for jobs that consume topic messages for the symbols on a watchlist."""

    inputs = ("topic_messages",)

    def __init__(
        self, spark: SparkSession, folder: str, watchlist: DataFrame, **kwargs
    ):
        self.watchlist = watchlist
        super().__init__(spark, folder, **kwargs)


class LiveWarehouse(WatchlistJob):
    """Maintains the warehouse tables. A newer record replaces all rows for its symbol, even if it produces no rows.

    An offsets table tracks the last applied offset per feed and symbol, so redelivered or stale records are ignored.
    It is committed last, so a batch that fails partway through reprocesses the same records on replay.
    """

    def open_tables(self) -> None:
        bucket = self.layout.by_symbol()
        self.stored = {
            table: self.stored_table(table.name, table.schema, bucket)
            for table in FEED_TABLES
        }
        self.offsets = self.stored_table(
            "record_offsets", "feed string, symbol string, applied bigint", bucket
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_messages(stream)
        return parsed.withColumn(
            "msg_value", F.expr("IF(reason IS NULL, NULL, msg_value)")
        )

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        with cached(self._newer_records(batch)) as updates:
            run_concurrently(
                self.spark,
                [
                    *[
                        partial(self._replace_rows, table, updates)
                        for table in FEED_TABLES
                    ],
                    lambda: set_aside(
                        get_bad_messages(batch),
                        self.quarantine,
                        "messages",
                        delivery_id,
                    ),
                    lambda: set_aside(
                        get_invalid_records(batch, "msg_offset"),
                        self.quarantine,
                        "records",
                        delivery_id,
                    ),
                ],
            )
            offsets = updates.selectExpr("feed", "symbol", "msg_offset AS applied")
            self.offsets.replace(offsets.select("feed", "symbol"), offsets)

    def _newer_records(self, batch: DataFrame) -> DataFrame:
        records = explode_records(
            batch.filter("feed IS NOT NULL"), "feed", "msg_offset"
        )
        return (
            keep_last(records, ["feed", "symbol"], "msg_offset")
            .join(
                self.offsets.read(self.offsets.parts_of(records)),
                ["feed", "symbol"],
                "left",
            )
            .filter("applied IS NULL OR msg_offset > applied")
            .join(
                get_watched_symbols(self.watchlist).withColumn("watched", F.lit(True)),
                "symbol",
                "left",
            )
            .filter(F.col("watched") | (F.col("feed") == LISTING))
            .drop("applied", "watched")
        )

    def _replace_rows(self, table: Table, updates: DataFrame) -> None:
        records = updates.filter(F.col("feed") == table.feed).select("symbol", "record")
        self.stored[table].replace(records.select("symbol"), BUILDERS[table](records))

    def tables(self) -> Tables:
        """Return all warehouse tables as of their latest commits."""
        return {table: stored.read() for table, stored in self.stored.items()} | {
            DIM_DATE: dim_date(self.spark)
        }

    def result(self) -> DataFrame:
        return build_watchlist_summary(self.tables(), self.watchlist)


class QuoteBoard(WatchlistJob):
    """Maintains the latest quote by offset for each watchlist symbol. Records without a quote are ignored."""

    def open_tables(self) -> None:
        value_ddl = ", ".join(f"{name} double" for name in QUOTE_VALUES)
        schema = f"symbol string, msg_offset bigint, {value_ddl}, quote_time timestamp"
        self.board = self.stored_table("board", schema, self.layout.by_symbol())

    def prepare(self, stream: DataFrame) -> DataFrame:
        parsed = parse_messages(stream.filter(may_match_feed(PRICE))).filter(
            F.col("feed") == PRICE
        )
        metrics = F.try_variant_get("record", "$.metrics", "map<string,string>").alias(
            "metrics"
        )
        records = with_computed_once(
            explode_records(parsed, "msg_offset"), metrics
        ).filter("size(metrics) > 0")
        fields = F.col("metrics")
        quotes = records.select(
            "symbol",
            "msg_offset",
            *[numeric(fields[name]).alias(name) for name in QUOTE_VALUES],
            whole_number(fields["t"]).alias("quote_time"),
        )
        return quotes.withColumn("quote_time", epoch_timestamp(F.col("quote_time")))

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        keep_latest = partial(keep_last, keys=["symbol"], order="msg_offset")
        self.board.upsert(
            filter_by_watchlist(keep_latest(batch), self.watchlist), keep_latest
        )

    def result(self) -> DataFrame:
        return self.board.read()


def stream_topic_to_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the live warehouse from the captured topic and return a summary per watchlist symbol."""
    return LiveWarehouse.backfill(
        spark, data_dir, watchlist=read_capture(spark, data_dir, "watchlist")
    )


def stream_latest_quote_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quote for each watchlist symbol in the captured topic."""
    return QuoteBoard.backfill(
        spark, data_dir, watchlist=read_capture(spark, data_dir, "watchlist")
    )
