"""Streaming jobs over quote polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import filter_valid_quotes
from tickerlake.functions.clock import hour_start, utc_day
from tickerlake.operators.running import (
    fit_quantile_bucketizer,
    with_running_aggregates,
)
from tickerlake.operators.selection import composite_sort_key
from tickerlake.operators.totals import Aggregate
from tickerlake.sources.appended import AppendOnlyTable
from tickerlake.streaming.job import StreamJob
from tickerlake.streaming.once import DistinctAggregationJob

ALERT_THRESHOLD = 0.05


class HourlyBars(DistinctAggregationJob):
    """Maintains hourly OHLC bars per symbol by event time. Late quotes always update their bar."""

    inputs = ("quote_polls",)

    def open_tables(self) -> None:
        period = self.layout.by_period(utc_day("hour_start"))
        key_ddl = "symbol string, hour_start timestamp"
        self.seen = self.stored_table(
            "seen", f"{key_ddl}, seq bigint, t bigint, c double", period
        )
        self.table = self.stored_table(
            "bars",
            f"{key_ddl}, open double, high double, low double, close double, quotes bigint",
            period,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_quotes(stream).select(
            "symbol", hour_start(F.col("t")).alias("hour_start"), "seq", "t", "c"
        )

    def add_up(self, df: DataFrame) -> DataFrame:
        sort_key = F.expr(composite_sort_key("t", "seq"))
        return (
            df.withColumn("order", sort_key)
            .groupBy("symbol", "hour_start")
            .agg(
                F.min_by("c", "order").alias("open"),
                F.max("c").alias("high"),
                F.min("c").alias("low"),
                F.max_by("c", "order").alias("close"),
                F.count("*").alias("quotes"),
            )
        )


class PriceAlerts(StreamJob):
    """Emits an alert for each price change of more than 5% between consecutive accepted quotes.

    A quote is accepted if it is newer than all preceding quotes, so the last accepted quote is a running maximum.
    This lets a skewed symbol be split across tasks, which a per-key stateful function would not allow.
    """

    inputs = ("quote_polls",)
    needs_order = True

    def open_tables(self) -> None:
        self.alerts = AppendOnlyTable(
            self.spark,
            f"{self.folder}/alerts",
            "seq bigint, symbol string, quote_time timestamp, c double, previous_c double, direction string",
        )
        self.accepted = self.stored_table(
            "last_accepted",
            "symbol string, t bigint, c double",
            self.layout.by_symbol(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_quotes(stream.select("seq", "symbol", "t", "c"))

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        partitions = self.accepted.parts_of(batch)
        previous_state = self.accepted.read(partitions).withColumn("block", F.lit(-1.0))
        quotes = (
            fit_quantile_bucketizer(batch, "seq")
            .transform(batch)
            .unionByName(previous_state, allowMissingColumns=True)
        )

        # The maximum of this key is the latest quote, with ties broken by earliest arrival.
        sort_key = F.expr("struct(t, -block AS early_block, ~seq AS early_seq, c)")
        with_previous = with_running_aggregates(
            quotes,
            ["symbol"],
            F.col("block"),
            ["seq"],
            {"previous": Aggregate(F.max, sort_key)},
        )
        alerts = with_previous.filter(
            f"t > previous.t AND abs(c / previous.c - 1) > {ALERT_THRESHOLD}D"
        ).selectExpr(
            "seq",
            "symbol",
            "timestamp_seconds(t) AS quote_time",
            "c",
            "previous.c AS previous_c",
            "IF(c > previous.c, 'up', 'down') AS direction",
        )

        # Write alerts first: once the state is updated, a replayed batch would no longer produce them.
        self.alerts.append(alerts, delivery_id)
        latest_quotes = quotes.groupBy("symbol").agg(F.max(sort_key).alias("quote"))
        self.accepted.overwrite(
            partitions, latest_quotes.select("symbol", "quote.t", "quote.c")
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_hourly_bars_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly OHLC bars for the captured quotes."""
    return HourlyBars.backfill(spark, data_dir)


def stream_price_alerts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price alerts for the captured quotes."""
    return PriceAlerts.backfill(spark, data_dir)
