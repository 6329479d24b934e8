"""History tables built by incremental upserts, complementing the star schema, which holds only the latest state.

Each stored row carries the state needed for later merges, and every merge uses only min and max aggregates.
Upserts are therefore idempotent and order-independent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import groupby
from operator import attrgetter, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import (
    explode_articles,
    explode_dated_points,
    explode_metric_series,
)
from tickerlake.functions.clock import epoch_day, is_valid_epoch, utc_day
from tickerlake.functions.hashing import content_digest
from tickerlake.model.feeds import QUOTE_VALUES
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.selection import keep_last
from tickerlake.sources.captures import read_capture
from tickerlake.sources.quarantine import quarantine_new_rejects
from tickerlake.sources.stored import Layout, StoredTable
from tickerlake.workspace import generate_shared_path


class History(ABC):
    """Base class for a history table stored under `folder` and updated by upserting polls."""

    schema: str
    # Key columns used to look up existing rows when the partition can't be derived from the key.
    find_by: tuple[str, ...] = ()
    reject_key: tuple[str, ...] = ("seq",)

    def __init__(self, spark: SparkSession, folder: str, layout: Layout = Layout()):
        self.table = StoredTable(
            spark, f"{folder}/table", self.schema, layout, self.partition(layout)
        )
        self.quarantine = f"{folder}/quarantine"

    @abstractmethod
    def partition(self, layout: Layout) -> Column:
        """Return the partition expression for stored rows."""

    @abstractmethod
    def changes(self, polls: DataFrame) -> DataFrame:
        """Return the valid poll records, converted to the table schema."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge any mix of existing and new rows into one row per key."""

    def rejects(self, polls: DataFrame) -> DataFrame | None:
        """Return the poll records to quarantine, or None if this history has no reject rules."""
        return None

    def read(self) -> DataFrame:
        return self.table.read()

    def apply(self, polls: DataFrame) -> None:
        """Upsert one increment atomically."""
        self._set_aside(polls)
        self._upsert(polls, {})

    def catch_up(self, polls: DataFrame) -> None:
        """Backfill polls in one increment per UTC quarter of `fetched_at`, resuming an interrupted run.

        Each commit records a digest of each day's polls. A day is reprocessed only if its digest has changed.
        """
        if increments := list(self._increments(polls)):
            self._set_aside(
                polls.filter(reduce(or_, [predicate for predicate, _ in increments]))
            )
        for predicate, commit_metadata in increments:
            self._upsert(polls.filter(predicate), commit_metadata)

    def _increments(
        self, polls: DataFrame
    ) -> Iterator[tuple[Column, Mapping[str, object]]]:
        """Yield, per quarter with changed days, a filter for those days and commit metadata marking them applied."""
        day = utc_day("fetched_at")
        daily_stats = polls.groupBy(day.alias("day")).agg(
            content_digest("seq").alias("digest"),
            F.unix_micros(F.min("fetched_at")).alias("earliest"),
            F.unix_micros(F.max("fetched_at")).alias("latest"),
        )
        daily_stats = daily_stats.selectExpr(
            "string(trunc(day, 'quarter')) AS quarter",
            "string(day) AS day",
            "* EXCEPT (day)",
        )
        for quarter, quarter_days in groupby(
            sorted(daily_stats.collect()), attrgetter("quarter")
        ):
            applied = self.table.notes.get(quarter, {})
            if changed := [
                row for row in quarter_days if applied.get(row.day) != row.digest
            ]:
                start, end = (
                    F.timestamp_micros(F.lit(micros))
                    for micros in (changed[0].earliest, changed[-1].latest)
                )
                in_range = F.col("fetched_at").between(start, end)
                digests = {row.day: row.digest for row in changed}
                yield (
                    in_range & day.cast("string").isin(*digests)
                    if applied
                    else in_range
                ), {quarter: applied | digests}

    def _set_aside(self, polls: DataFrame) -> None:
        if (rejects := self.rejects(polls)) is not None:
            quarantine_new_rejects(rejects, self.quarantine, "polls", self.reject_key)

    def _upsert(self, polls: DataFrame, commit_metadata: Mapping[str, object]) -> None:
        changes = self.changes(polls)
        self.table.upsert(
            changes,
            self.merge,
            commit_metadata,
            self.table.parts_of(changes, self.find_by),
        )


class PriceHistory(History):
    """The last quote received per symbol and day. An increment rewrites only the affected partitions."""

    schema = "symbol string, t date, seq bigint, " + ", ".join(
        f"{name} double" for name in QUOTE_VALUES
    )

    def partition(self, layout: Layout) -> Column:
        return layout.by_period(F.col("t"))

    def changes(self, polls: DataFrame) -> DataFrame:
        valid_polls = polls.filter(is_valid_epoch(F.col("t")))
        return valid_polls.select(
            "symbol", epoch_day(F.col("t")).alias("t"), "seq", *QUOTE_VALUES
        )

    def rejects(self, polls: DataFrame) -> DataFrame:
        return polls.filter(
            F.col("t").isNull() | ~is_valid_epoch(F.col("t"))
        ).withColumn("reason", F.lit("no_time"))

    def merge(self, df: DataFrame) -> DataFrame:
        return keep_last(df, ["symbol", "t"], "seq")


class NewsArchive(History):
    """The latest version of each article per symbol. Partitioned by first fetch, so old partitions rarely change."""

    schema = (
        "symbol string, id bigint, "
        "copy struct<seq:bigint,position:bigint,headline:string,summary:string,source:string,url:string,"
        "datetime:bigint>, "
        "first_fetched timestamp, last_fetched timestamp, least_headline string, greatest_headline string"
    )
    find_by = ("symbol", "id")
    reject_key = ("seq", "position")

    def partition(self, layout: Layout) -> Column:
        return layout.by_period(utc_day("first_fetched"))

    def changes(self, polls: DataFrame) -> DataFrame:
        articles = explode_articles(
            polls, "id", "headline", "summary", "source", "url", "datetime"
        )
        return articles.filter("id IS NOT NULL").selectExpr(
            "symbol",
            "id",
            "struct(seq, position, headline, summary, source, url, datetime) AS copy",
            "fetched_at AS first_fetched",
            "fetched_at AS last_fetched",
            "headline AS least_headline",
            "headline AS greatest_headline",
        )

    def rejects(self, polls: DataFrame) -> DataFrame:
        articles = polls.selectExpr(
            "seq", "symbol", "fetched_at", "posexplode(articles) AS (position, article)"
        )
        return articles.filter("article IS NOT NULL AND article.id IS NULL").withColumn(
            "reason", F.lit("no_id")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("symbol", "id").agg(
            F.max("copy").alias("copy"),
            F.min("first_fetched").alias("first_fetched"),
            F.max("last_fetched").alias("last_fetched"),
            F.min("least_headline").alias("least_headline"),
            F.max("greatest_headline").alias("greatest_headline"),
        )

    def read(self) -> DataFrame:
        epoch_seconds = F.col("copy.datetime")
        return self.table.read().select(
            "symbol",
            "id",
            "copy.headline",
            "copy.summary",
            "copy.source",
            "copy.url",
            F.when(
                is_valid_epoch(epoch_seconds), F.timestamp_seconds(epoch_seconds)
            ).alias("published"),
            "first_fetched",
            "last_fetched",
            F.expr("least_headline IS DISTINCT FROM greatest_headline AS edited"),
        )


class FinancialHistory(History):
    """The first and latest reported value of every metric, per symbol, frequency and period.

    Each poll contains a symbol's full history, so the table is partitioned by symbol rather than by time.
    """

    schema = (
        "symbol string, frequency string, metric string, period date, v double, last_seq bigint, "
        "first_v double, first_seq bigint, least_v double, greatest_v double"
    )
    key = ("symbol", "frequency", "metric", "period")

    def partition(self, layout: Layout) -> Column:
        return layout.by_symbol()

    def changes(self, polls: DataFrame) -> DataFrame:
        # Keep the first non-null value per period. Deduplicate within each array to avoid a shuffle.
        indexed_sql = "transform(points, (point, at) -> struct(point.period AS period, at, point.v AS v))"
        sorted_points = F.expr(
            f"sort_array(filter({indexed_sql}, point -> point.v IS NOT NULL)) AS sorted"
        )
        deduped_points = F.expr(
            "filter(sorted, (point, at) -> NOT point.period <=> get(sorted, at - 1).period) AS points"
        )
        series = with_computed_once(
            explode_metric_series(polls, "symbol", "seq"), sorted_points
        ).drop("points")
        series = with_computed_once(series, deduped_points).drop("sorted")
        return explode_dated_points(series).selectExpr(
            *self.key,
            "v",
            "seq AS last_seq",
            "v AS first_v",
            "seq AS first_seq",
            "v AS least_v",
            "v AS greatest_v",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.key).agg(
            F.max_by("v", "last_seq").alias("v"),
            F.max("last_seq").alias("last_seq"),
            F.min_by("first_v", "first_seq").alias("first_v"),
            F.min("first_seq").alias("first_seq"),
            F.min("least_v").alias("least_v"),
            F.max("greatest_v").alias("greatest_v"),
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self.key, "v", "last_seq", "first_v", "least_v < greatest_v AS restated"
        )


def _backfill_history(
    history_cls: type[History], spark: SparkSession, data_dir: str, capture: str
) -> DataFrame:
    history = history_cls(
        spark,
        generate_shared_path(spark, "history"),
        Layout.for_capture(spark, data_dir, capture),
    )
    history.catch_up(read_capture(spark, data_dir, capture))
    return history.read()


def merge_price_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the daily price history in quarterly increments and return it."""
    return _backfill_history(PriceHistory, spark, data_dir, "quote_polls")


def merge_news_archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the news archive in quarterly increments and return it."""
    return _backfill_history(NewsArchive, spark, data_dir, "news_polls")


def merge_financial_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the financial metric history in quarterly increments and return it."""
    return _backfill_history(FinancialHistory, spark, data_dir, "financial_polls")
