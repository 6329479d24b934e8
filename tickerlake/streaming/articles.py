"""Streaming jobs over news polls, whose overlapping seven-day responses contain duplicate articles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import explode_articles
from tickerlake.functions.clock import DAY_SECONDS, epoch_day, is_valid_epoch
from tickerlake.operators.totals import Aggregate, with_group_aggregates
from tickerlake.sources.appended import AppendOnlyTable
from tickerlake.streaming.job import StreamJob
from tickerlake.workspace import cached

BIG_MOVE_PERCENT = 5

# Articles published around the same time have nearby ids, so a batch touches few id ranges.
_IDS_PER_RANGE = 1 << 16


def _extract_article_events(news: DataFrame) -> DataFrame:
    """Return `symbol`, `id`, `datetime` and UTC `day` for each article occurrence with an id and a valid timestamp."""
    articles = explode_articles(news, "id", "datetime").filter(
        F.col("id").isNotNull() & is_valid_epoch(F.col("datetime"))
    )
    return articles.select(
        "symbol", "id", "datetime", epoch_day(F.col("datetime")).alias("day")
    )


class NewArticles(StreamJob):
    """Deduplicates articles by symbol and id, keeping the first occurrence and ignoring later edits."""

    inputs = ("news_polls",)
    needs_order = True

    def open_tables(self) -> None:
        self.articles = AppendOnlyTable(
            self.spark,
            f"{self.folder}/articles",
            "symbol string, id bigint, first_seq bigint, first_seen timestamp, headline string, source string, "
            "delay_seconds bigint",
        )
        id_bucket = F.expr(f"pmod(id div {_IDS_PER_RANGE}, {self.layout.buckets})")
        self.seen = self.stored_table("seen", "symbol string, id bigint", id_bucket)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return explode_articles(stream, "id", "headline", "source", "datetime").filter(
            "id IS NOT NULL"
        )

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        first_occurrence = F.expr(
            "min(struct(seq, position, fetched_at, headline, source, datetime)) AS copy"
        )
        deduplicated = batch.groupBy("symbol", "id").agg(first_occurrence)
        new_articles = deduplicated.join(
            self.seen.read(self.seen.parts_of(batch)), ["symbol", "id"], "left_anti"
        ).selectExpr(
            "symbol",
            "id",
            "copy.seq AS first_seq",
            "copy.fetched_at AS first_seen",
            "copy.headline",
            "copy.source",
            "IF(copy.datetime > 0, try_subtract(unix_seconds(copy.fetched_at), copy.datetime), NULL) AS delay_seconds",
        )
        # Write articles first: once their keys are in `seen`, a replayed batch would drop them as duplicates.
        self.articles.append(new_articles, delivery_id)
        self.seen.upsert(
            self.articles.read(delivery_id).select("symbol", "id"), DataFrame.distinct
        )

    def result(self) -> DataFrame:
        return self.articles.read()


class NewsBursts(StreamJob):
    """Sessionizes each symbol's articles into bursts split by gaps of over a day. Late events can merge two bursts.

    Spark's session windows require a watermark, which would drop late events, and sort each symbol in a single task.
    Instead, each day's events, which always belong to the same burst, are pre-aggregated into one interval. Intervals
    are merged with the stored bursts, and only changed bursts are recounted from the stored events for their days.
    """

    inputs = ("news_polls",)

    def open_tables(self) -> None:
        self.events = self.stored_table(
            "events",
            "symbol string, id bigint, datetime bigint, day date",
            self.layout.by_period(F.col("day")),
        )
        self.bursts = self.stored_table(
            "bursts",
            "symbol string, opens bigint, closes bigint, articles bigint",
            self.layout.by_symbol(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _extract_article_events(stream)

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        self.events.upsert(batch, DataFrame.distinct)
        partitions = self.bursts.parts_of(batch)
        daily_intervals = batch.groupBy("symbol", "day").agg(
            F.min("datetime").alias("opens"), F.max("datetime").alias("closes")
        )
        intervals = self.bursts.read(partitions).unionByName(
            daily_intervals.drop("day"), allowMissingColumns=True
        )
        with cached(self._merged(intervals)) as bursts:
            recounted = self._counted(bursts.filter("articles IS NULL"))
            self.bursts.overwrite(
                partitions, bursts.filter("articles IS NOT NULL").unionByName(recounted)
            )

    @staticmethod
    def _merged(intervals: DataFrame) -> DataFrame:
        """Merge intervals at most one day apart. Only unchanged stored bursts keep their article count."""
        window_spec = "PARTITION BY symbol ORDER BY opens, closes"
        previous_max_end = f"max(closes) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        return (
            intervals.selectExpr(
                "*", f"opens - {previous_max_end} > {DAY_SECONDS} AS follows_silence"
            )
            .selectExpr("*", f"count_if(follows_silence) OVER ({window_spec}) AS burst")
            .groupBy("symbol", "burst")
            .agg(
                F.expr("min(opens) AS opens"),
                F.expr("max(closes) AS closes"),
                F.expr("IF(count(*) = 1, max(articles), NULL) AS articles"),
            )
            .drop("burst")
        )

    def _counted(self, bursts: DataFrame) -> DataFrame:
        burst_days = bursts.withColumn(
            "day",
            F.explode(
                F.sequence(epoch_day(F.col("opens")), epoch_day(F.col("closes")))
            ),
        )
        events = self.events.read(self.events.parts_of(burst_days)).join(
            burst_days, ["symbol", "day"]
        )
        return events.groupBy("symbol", "opens", "closes").agg(
            F.count_distinct("id").alias("articles")
        )

    def result(self) -> DataFrame:
        return self.bursts.read().selectExpr(
            "symbol",
            "timestamp_seconds(opens) AS burst_start",
            "timestamp_seconds(closes) AS burst_end",
            "articles",
        )


class NewsOnBigMoves(StreamJob):
    """Finds articles published on a day their symbol moved by 5% or more, regardless of arrival order.

    A stream-stream join would pair every article with every quote from the same day. Instead, both sides are stored
    partitioned by period, and matches are recomputed for the affected partitions after aggregating moves per day.
    """

    inputs = ("news_polls", "quote_polls")

    def open_tables(self) -> None:
        period = self.layout.by_period(F.col("day"))
        self.seen = self.stored_table(
            "seen",
            "symbol string, day date, id bigint, seq bigint, t bigint, abs_dp double",
            period,
        )
        self.matches = self.stored_table(
            "matches",
            "symbol string, id bigint, day date, big_moves bigint, first_move timestamp, max_abs_dp double",
            period,
        )

    def prepare(self, news: DataFrame, quotes: DataFrame) -> DataFrame:
        moves = quotes.filter(
            is_valid_epoch(F.col("t")) & (F.abs("dp") >= BIG_MOVE_PERCENT)
        ).select(
            "symbol",
            epoch_day(F.col("t")).alias("day"),
            "seq",
            "t",
            F.abs("dp").alias("abs_dp"),
        )
        return (
            _extract_article_events(news)
            .drop("datetime")
            .unionByName(moves, allowMissingColumns=True)
        )

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        self.seen.upsert(batch, DataFrame.distinct)
        partitions = self.seen.parts_of(batch)
        move_aggregates = {
            "big_moves": Aggregate(F.sum, F.expr("IF(seq IS NULL, NULL, 1)")),
            "first_move": Aggregate(F.min, F.timestamp_seconds("t")),
            "max_abs_dp": Aggregate(F.max, F.col("abs_dp")),
        }
        enriched = with_group_aggregates(
            self.seen.read(partitions), ["symbol", "day"], ["id"], move_aggregates
        )
        self.matches.overwrite(
            partitions,
            enriched.filter("id IS NOT NULL AND big_moves > 0").drop(
                "seq", "t", "abs_dp"
            ),
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_new_articles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each article per symbol in the captured polls."""
    return NewArticles.backfill(spark, data_dir)


def stream_news_bursts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the news bursts in the captured polls."""
    return NewsBursts.backfill(spark, data_dir)


def stream_news_on_big_moves_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the captured articles published on the day of a big price move."""
    return NewsOnBigMoves.backfill(spark, data_dir)
