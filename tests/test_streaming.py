"""Streaming jobs over several batches, with redelivery, restarts and stops halfway through a batch."""

import json
from dataclasses import dataclass
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, assert_same_rows, fetch_sql_rows
from tests.faults import stopping_at
from tests.tables import make_arrow_table, envelope, utc_datetime, message, watchlist
from tickerlake.model.tables import FACT_NEWS, FEED_TABLES
from tickerlake.plans.star_reports_sql import WATCHLIST_SUMMARY
from tickerlake.sources.captures import read_capture, stream_capture
from tickerlake.sources.files import Folder
from tickerlake.sources.quarantine import read_quarantine
from tickerlake.sources.stored import Layout
from tickerlake.streaming import results_sql
from tickerlake.streaming.articles import NewArticles, NewsBursts, NewsOnBigMoves
from tickerlake.streaming.consumer import Consumer, FeedCounts
from tickerlake.streaming.live_tables import LiveWarehouse, QuoteBoard, WatchlistJob
from tickerlake.streaming.quotes import HourlyBars, PriceAlerts

LAYOUT = Layout("month", 3)

JOBS = {
    Consumer: results_sql.LANDING_ZONE,
    FeedCounts: results_sql.FEED_COUNTS,
    QuoteBoard: results_sql.QUOTE_BOARD,
    LiveWarehouse: results_sql.LIVE_WAREHOUSE_SUMMARY,
    HourlyBars: results_sql.HOURLY_BARS,
    PriceAlerts: results_sql.PRICE_ALERTS,
    NewArticles: results_sql.NEW_ARTICLES,
    NewsBursts: results_sql.NEWS_BURSTS,
    NewsOnBigMoves: results_sql.NEWS_ON_BIG_MOVES,
}


@dataclass
class StreamSourceDir:
    """A data folder that fills while a job reads it."""

    folder: Path
    files: int = 0

    def deliver(self, name, rows):
        path = self.folder / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        self.files += 1
        pq.write_table(make_arrow_table(name, rows), path / "_draft")
        (path / "_draft").rename(path / f"part-{self.files}.parquet")

    def stream(self, spark, name, files_per_batch=None):
        return stream_capture(spark, str(self.folder), name, files_per_batch)


@pytest.fixture
def inbox(tmp_path):
    return StreamSourceDir(tmp_path / "inbox")


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_batches_stops_and_redelivery_change_nothing(
    spark, awkward_data, inbox, tmp_path, job_type
):
    names, sql = job_type.inputs, JOBS[job_type]
    tables = generate_edge_case_tables()
    inputs = (
        [read_capture(spark, awkward_data, "watchlist")]
        if issubclass(job_type, WatchlistJob)
        else []
    )

    def deliver_third(third):
        for name in names:
            rows = sorted(
                tables[name], key=lambda row: row.get("seq", row.get("msg_offset"))
            )
            inbox.deliver(
                name, rows[third * len(rows) // 3 : (third + 1) * len(rows) // 3]
            )

    def restart():
        job = job_type(spark, str(tmp_path / "job"), *inputs, layout=LAYOUT)
        job.drain(*[inbox.stream(spark, name) for name in names])
        return job

    first, second, third = (0, 1, 2) if job_type.needs_order else (1, 2, 0)
    deliver_third(first)
    restart()

    deliver_third(second)
    for owner, step in [(Folder, "publish"), (job_type, "apply")]:
        with stopping_at(owner, step, afterwards=True), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            restart()

    deliver_third(third)
    deliver_third(first)
    job = restart()
    assert_matches_sql(job.result(), sql, awkward_data)
    assert not Path(job.checkpoint, "state").exists()

    if job_type is LiveWarehouse:
        for table in FEED_TABLES:
            expected = fetch_sql_rows(
                sql.replace(WATCHLIST_SUMMARY, f" FROM {table.name}"), awkward_data
            )
            assert_same_rows(job.tables()[table].collect(), expected)


def test_the_consumer_limits_batches_counts_messages_and_quarantines(
    spark, inbox, tmp_path
):
    inbox.deliver(
        "topic_messages", [message(5, envelope("price_1")), message(6, b"\xff")]
    )
    inbox.deliver(
        "topic_messages",
        [message(1, envelope("price_1", AAA={"c": 1})), message(2, "{}")],
    )
    inbox.deliver(
        "topic_messages",
        [message(3, envelope("../price_1")), message(4, envelope("news_2", AAA=[]))],
    )
    folder = tmp_path / "job"
    checkpoint = tmp_path / "state"
    Consumer(spark, str(folder), LAYOUT, str(checkpoint)).drain(
        inbox.stream(spark, "topic_messages", 1)
    )

    consumer = Consumer(spark, str(folder), LAYOUT, str(checkpoint))
    assert len(list(checkpoint.glob("commits/[0-9]"))) == 3
    assert consumer.consumed == 6
    assert sorted(
        consumer.result().select("category", "msg_offset", "symbols").collect()
    ) == [
        ("news_2", 4, 1),
        ("price_1", 5, 0),
    ]
    rejects = read_quarantine(spark, consumer.quarantine, "messages").select(
        "msg_offset", "reason"
    )
    assert dict(rejects.collect()) == {2: "no_tag", 3: "bad_tag", 6: "not_json_object"}


def test_a_following_consumer_picks_up_new_messages(spark, inbox, tmp_path):
    inbox.deliver("topic_messages", [message(1, envelope("price_1", AAA={"c": 1}))])
    consumer = Consumer(spark, str(tmp_path / "job"), LAYOUT)
    query = consumer.follow(
        inbox.stream(spark, "topic_messages"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        inbox.deliver("topic_messages", [message(2, envelope("price_1", AAA={"c": 2}))])
        query.processAllAvailable()
    finally:
        query.stop()
    assert json.loads(consumer.files().first().content)["AAA"]["metrics"] == {"c": 2}


def test_totals_count_nothing_twice_under_a_new_checkpoint(spark, inbox, tmp_path):
    inbox.deliver("topic_messages", [message(1, envelope("price_1"))])
    FeedCounts(spark, str(tmp_path / "job"), LAYOUT).drain(
        inbox.stream(spark, "topic_messages")
    )
    job = FeedCounts(
        spark, str(tmp_path / "job"), LAYOUT, checkpoint=str(tmp_path / "another")
    )
    job.drain(inbox.stream(spark, "topic_messages"))
    assert job.result().first().messages == 1


@pytest.mark.parametrize(
    ("job_type", "rows"),
    [(PriceAlerts, 450), (NewArticles, 120)],
    ids=["alerts", "articles"],
)
def test_a_backlog_is_committed_in_ordered_steps(
    spark, awkward_data, tmp_path, monkeypatch, job_type, rows
):
    def restart():
        job = job_type(spark, str(tmp_path), layout=LAYOUT)
        job.drain(*job.input_streams(awkward_data))
        return job

    monkeypatch.setattr(job_type, "rows_per_step", rows)
    with stopping_at(job_type, "apply", call=2), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        restart()
    assert (
        0
        < job_type(spark, str(tmp_path)).result().count()
        < len(fetch_sql_rows(JOBS[job_type], awkward_data))
    )

    monkeypatch.setattr(job_type, "rows_per_step", 10**6)
    assert_matches_sql(restart().result(), JOBS[job_type], awkward_data)


def test_a_newer_record_removes_rows_even_if_it_is_unusable(spark, inbox, tmp_path):
    job = LiveWarehouse(
        spark,
        str(tmp_path / "job"),
        watchlist(spark, "AAA", "BBB", "CCC"),
        layout=LAYOUT,
    )
    both = [{"id": 1}, {"id": 2}]
    for offset, metrics in enumerate(
        [{"AAA": both, "BBB": both, "CCC": both}, {"AAA": both[1:], "BBB": "no access"}]
    ):
        inbox.deliver(
            "topic_messages", [message(offset, envelope("news_1", **metrics))]
        )
        job.drain(inbox.stream(spark, "topic_messages"))
    assert sorted(job.tables()[FACT_NEWS].select("symbol", "id").collect()) == [
        ("AAA", 2),
        ("CCC", 1),
        ("CCC", 2),
    ]
    rejects = read_quarantine(spark, job.quarantine, "records").select(
        "symbol", "reason", "payload"
    )
    assert rejects.collect() == [
        ("BBB", "bad_metrics", '{"metrics":"no access","symbol":"BBB"}')
    ]


def test_the_board_reads_a_tag_that_is_written_with_escapes(spark, inbox, tmp_path):
    escaped = envelope("price_1", AAA={"c": 2}).replace("price_", "pric\\u0065_")
    inbox.deliver("topic_messages", [message(1, escaped)])
    job = QuoteBoard(
        spark, str(tmp_path / "job"), watchlist(spark, "AAA"), layout=LAYOUT
    )
    job.drain(inbox.stream(spark, "topic_messages"))
    assert job.result().select("symbol", "c").collect() == [("AAA", 2.0)]


def test_a_late_article_joins_two_bursts_across_partitions(spark, inbox, tmp_path):
    day = 86_400
    job = NewsBursts(spark, str(tmp_path / "job"), Layout("day", 2))

    def bursts_after(seq, *articles):
        listed = [{"id": article, "datetime": moment} for article, moment in articles]
        inbox.deliver(
            "news_polls",
            [
                {
                    "seq": seq,
                    "symbol": "AAA",
                    "fetched_at": utc_datetime(0),
                    "articles": listed,
                }
            ],
        )
        job.drain(inbox.stream(spark, "news_polls"))
        return sorted(
            job.result()
            .selectExpr("bigint(burst_start)", "bigint(burst_end)", "articles")
            .collect()
        )

    apart = [(day, day, 1), (3 * day, 3 * day, 1), (4 * day + 1, 4 * day + 1, 1)]
    assert bursts_after(1, (1, day), (1, 3 * day), (3, 4 * day + 1)) == apart
    assert bursts_after(2, (2, 2 * day)) == [(day, 3 * day, 2), apart[2]]
