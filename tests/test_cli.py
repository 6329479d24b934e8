"""End-to-end tests that run CLI commands in the order a user would."""

from tests.compare import assert_matches_sql
from tickerlake.analytics import prices_sql
from tickerlake.cli import build_parser, open_topic, run_command
from tickerlake.plans import histories_sql
from tickerlake.plans.producer_sql import PUBLISHED
from tickerlake.plans.star_sql import TABLES
from tickerlake.plans.warehouse import generate_database_name
from tickerlake.sources.captures import read_watchlist
from tickerlake.sources.topics import KafkaTopic
from tickerlake.streaming import results_sql
from tickerlake.streaming.consumer import FeedCounts
from tickerlake.streaming.live_tables import QuoteBoard
from tickerlake.streaming.quotes import PriceAlerts


def run(spark, command, *extra_args):
    run_command(
        spark.newSession(), build_parser().parse_args([*command.split(), *extra_args])
    )


def test_pipeline_stages_run_in_sequence(spark, small_data, tmp_path):
    watchlist = f"--watchlist {small_data}/watchlist.parquet"
    quarantine = f"--quarantine {tmp_path}/quarantine"
    topic = f"--topic {tmp_path}/topic"
    exports = f"--exports {tmp_path}/exports"
    warehouse = (
        f"--warehouse {tmp_path}/warehouse --database {generate_database_name()}"
    )

    run(
        spark,
        f"publish --responses {small_data}/api_responses.parquet {watchlist} {topic} {quarantine} --run 1",
    )
    run(spark, f"consume {topic} --folder {tmp_path}/consumer")
    run(
        spark,
        f"refresh --landing {tmp_path}/consumer --from-consumer {watchlist} {exports} {quarantine}",
    )
    run(spark, f"load {exports} {warehouse}")
    statement = "SELECT symbol, c, quarter FROM fact_price JOIN dim_date ON date = t"
    run(spark, f"sql {warehouse} --output {tmp_path}/answer", statement)

    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answer"),
        f"WITH {PUBLISHED}, {TABLES} {statement}",
        small_data,
    )


def test_report_merge_and_watch_commands(spark, small_data, tmp_path):
    run(spark, f"report max_drawdown --data {small_data} --output {tmp_path}/report")
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/report"), prices_sql.MAX_DRAWDOWN, small_data
    )

    polls = f"--polls {small_data}/profile_polls.parquet"
    run(
        spark,
        f"merge profiles {polls} --folder {tmp_path}/history --buckets 2 --output {tmp_path}/versions",
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/versions"),
        histories_sql.PROFILE_VERSIONS,
        small_data,
    )

    run(spark, f"watch price-alerts --data {small_data} --folder {tmp_path}/alerts")
    assert_matches_sql(
        PriceAlerts(spark, f"{tmp_path}/alerts").result(),
        results_sql.PRICE_ALERTS,
        small_data,
    )


def test_monitor_and_live_commands(spark, small_data, tmp_path):
    topic = f"--topic {small_data}/topic_messages.parquet"
    watchlist_path = f"{small_data}/watchlist.parquet"
    run(spark, f"monitor {topic} --folder {tmp_path}/counts")
    assert_matches_sql(
        FeedCounts(spark, f"{tmp_path}/counts").result(),
        results_sql.FEED_COUNTS,
        small_data,
    )

    run(
        spark,
        f"live quotes {topic} --watchlist {watchlist_path} --folder {tmp_path}/board",
    )
    board = QuoteBoard(
        spark, f"{tmp_path}/board", read_watchlist(spark, watchlist_path)
    )
    assert_matches_sql(board.result(), results_sql.QUOTE_BOARD, small_data)


def test_parses_kafka_urls_and_text_watchlists(spark, tmp_path):
    assert open_topic("kafka://a:9092,b:9092/feeds", 50) == KafkaTopic(
        "a:9092,b:9092", "feeds", 50
    )
    (tmp_path / "symbols.txt").write_text("AAA\n\nBb.B\n")
    assert read_watchlist(spark, str(tmp_path / "symbols.txt")).collect() == [
        ("AAA",),
        ("Bb.B",),
    ]
