"""Run the equity-feed jobs. Paths can be URIs on any file system that Spark supports."""

import argparse
import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerlake.catalog import discover_queries
from tickerlake.model.feeds import FEEDS, MAX_MESSAGE_BYTES
from tickerlake.plans.daily_run import RunSettings, run_all
from tickerlake.plans.histories import FinancialHistory, NewsArchive, PriceHistory
from tickerlake.plans.producer import publish
from tickerlake.plans.profile_history import ProfileHistory
from tickerlake.plans.refresh import (
    ExportOptions,
    export_all_fields,
    export_datasets,
    summarize_exports,
)
from tickerlake.plans.warehouse import Warehouse, build_load_report
from tickerlake.session import build_session
from tickerlake.sources.captures import read_table, read_watchlist
from tickerlake.sources.landing import read_landing_folder
from tickerlake.sources.stored import Layout
from tickerlake.sources.topics import FolderTopic, KafkaTopic, Topic
from tickerlake.streaming.articles import NewArticles, NewsBursts, NewsOnBigMoves
from tickerlake.streaming.consumer import Consumer, FeedCounts
from tickerlake.streaming.job import StreamJob
from tickerlake.streaming.live_tables import LiveWarehouse, QuoteBoard
from tickerlake.streaming.quotes import HourlyBars, PriceAlerts

Arguments = argparse.Namespace

HISTORIES = {
    "prices": (PriceHistory, "quote_polls"),
    "news": (NewsArchive, "news_polls"),
    "financials": (FinancialHistory, "financial_polls"),
    "profiles": (ProfileHistory, "profile_polls"),
}
LIVE_TABLES = {"warehouse": LiveWarehouse, "quotes": QuoteBoard}
POLL_STREAMS = {
    "hourly-bars": HourlyBars,
    "price-alerts": PriceAlerts,
    "new-articles": NewArticles,
    "news-bursts": NewsBursts,
    "news-on-big-moves": NewsOnBigMoves,
}

_DATE_ARGUMENT = {"type": datetime.date.fromisoformat, "metavar": "DAY"}
_OPTIONS = {
    "--responses": {"required": True, "help": "Parquet table of captured API answers"},
    "--watchlist": {
        "required": True,
        "help": "Parquet table, or a .txt file with one symbol per line",
    },
    "--polls": {"required": True, "help": "Parquet table of polls"},
    "--data": {"required": True, "help": "folder that holds the captured tables"},
    "--topic": {"required": True, "help": "a folder, or kafka://SERVERS/NAME"},
    "--folder": {
        "required": True,
        "help": "where the job keeps its tables, quarantine and restart state",
    },
    "--landing": {"required": True, "help": "folder of message_<tag>.json files"},
    "--exports": {"required": True, "help": "folder of the eight exports"},
    "--warehouse": {"required": True, "help": "folder of the warehouse tables"},
    "--quarantine": {"required": True, "help": "where unusable input is set aside"},
    "--run": {
        "required": True,
        "type": int,
        "help": "higher for each new capture; repeat it to finish a stopped run",
    },
    "--from-consumer": {
        "action": "store_true",
        "help": "take --landing as the folder of the consume command",
    },
    "--outbox": {"help": "for a Kafka topic, the folder that records what was sent"},
    "--alias": {
        "nargs": 3,
        "action": "append",
        "default": [],
        "metavar": ("FEED", "FIELD", "NAME"),
        "help": "rename",
    },
    "--database": {
        "default": RunSettings.database,
        "help": "name under which SQL finds the tables",
    },
    "--max-bytes": {
        "type": int,
        "default": MAX_MESSAGE_BYTES,
        "help": "size limit of a message",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a failed response instead of setting it aside",
    },
    "--single-files": {
        "action": "store_true",
        "help": "write each export as one file; for small data only",
    },
    "--calendar-start": _DATE_ARGUMENT
    | {"default": ExportOptions.calendar_start, "help": "first day of dim_date"},
    "--calendar-end": _DATE_ARGUMENT
    | {"default": ExportOptions.calendar_end, "help": "last day of dim_date"},
    "--period": {
        "choices": ["day", "week", "month", "quarter"],
        "default": Layout.period,
        "help": "time partitions",
    },
    "--buckets": {"type": int, "default": Layout.buckets, "help": "symbol partitions"},
    "--checkpoint": {"help": "restart state, if it shouldn't lie in --folder"},
    "--follow": {
        "metavar": "INTERVAL",
        "help": "keep running at this pace, e.g. '5 seconds'; else stop when drained",
    },
    "--batch-limit": {
        "type": int,
        "default": 1000,
        "help": "files, or Kafka messages, per batch",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
_LAYOUT_FLAGS = ("--period", "--buckets")
_STREAM_FLAGS = ("--folder", "--checkpoint", "--follow", *_LAYOUT_FLAGS)
_EXPORT_FLAGS = ("--single-files", "--calendar-start", "--calendar-end")
_PUBLISH_FLAGS = ("--responses", "--watchlist", "--run", "--max-bytes", "--strict")


def open_topic(
    address: str, batch_limit: int = 1000, outbox: str | None = None
) -> Topic:
    if address.startswith("kafka://"):
        servers, _, topic_name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, topic_name, batch_limit, outbox)
    return FolderTopic(address, batch_limit)


def _layout(args: Arguments) -> Layout:
    return Layout(args.period, args.buckets)


def _build_export_options(args: Arguments) -> ExportOptions:
    return ExportOptions(args.calendar_start, args.calendar_end, args.single_files)


def _read_landing_inputs(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    files = (
        Consumer(spark, args.landing).files()
        if args.from_consumer
        else read_landing_folder(spark, args.landing)
    )
    return files, read_watchlist(spark, args.watchlist)


def _run_stream(
    spark: SparkSession, args: Arguments, job_cls: type[StreamJob], **job_kwargs
) -> None:
    job = job_cls(
        spark,
        args.folder,
        layout=_layout(args),
        checkpoint=args.checkpoint,
        **job_kwargs
    )
    if "topic" in args:
        streams = [open_topic(args.topic, args.batch_limit).stream(spark)]
    else:
        streams = job.input_streams(args.data)
    if args.follow:
        job.follow(*streams, every=args.follow).awaitTermination()
    else:
        job.drain(*streams)


def _publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Batch captured API responses into messages and publish them to a topic."""
    responses = read_table(spark, args.responses, "api_responses")
    watchlist = read_watchlist(spark, args.watchlist)
    topic = open_topic(args.topic, outbox=args.outbox)
    return publish(
        responses,
        watchlist,
        topic,
        args.quarantine,
        args.max_bytes,
        run=args.run,
        strict=args.strict,
    )


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Write the latest message for each category to the landing zone."""
    _run_stream(spark, args, Consumer)


def _monitor(spark: SparkSession, args: Arguments) -> None:
    """Count the topic's messages, records and bytes per feed and hour."""
    _run_stream(spark, args, FeedCounts)


def _live(spark: SparkSession, args: Arguments) -> None:
    """Stream updates from the topic directly into the warehouse tables or the quote board."""
    _run_stream(
        spark,
        args,
        LIVE_TABLES[args.name],
        watchlist=read_watchlist(spark, args.watchlist),
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the quote and news polls."""
    _run_stream(spark, args, POLL_STREAMS[args.name])


def _refresh(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild and export the eight datasets from messages in the landing zone."""
    export_datasets(
        *_read_landing_inputs(spark, args),
        args.exports,
        args.quarantine,
        _build_export_options(args)
    )
    return summarize_exports(spark, args.exports)


def _refresh_all_fields(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the feed datasets with a column for every source field."""
    aliases = {feed: {} for feed in FEEDS}
    for feed, field, alias in args.alias:
        aliases[feed][field] = alias
    return export_all_fields(
        *_read_landing_inputs(spark, args),
        args.exports,
        args.quarantine,
        aliases,
        args.single_files
    )


def _load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load the warehouse from the exports and validate its keys."""
    warehouse = Warehouse(spark, args.warehouse, args.database)
    warehouse.load(args.exports)
    return build_load_report(warehouse.tables())


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run the pipeline end to end: publish, consume, refresh and load."""
    settings = RunSettings(
        folder=args.folder,
        run=args.run,
        database=args.database,
        max_message_bytes=args.max_bytes,
        strict=args.strict,
        layout=_layout(args),
        exports=_build_export_options(args),
    )
    responses = read_table(spark, args.responses, "api_responses")
    watchlist = read_watchlist(spark, args.watchlist)
    return build_load_report(run_all(responses, watchlist, settings).tables())


def _sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a Spark SQL statement on a loaded warehouse."""
    Warehouse(spark, args.warehouse, args.database).attach()
    spark.catalog.setCurrentDatabase(args.database)
    return spark.sql(args.statement)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge polls into a history table."""
    history_cls, capture_name = HISTORIES[args.name]
    history = history_cls(spark, args.folder, _layout(args))
    history.catch_up(read_table(spark, args.polls, capture_name))
    return history.read()


def _report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a built-in query on a directory of captured tables."""
    return discover_queries()[args.name](spark, args.data)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tickerlake", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, action, *options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        subparser.set_defaults(action=action)
        return subparser

    topic_flags = ("--topic", "--batch-limit", *_STREAM_FLAGS)
    landing_flags = (
        "--landing",
        "--from-consumer",
        "--watchlist",
        "--exports",
        "--quarantine",
    )
    add_command(
        "publish",
        _publish,
        *_PUBLISH_FLAGS,
        "--topic",
        "--outbox",
        "--quarantine",
        "--output"
    )
    add_command("consume", _consume, *topic_flags)
    add_command("refresh", _refresh, *landing_flags, *_EXPORT_FLAGS, "--output")
    add_command(
        "refresh-all-fields",
        _refresh_all_fields,
        *landing_flags,
        "--alias",
        "--single-files",
        "--output"
    )
    add_command("load", _load, "--exports", "--warehouse", "--database", "--output")
    add_command(
        "run",
        _run,
        *_PUBLISH_FLAGS,
        "--folder",
        "--database",
        *_LAYOUT_FLAGS,
        *_EXPORT_FLAGS,
        "--output"
    )
    add_command("sql", _sql, "--warehouse", "--database", "--output").add_argument(
        "statement"
    )
    add_command("monitor", _monitor, *topic_flags)
    add_command("live", _live, "--watchlist", *topic_flags).add_argument(
        "name", choices=LIVE_TABLES
    )
    add_command("watch", _watch, "--data", *_STREAM_FLAGS).add_argument(
        "name", choices=POLL_STREAMS
    )
    add_command(
        "merge", _merge, "--polls", "--folder", *_LAYOUT_FLAGS, "--output"
    ).add_argument("name", choices=HISTORIES)
    add_command("report", _report, "--data", "--output").add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def run_command(spark: SparkSession, args: Arguments) -> None:
    result = args.action(spark, args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tickerlake").setLevel(logging.INFO)
    run_command(build_session(), args)
