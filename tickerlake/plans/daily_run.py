"""End-to-end pipeline: producer, consumer, batch job and warehouse load."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.model.feeds import MAX_MESSAGE_BYTES
from tickerlake.plans.producer import publish
from tickerlake.plans.refresh import ExportOptions, export_datasets
from tickerlake.plans.star_reports import build_watchlist_summary
from tickerlake.plans.warehouse import Warehouse, generate_database_name
from tickerlake.sources.captures import read_capture
from tickerlake.sources.stored import Layout
from tickerlake.sources.topics import FolderTopic
from tickerlake.streaming.consumer import Consumer
from tickerlake.workspace import generate_shared_path


@dataclass(frozen=True)
class RunSettings:
    """Settings for all stages. All output is written under `folder`.

    Each `run` number has its own topic and landing zone, so stale chunks from earlier captures are never read. Reuse
    the number to resume an interrupted run, and use a new one for a new capture.
    """

    folder: str
    run: int
    database: str = "market"
    max_message_bytes: int = MAX_MESSAGE_BYTES
    files_per_batch: int = 1000
    strict: bool = False
    layout: Layout = Layout()
    exports: ExportOptions = ExportOptions()


def run_all(
    responses: DataFrame, watchlist: DataFrame, settings: RunSettings
) -> Warehouse:
    """Load captured API responses into the warehouse. Every stage is idempotent, so an interrupted run can be rerun."""
    spark = responses.sparkSession
    run_dir = f"{settings.folder}/runs/{settings.run}"
    quarantine_dir = f"{run_dir}/quarantine"
    exports_dir = f"{settings.folder}/exports"

    topic = FolderTopic(f"{run_dir}/topic", settings.files_per_batch)
    max_bytes = settings.max_message_bytes
    publish(
        responses,
        watchlist,
        topic,
        quarantine_dir,
        max_bytes,
        run=settings.run,
        strict=settings.strict,
    )

    consumer = Consumer(spark, run_dir, settings.layout)
    consumer.drain(topic.stream(spark))

    export_datasets(
        consumer.files(), watchlist, exports_dir, quarantine_dir, settings.exports
    )

    warehouse = Warehouse(spark, f"{settings.folder}/warehouse", settings.database)
    warehouse.load(exports_dir)
    return warehouse


def responses_to_warehouse_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the captured API responses, and summarize the warehouse per watchlist symbol."""
    settings = RunSettings(
        folder=generate_shared_path(spark, "daily-run"),
        run=1,
        database=generate_database_name(),
        layout=Layout.for_capture(spark, data_dir, "api_responses"),
    )
    watchlist = read_capture(spark, data_dir, "watchlist")
    warehouse = run_all(
        read_capture(spark, data_dir, "api_responses"), watchlist, settings
    )
    return build_watchlist_summary(warehouse.tables(), watchlist)
