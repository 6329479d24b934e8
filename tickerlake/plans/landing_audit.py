"""Landing folder audits: rejected records, shadowed records, schema drift and watchlist coverage."""

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.model.feeds import FEEDS, FINANCIALS, PRICE, PROFILE, TAG_KEY
from tickerlake.model.metrics import ANNUAL_METRICS, QUARTERLY_METRICS, SNAPSHOT_METRICS
from tickerlake.model.tables import DIM_COMPANY, FACT_PRICE
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.envelopes import (
    parse_files,
    record_reject_reason,
    symbol_count,
    explode_records,
)
from tickerlake.operators.totals import Aggregate, with_group_aggregates
from tickerlake.sources.captures import read_capture
from tickerlake.sources.quarantine import set_aside
from tickerlake.workspace import generate_shared_path, stored_copy

# Maps each record section that populates a table to its (feed, JSON path, declared fields).
SECTIONS = {
    "price": (
        PRICE,
        "$.metrics",
        [name for name in FACT_PRICE.columns if name != "symbol"],
    ),
    "company_info": (
        PROFILE,
        "$.metrics",
        [name for name in DIM_COMPANY.columns if name != "symbol"],
    ),
    "snapshot": (FINANCIALS, "$.metrics.metric", SNAPSHOT_METRICS),
    "quarterly": (FINANCIALS, "$.metrics.series.quarterly", QUARTERLY_METRICS),
    "annual": (FINANCIALS, "$.metrics.series.annual", ANNUAL_METRICS),
}


def parse_landed_items(files: DataFrame) -> DataFrame:
    """Parse files in one pass into a row per `record`, plus a `content` row per misnamed or unparseable file.

    `reason` is null if and only if the row is a record that can be expanded into table rows.
    """
    parsed = parse_files(files).withColumn(
        "content", F.expr("IF(envelope IS NULL, content, NULL)")
    )
    items = parsed.filter("envelope IS NULL OR size(envelope) > 0").selectExpr(
        "file_name",
        "feed",
        "chunk",
        "content",
        "explode_outer(envelope) AS (symbol, record)",
    )
    reason = (
        F.when(F.isnull("feed"), "bad_name")
        .when(F.isnull("symbol"), "bad_file")
        .otherwise(record_reject_reason())
    )
    return with_computed_once(
        items.filter(f"symbol IS DISTINCT FROM '{TAG_KEY}'"), reason.alias("reason")
    )


def get_landing_rejects(items: DataFrame) -> DataFrame:
    """Return the rejected rows from `parse_landed_items`, each with its payload."""
    return items.filter("reason IS NOT NULL").selectExpr(
        "file_name",
        "symbol",
        "feed",
        "reason",
        "coalesce(content, to_json(record)) AS payload",
    )


def quarantine_landing_rejects(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Quarantine files and records that can't be expanded into rows, and return them without their payloads."""
    return set_aside(
        get_landing_rejects(parse_landed_items(files)), quarantine_dir, "landed_records"
    ).drop("payload")


def find_shadowed_records(files: DataFrame) -> DataFrame:
    """Return records shadowed by a lower-numbered file with the same feed and symbol.

    A file is obsolete if all of its records are shadowed.
    """
    parsed = parse_files(files).withColumn("symbols", symbol_count())
    records = stored_copy(
        explode_records(parsed, "feed", "chunk", "file_name", "modified_at", "symbols")
    )
    first_file = Aggregate(F.min, F.struct("chunk", "file_name", "modified_at"))
    shadowed = with_group_aggregates(
        records, ["feed", "symbol"], ["chunk"], {"winner": first_file}
    ).filter("chunk > winner.chunk")
    return shadowed.selectExpr(
        "file_name",
        "symbol",
        "feed",
        "winner.file_name AS winning_file",
        "modified_at < winner.modified_at AS is_older",
        "count(*) OVER (PARTITION BY file_name) = symbols AS file_obsolete",
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Count the occurrences of each field per section and report whether the warehouse schema declares it."""
    feeds = sorted({feed for feed, _, _ in SECTIONS.values()})
    records = explode_records(
        parse_files(files).filter(F.col("feed").isin(feeds)), "feed"
    )
    section_maps = [
        F.when(
            F.col("feed") == feed,
            F.try_variant_get("record", path, "map<string,variant>"),
        )
        for feed, path, _ in SECTIONS.values()
    ]
    section_names = F.lit(list(SECTIONS))
    observed_fields = (
        records.select(
            F.explode(F.map_from_arrays(section_names, F.array(*section_maps))).alias(
                "section", "fields"
            )
        )
        .selectExpr("section", "explode(fields) AS (field, value)")
        .selectExpr(
            "section", "field", "false AS declared", "is_variant_null(value) AS is_null"
        )
    )
    field_lists = F.array(*[F.lit(list(fields)) for _, _, fields in SECTIONS.values()])
    declared_fields = files.sparkSession.tvf.explode(
        F.map_from_arrays(section_names, field_lists)
    ).selectExpr(
        "key AS section",
        "explode(value) AS field",
        "true AS declared",
        "false AS is_null",
    )
    return (
        observed_fields.unionByName(declared_fields)
        .groupBy("section", "field")
        .agg(
            F.expr("count_if(NOT declared) AS records"),
            F.expr("count_if(is_null) AS null_values"),
            F.expr(
                "IF(every(declared), 'unseen', IF(any(declared), 'ok', 'undeclared')) AS status"
            ),
        )
    )


def compute_watchlist_coverage(files: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Count the landed files that contain each watchlist symbol, per feed.

    If there are none, `suggestion` is a landed symbol that differs only in ASCII case and surrounding spaces.
    """
    normalized_symbol = F.translate(
        F.trim("symbol"), string.ascii_uppercase, string.ascii_lowercase
    ).alias("spelling")
    file_counts = (
        explode_records(parse_files(files), "feed")
        .groupBy("feed", "symbol")
        .agg(F.count("*").alias("files"))
    )
    suggestions = file_counts.groupBy("feed", normalized_symbol).agg(
        F.min("symbol").alias("suggestion")
    )
    entry_counts = (
        watchlist.filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(F.count("*").alias("entries"))
    )
    return (
        entry_counts.select(
            "*", normalized_symbol, F.explode(F.lit(list(FEEDS))).alias("feed")
        )
        .join(file_counts, ["feed", "symbol"], "left")
        .join(suggestions, ["feed", "spelling"], "left")
        .selectExpr(
            "symbol",
            "feed",
            "entries",
            "coalesce(files, 0) AS files",
            "IF(files IS NULL, suggestion, NULL) AS suggestion",
        )
    )


def rejected_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the landed files and records that can't be expanded into rows."""
    files = read_capture(spark, data_dir, "landed_files")
    return quarantine_landing_rejects(files, generate_shared_path(spark, "quarantine"))


def shadowed_records_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records shadowed by a lower-numbered chunk."""
    return find_shadowed_records(read_capture(spark, data_dir, "landed_files"))


def payload_schema_drift_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields in landed payloads with the declared columns."""
    return detect_schema_drift(read_capture(spark, data_dir, "landed_files"))


def watchlist_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which feeds have landed data for each watchlist symbol."""
    files = read_capture(spark, data_dir, "landed_files")
    return compute_watchlist_coverage(files, read_capture(spark, data_dir, "watchlist"))
