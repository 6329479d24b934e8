"""Batch job that rebuilds all eight datasets from the landed messages and exports them."""

import datetime
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.functions.values import numeric
from tickerlake.model.feeds import LISTING, PROFILE
from tickerlake.model.tables import (
    ALL_TABLES,
    CALENDAR_END,
    CALENDAR_START,
    FEED_TABLES,
    Table,
)
from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.selection import union_all, get_watched_symbols
from tickerlake.plans.all_fields import with_all_fields
from tickerlake.plans.landing_audit import parse_landed_items, get_landing_rejects
from tickerlake.plans.star import BUILDERS, dim_date, get_current_records
from tickerlake.session import briefly_set
from tickerlake.sources.captures import read_capture
from tickerlake.sources.exports import read_export, write_export
from tickerlake.sources.landing import read_landing_folder, write_landing_folder
from tickerlake.sources.quarantine import set_aside
from tickerlake.workspace import generate_shared_path, run_concurrently, stored_copy

Builder = Callable[[DataFrame, Table], DataFrame]


@dataclass(frozen=True)
class ExportOptions:
    """The range of the date dimension, and whether to write each dataset as a single file (for small data only)."""

    calendar_start: datetime.date = CALENDAR_START
    calendar_end: datetime.date = CALENDAR_END
    single_files: bool = False


def refresh_exports(
    landing_dir: str,
    watchlist: DataFrame,
    export_dir: str,
    quarantine_dir: str,
    options: ExportOptions = ExportOptions(),
) -> DataFrame:
    """Export all datasets from a landing directory and return the summary from `summarize_exports`."""
    spark = watchlist.sparkSession
    export_datasets(
        read_landing_folder(spark, landing_dir),
        watchlist,
        export_dir,
        quarantine_dir,
        options,
    )
    return summarize_exports(spark, export_dir)


def refresh_all_fields(
    landing_dir: str,
    watchlist: DataFrame,
    export_dir: str,
    quarantine_dir: str,
    aliases: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Run `export_all_fields` on the files in a landing directory."""
    files = read_landing_folder(watchlist.sparkSession, landing_dir)
    return export_all_fields(files, watchlist, export_dir, quarantine_dir, aliases)


def export_datasets(
    files: DataFrame,
    watchlist: DataFrame,
    export_dir: str,
    quarantine_dir: str,
    options: ExportOptions = ExportOptions(),
) -> None:
    """Overwrite the eight datasets under `export_dir`, parsing each input file only once.

    Invalid files and records are quarantined and do not fail the job.
    """

    def build_table(items: DataFrame, table: Table) -> DataFrame:
        if table.feed:
            return BUILDERS[table](get_feed_records(items, table.feed))
        return dim_date(
            files.sparkSession, options.calendar_start, options.calendar_end
        )

    _export_tables(
        materialize_items(files, watchlist),
        ALL_TABLES,
        build_table,
        export_dir,
        quarantine_dir,
        options.single_files,
    )


def export_all_fields(
    files: DataFrame,
    watchlist: DataFrame,
    export_dir: str,
    quarantine_dir: str,
    aliases: Mapping[str, Mapping[str, str]],
    single_files: bool = False,
) -> DataFrame:
    """Export like `export_datasets`, but with a column for every source field and without the date dimension.

    `aliases` renames fields per feed. Returns a profile of every column, computed by reading the exports back.
    """

    def build_table(items: DataFrame, table: Table) -> DataFrame:
        return with_all_fields(
            get_feed_records(items, table.feed), table, aliases.get(table.feed, {})
        )

    schemas = _export_tables(
        materialize_items(files, watchlist),
        FEED_TABLES,
        build_table,
        export_dir,
        quarantine_dir,
        single_files,
    )
    return union_all(
        _profile_export(files.sparkSession, export_dir, table, schema)
        for table, schema in schemas.items()
    )


def materialize_items(files: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Materialize the `parse_landed_items` rows needed by a table or the quarantine, partitioned by feed."""
    watched_symbols = get_watched_symbols(watchlist).withColumn("watched", F.lit(True))
    items = lookup_join(
        parse_landed_items(files), watched_symbols, ["symbol"], ["file_name"]
    )
    # Records are read in full, so shredding them into hundreds of Parquet columns would only add overhead.
    with briefly_set(
        files.sparkSession, {"spark.sql.variant.inferShreddingSchema": False}
    ):
        return stored_copy(
            items.filter(f"watched OR feed = '{LISTING}' OR reason IS NOT NULL"),
            partition_by=["feed"],
        )


def get_feed_records(items: DataFrame, feed: str) -> DataFrame:
    """Return a feed's current records from `materialize_items` output. Only the listing keeps unwatched symbols."""
    return get_current_records(
        items.filter(
            (F.col("feed") == feed) & (F.col("watched") | F.lit(feed == LISTING))
        )
    )


def _export_tables(
    items: DataFrame,
    tables: Sequence[Table],
    build_table: Builder,
    export_dir: str,
    quarantine_dir: str,
    single_files: bool,
) -> dict[Table, StructType]:
    def export_table(table: Table) -> StructType:
        df = build_table(items, table)
        write_export(
            df, f"{export_dir}/{table.export_name}", table.export_format, single_files
        )
        return df.schema

    tasks = [partial(export_table, table) for table in tables]
    tasks.append(
        partial(set_aside, get_landing_rejects(items), quarantine_dir, "landed_records")
    )
    return dict(zip(tables, run_concurrently(items.sparkSession, tasks)))


def _profile_export(
    spark: SparkSession, export_dir: str, table: Table, schema: StructType
) -> DataFrame:
    """Return the row count, non-null count and numeric min/max for each column of an export."""
    df = read_export(
        spark, f"{export_dir}/{table.export_name}", table.export_format, schema
    )
    temp_cols = [f"_{i}" for i in range(len(schema))]
    cells = df.toDF(*temp_cols).selectExpr(
        f"posexplode(array({', '.join(f'string({c})' for c in temp_cols)}))", "1 AS n"
    )
    # Add a placeholder row per column so that an empty export still reports all its columns.
    placeholders = spark.range(len(schema), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    return (
        cells.union(placeholders)
        .withColumn("number", numeric(F.col("col")))
        .groupBy("pos")
        .agg(F.sum("n"), F.count("col"), F.min("number"), F.max("number"))
        .toDF("pos", "row_count", "filled", "min_value", "max_value")
        .select(
            F.lit(table.export_name).alias("dataset"),
            F.lit(schema.names)[F.col("pos")].alias("column_name"),
            (F.col("pos") < len(table.columns)).alias("declared"),
            F.expr("* EXCEPT (pos)"),
        )
    )


def read_dataset(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read an exported dataset using its table's schema."""
    return read_export(
        spark, f"{export_dir}/{table.export_name}", table.export_format, table.schema
    )


def summarize_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Return each dataset's row count, distinct symbol count and date range, computed from the exported files."""
    return union_all(
        read_dataset(spark, export_dir, table).selectExpr(
            f"'{table.export_name}' AS dataset",
            f"'{table.export_format}' AS format",
            "count(*) AS row_count",
            f"{'count(DISTINCT symbol)' if 'symbol' in table.columns else 'bigint(NULL)'} AS symbols",
            f"min({table.date_key or 'date(NULL)'}) AS first_date",
            f"max({table.date_key or 'date(NULL)'}) AS last_date",
        )
        for table in ALL_TABLES
    )


def _restore_capture(
    spark: SparkSession, data_dir: str
) -> tuple[str, DataFrame, str, str]:
    """Restore the captured files and return their landing path, the watchlist, and new export and quarantine paths."""
    base_dir = generate_shared_path(spark, "refresh")
    write_landing_folder(
        read_capture(spark, data_dir, "landed_files"), f"{base_dir}/landing"
    )
    return (
        f"{base_dir}/landing",
        read_capture(spark, data_dir, "watchlist"),
        f"{base_dir}/exports",
        f"{base_dir}/quarantine",
    )


def refresh_exports_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the captured landing directory and run the batch job on it."""
    return refresh_exports(*_restore_capture(spark, data_dir))


def refresh_all_fields_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job without dropping any field, and profile every exported column."""
    return refresh_all_fields(
        *_restore_capture(spark, data_dir),
        aliases={PROFILE: {"staffTotal": "employees"}},
    )
