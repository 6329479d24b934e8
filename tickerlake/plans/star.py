"""Build the warehouse tables from records.

A builder takes one `(symbol, record)` row per symbol, where `record` is a VARIANT. Each field is read as a string
and parsed independently, so a malformed value becomes null instead of dropping the row. The batch job and the
streaming warehouse share these builders.
"""

import datetime
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.clock import epoch_day
from tickerlake.functions.values import numeric, phone_number, real_date, whole_number
from tickerlake.functions.variants import is_non_empty_object, string_struct_type
from tickerlake.model import tables
from tickerlake.model.feeds import FINANCIALS, LISTING
from tickerlake.model.metrics import (
    ANNUAL_METRICS,
    QUARTERLY_METRICS,
    SNAPSHOT_DATES,
    SNAPSHOT_METRICS,
)
from tickerlake.model.tables import Table
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.discovery import collect_distinct_keys
from tickerlake.operators.envelopes import parse_files, explode_records
from tickerlake.operators.selection import keep_first, filter_by_watchlist
from tickerlake.operators.series import (
    POINTS_TYPE,
    SERIES_TYPE,
    align_by_period,
    align_by_position,
)
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import stored_copy

Tables = Mapping[Table, DataFrame]
FieldParser = Callable[[Column], Column]

_PARSERS_BY_TYPE: dict[str, FieldParser] = {
    "string": lambda text: text,
    "double": numeric,
    "bigint": whole_number,
    "date": real_date,
}
_PARSER_OVERRIDES: dict[tuple[Table, str], FieldParser] = {
    (tables.DIM_COMPANY, "phone"): phone_number,
    (tables.FACT_PRICE, "t"): lambda text: epoch_day(whole_number(text)),
    (tables.FACT_NEWS, "datetime"): lambda text: epoch_day(whole_number(text)),
    (tables.FACT_NEWS, "summary"): lambda text: F.replace(text, F.lit(","), F.lit(";")),
}

# JSON path to each table's fields within a record.
FIELD_PATHS = {
    tables.STOCK_INFO: "$",
    tables.DIM_COMPANY: "$.metrics",
    tables.FACT_PRICE: "$.metrics",
    tables.FACT_NEWS: "$.metrics",
    tables.FACT_SNAPSHOT: "$.metrics.metric",
    tables.FACT_QUARTERLY: "$.metrics.series.quarterly",
    tables.FACT_YEARLY: "$.metrics.series.annual",
}
SERIES_GRAINS = {tables.FACT_QUARTERLY: "quarter", tables.FACT_YEARLY: "year"}


def filter_in_scope(records: DataFrame, feed: str, watchlist: DataFrame) -> DataFrame:
    """Filter records to watchlist symbols, except for the listing feed, which keeps every security."""
    return records if feed == LISTING else filter_by_watchlist(records, watchlist)


def get_current_records(records: DataFrame) -> DataFrame:
    """Deduplicate by symbol, keeping the lowest-numbered chunk. Higher chunks may be stale files from an older run."""
    return keep_first(
        records.select("symbol", "chunk", "record"), ["symbol"], "chunk"
    ).drop("chunk")


def landed_records(files: DataFrame, feed: str, watchlist: DataFrame) -> DataFrame:
    """Return a feed's current, in-scope records, parsing only that feed's files."""
    records = explode_records(
        parse_files(files, feed).filter(F.col("feed") == feed), "chunk"
    )
    return filter_in_scope(get_current_records(records), feed, watchlist)


def parse_field(table: Table, col_name: str, text: Column) -> Column:
    """Parse a raw string field into the value of a table's declared column."""
    return _PARSER_OVERRIDES.get(
        (table, col_name), _PARSERS_BY_TYPE[table.columns[col_name]]
    )(text)


def _conform_to_schema(
    df: DataFrame, table: Table, unchanged: Sequence[str] = ()
) -> DataFrame:
    """Convert `symbol` and the `fields` struct of strings to the table's column order and types."""
    raw_cols = {
        name: F.col(name if name == "symbol" else f"fields.{name}")
        for name in table.columns
    }
    parsed_cols = [
        text if name in unchanged else parse_field(table, name, text)
        for name, text in raw_cols.items()
    ]
    return df.select(*parsed_cols).toDF(*table.columns)


def _extract_object_rows(records: DataFrame, table: Table) -> DataFrame:
    """Return one row per record that has a non-empty object at the table's field path."""
    path = FIELD_PATHS[table]
    fields = F.try_variant_get("record", path, string_struct_type(table.columns)).alias(
        "fields"
    )
    return _conform_to_schema(
        with_computed_once(records.filter(is_non_empty_object("record", path)), fields),
        table,
    )


def stock_info(records: DataFrame) -> DataFrame:
    """Return one row per listed security."""
    return _extract_object_rows(records, tables.STOCK_INFO)


def dim_company_info(records: DataFrame) -> DataFrame:
    """Return one row per company profile."""
    return _extract_object_rows(records, tables.DIM_COMPANY)


def fact_price(records: DataFrame) -> DataFrame:
    """Return one row per quote, with its timestamp converted to a UTC date."""
    return _extract_object_rows(records, tables.FACT_PRICE)


def fact_news(records: DataFrame, replace_commas: bool = True) -> DataFrame:
    """Return one row per symbol and article, keeping duplicates. Commas in summaries become semicolons by default."""
    table = tables.FACT_NEWS
    articles = F.try_variant_get(
        "record", FIELD_PATHS[table], f"array<{string_struct_type(table.columns)}>"
    )
    exploded = records.select("symbol", F.explode(articles).alias("fields")).filter(
        "fields IS NOT NULL"
    )
    return _conform_to_schema(
        exploded, table, unchanged=[] if replace_commas else ["summary"]
    )


def fact_basic_financial(records: DataFrame) -> DataFrame:
    """Return one row per non-empty metric snapshot. Missing metrics are null."""
    snapshots = with_computed_once(
        records,
        F.try_variant_get(
            "record", FIELD_PATHS[tables.FACT_SNAPSHOT], "map<string,string>"
        ).alias("texts"),
    )
    # Parse the whole map in one expression. One per column would generate too much code to compile efficiently.
    numeric_map = F.transform_values("texts", lambda _, text: numeric(text)).alias(
        "numbers"
    )
    metric_cols = [
        (
            real_date(F.col("texts")[metric])
            if metric in SNAPSHOT_DATES
            else F.expr(f"numbers['{metric}']")
        )
        for metric in SNAPSHOT_METRICS
    ]
    parsed = with_computed_once(snapshots.filter("size(texts) > 0"), numeric_map)
    return parsed.select("symbol", *metric_cols).toDF(*tables.FACT_SNAPSHOT.columns)


def fact_quarterly_financial(
    records: DataFrame, align: Callable[..., DataFrame] = align_by_period
) -> DataFrame:
    """Return one row per symbol and calendar quarter."""
    return align(
        extract_series(records, tables.FACT_QUARTERLY), QUARTERLY_METRICS, "quarter"
    )


def fact_yearly_financial(
    records: DataFrame, align: Callable[..., DataFrame] = align_by_period
) -> DataFrame:
    """Return one row per symbol and calendar year."""
    return align(extract_series(records, tables.FACT_YEARLY), ANNUAL_METRICS, "year")


def build_all_metrics_fact(records: DataFrame, frequency: str) -> DataFrame:
    """Build the `quarterly` or `annual` fact table with an extra column for each undeclared metric in the data."""
    table, declared = {
        "quarterly": (tables.FACT_QUARTERLY, QUARTERLY_METRICS),
        "annual": (tables.FACT_YEARLY, ANNUAL_METRICS),
    }[frequency]
    series = stored_copy(extract_series(records, table))
    undeclared = [
        name for name in collect_distinct_keys(series, "series") if name not in declared
    ]
    return align_by_period(
        series.repartition("symbol"), [*declared, *undeclared], SERIES_GRAINS[table]
    )


def extract_series(
    records: DataFrame, table: Table, metrics: Sequence[str] | None = None
) -> DataFrame:
    """Extract `symbol` and the `series` map for the quarterly or yearly fact table, limited to `metrics` if given."""
    if metrics is None:
        series = F.try_variant_get("record", FIELD_PATHS[table], SERIES_TYPE)
    else:
        point_arrays = [
            F.try_variant_get("record", f'{FIELD_PATHS[table]}["{name}"]', POINTS_TYPE)
            for name in metrics
        ]
        series = F.map_from_arrays(F.lit(list(metrics)), F.array(*point_arrays))
    return with_computed_once(records, series.alias("series")).select(
        "symbol", "series"
    )


def dim_date(
    spark: SparkSession,
    start: datetime.date = tables.CALENDAR_START,
    end: datetime.date = tables.CALENDAR_END,
) -> DataFrame:
    """Return one row per day from `start` to `end` inclusive. Sunday is weekday 1; week numbers follow ISO 8601."""
    days = spark.range(0, (end - start).days + 1, numPartitions=1)
    return days.select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date")
    ).selectExpr(
        "date",
        "bigint(year(date)) AS year",
        "bigint(month(date)) AS month",
        "bigint(day(date)) AS day",
        "bigint(dayofweek(date)) AS day_of_week",
        "bigint(weekofyear(date)) AS week_of_year",
        "bigint(quarter(date)) AS quarter",
    )


BUILDERS: dict[Table, Callable[[DataFrame], DataFrame]] = {
    tables.FACT_QUARTERLY: fact_quarterly_financial,
    tables.FACT_YEARLY: fact_yearly_financial,
    tables.FACT_SNAPSHOT: fact_basic_financial,
    tables.FACT_PRICE: fact_price,
    tables.FACT_NEWS: fact_news,
    tables.DIM_COMPANY: dim_company_info,
    tables.STOCK_INFO: stock_info,
}


def build_tables(
    files: DataFrame,
    watchlist: DataFrame,
    target_tables: Sequence[Table] = tables.ALL_TABLES,
) -> Tables:
    """Build the requested warehouse tables as lazy DataFrames over the landed files."""
    records_by_feed = {
        feed: landed_records(files, feed, watchlist)
        for feed in {table.feed for table in target_tables}
        if feed
    }
    return {
        table: (
            BUILDERS[table](records_by_feed[table.feed])
            if table.feed
            else dim_date(files.sparkSession)
        )
        for table in target_tables
    }


def build_captured_tables(
    spark: SparkSession, data_dir: str, target_tables: Sequence[Table]
) -> Tables:
    """Run `build_tables` on the captured landed files and watchlist."""
    files = read_capture(spark, data_dir, "landed_files")
    return build_tables(
        files, read_capture(spark, data_dir, "watchlist"), target_tables
    )


def read_captured_records(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    files = read_capture(spark, data_dir, "landed_files")
    return landed_records(files, feed, read_capture(spark, data_dir, "watchlist"))


def preview_listing(listing: DataFrame, num_rows: int) -> DataFrame:
    """Return the first `num_rows` securities ordered by symbol, numbered from 1."""
    top_n = (
        listing.orderBy("symbol")
        .limit(num_rows)
        .selectExpr("sort_array(collect_list(struct(*))) AS securities")
    )
    numbered = top_n.selectExpr("posexplode(securities) AS (index, security)")
    return numbered.selectExpr("index + 1L AS position", "security.*")


def stock_info_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed securities."""
    return stock_info(read_captured_records(spark, data_dir, LISTING))


def stock_info_first_51_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 51 listed securities ordered by symbol."""
    return preview_listing(stock_info_query(spark, data_dir), 51)


def dim_company_info_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the company dimension."""
    return dim_company_info(
        read_captured_records(spark, data_dir, tables.DIM_COMPANY.feed)
    )


def fact_price_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the price fact table."""
    return fact_price(read_captured_records(spark, data_dir, tables.FACT_PRICE.feed))


def fact_news_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the news fact table."""
    return fact_news(read_captured_records(spark, data_dir, tables.FACT_NEWS.feed))


def fact_basic_financial_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the metric snapshot fact table."""
    return fact_basic_financial(read_captured_records(spark, data_dir, FINANCIALS))


def fact_quarterly_financial_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly fact table."""
    return fact_quarterly_financial(read_captured_records(spark, data_dir, FINANCIALS))


def fact_yearly_financial_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly fact table."""
    return fact_yearly_financial(read_captured_records(spark, data_dir, FINANCIALS))


def quarterly_all_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quarterly fact table with extra columns for undeclared metrics."""
    return build_all_metrics_fact(
        read_captured_records(spark, data_dir, FINANCIALS), "quarterly"
    )


def quarterly_financial_positional_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Build the quarterly fact table using the legacy alignment by array position."""
    return fact_quarterly_financial(
        read_captured_records(spark, data_dir, FINANCIALS), align_by_position
    )


def yearly_financial_positional_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the yearly fact table using the legacy alignment by array position."""
    return fact_yearly_financial(
        read_captured_records(spark, data_dir, FINANCIALS), align_by_position
    )
