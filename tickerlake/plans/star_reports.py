"""Reports that join the star schema tables on their keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.model.tables import (
    DIM_COMPANY,
    DIM_DATE,
    FACT_NEWS,
    FACT_PRICE,
    FACT_QUARTERLY,
    FACT_SNAPSHOT,
    FACT_YEARLY,
    FACTS,
    STAR_TABLES,
    STOCK_INFO,
    Table,
)
from tickerlake.operators.keys import find_orphan_keys
from tickerlake.operators.selection import union_all, get_watched_symbols
from tickerlake.operators.series import align_by_period
from tickerlake.plans.star import (
    SERIES_GRAINS,
    Tables,
    read_captured_records,
    build_captured_tables,
    extract_series,
)

_DATED_FACTS = {
    "quarterly_rows": FACT_QUARTERLY,
    "yearly_rows": FACT_YEARLY,
    "price_rows": FACT_PRICE,
    "news_rows": FACT_NEWS,
}


def _join_by_symbol(df: DataFrame, *right_dfs: DataFrame) -> DataFrame:
    """Left join on `symbol`. Each input has one row per symbol, so the joins share a partitioning and have no skew."""
    for right_df in right_dfs:
        df = df.join(right_df, "symbol", "left")
    return df


def _summarize_earnings(fact_df: DataFrame, grain: str) -> DataFrame:
    """Return each symbol's row count (`<grain>_rows`), latest period with EPS (`<grain>`) and EPS (`<grain>_eps`)."""
    return fact_df.groupBy("symbol").agg(
        F.expr(f"count(*) AS {grain}_rows"),
        F.expr(f"max(period) FILTER (WHERE eps_v IS NOT NULL) AS {grain}"),
        F.expr(
            f"max_by(eps_v, period) FILTER (WHERE eps_v IS NOT NULL) AS {grain}_eps"
        ),
    )


def _count_news_rows(tables: Tables) -> DataFrame:
    return tables[FACT_NEWS].groupBy("symbol").agg(F.expr("count(*) AS news_rows"))


def build_company_overview(tables: Tables) -> DataFrame:
    """Return one row per metric snapshot, joined with the company's profile, quote, latest EPS and news count."""
    return _join_by_symbol(
        tables[FACT_SNAPSHOT].selectExpr(
            "symbol", "peTTM AS pe_ttm", "`52WeekHigh` AS high_52w"
        ),
        tables[DIM_COMPANY].select("symbol", "name", "industry"),
        tables[FACT_PRICE].select("symbol", "c"),
        _summarize_earnings(tables[FACT_QUARTERLY], "quarter"),
        _summarize_earnings(tables[FACT_YEARLY], "year"),
        _count_news_rows(tables),
    ).selectExpr(
        "symbol",
        "pe_ttm",
        "high_52w",
        "name",
        "industry",
        "c",
        "quarter",
        "quarter_eps",
        "year_eps",
        "coalesce(news_rows, 0) AS news_rows",
        "IF(c > 0 AND high_52w > 0, c / high_52w, NULL) AS share_of_high",
    )


def build_watchlist_summary(tables: Tables, watchlist: DataFrame) -> DataFrame:
    """Summarize the warehouse data for each watchlist symbol, as a quick load completeness check."""
    return _join_by_symbol(
        get_watched_symbols(watchlist),
        tables[STOCK_INFO].selectExpr("symbol", "true AS listed"),
        tables[DIM_COMPANY].select("symbol", "name"),
        tables[FACT_PRICE].select("symbol", "c", "t"),
        tables[FACT_SNAPSHOT].select("symbol", "peTTM"),
        _summarize_earnings(tables[FACT_QUARTERLY], "quarter"),
        _summarize_earnings(tables[FACT_YEARLY], "year"),
        _count_news_rows(tables),
    ).selectExpr(
        "symbol",
        "coalesce(listed, false) AS listed",
        "name",
        "c",
        "t",
        "peTTM AS pe_ttm",
        "quarter_eps AS latest_eps",
        "coalesce(quarter_rows, 0) AS quarterly_rows",
        "coalesce(year_rows, 0) AS yearly_rows",
        "coalesce(news_rows, 0) AS news_rows",
    )


def find_fact_orphans(tables: Tables, fact: Table) -> DataFrame:
    """Return a fact table's foreign key values that have no match in its parent table."""
    return find_orphan_keys(
        tables[fact], fact.foreign_key, tables[fact.parent], fact.parent.primary_key
    )


def find_foreign_key_orphans(tables: Tables) -> DataFrame:
    """Return the orphaned values for all five foreign keys."""
    return union_all(
        find_fact_orphans(tables, fact).selectExpr(
            f"'{fact.name}' AS table_name",
            f"'{fact.foreign_key}' AS column_name",
            "string(key_value) AS key_value",
            "orphan_rows",
            "symbols",
        )
        for fact in FACTS
    )


def build_calendar_activity(tables: Tables) -> DataFrame:
    """Return every day in the date dimension with its row count from each date-keyed fact table."""
    fact_dates = union_all(
        tables[fact].selectExpr(f"`{fact.foreign_key}` AS date", f"'{name}' AS fact")
        for name, fact in _DATED_FACTS.items()
    )
    counts = fact_dates.groupBy("date").agg(
        *[F.expr(f"count_if(fact = '{name}') AS {name}") for name in _DATED_FACTS]
    )
    return tables[DIM_DATE].join(counts, "date", "left").fillna(0, list(_DATED_FACTS))


def company_overview_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a denormalized view of the star schema with one row per company."""
    records = read_captured_records(spark, data_dir, FACT_SNAPSHOT.feed)
    earnings_tables = {
        table: align_by_period(extract_series(records, table, ["eps"]), ["eps"], grain)
        for table, grain in SERIES_GRAINS.items()
    }
    other_tables = build_captured_tables(
        spark, data_dir, [FACT_SNAPSHOT, FACT_PRICE, FACT_NEWS, DIM_COMPANY]
    )
    return build_company_overview({**earnings_tables, **other_tables})


def foreign_key_orphans_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return foreign key values with no matching parent row."""
    return find_foreign_key_orphans(build_captured_tables(spark, data_dir, STAR_TABLES))


def calendar_activity_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension with daily fact row counts."""
    return build_calendar_activity(
        build_captured_tables(spark, data_dir, [DIM_DATE, *_DATED_FACTS.values()])
    )
