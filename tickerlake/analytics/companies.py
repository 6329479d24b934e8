"""Reports on companies and listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_latest_profiles
from tickerlake.operators.lookup import lookup_join
from tickerlake.sources.captures import read_capture

_ROLLUP_COLUMNS = ["currency", "exchange_name", "industry"]


def market_cap_rollup(profiles: DataFrame) -> DataFrame:
    """Roll up market capitalization by currency, exchange and industry.

    There is no grand total because amounts in different currencies cannot be summed.
    """
    companies = (
        get_latest_profiles(profiles)
        .filter("market_cap > 0")
        .selectExpr(*_ROLLUP_COLUMNS, "symbol", "market_cap AS cap")
    )
    rollup = companies.groupingSets(
        [_ROLLUP_COLUMNS[:depth] for depth in (1, 2, 3)], *_ROLLUP_COLUMNS
    ).agg(
        F.expr("3L - grouping(exchange_name) - grouping(industry) AS level"),
        F.expr("count(*) AS companies"),
        F.expr("sum(cap) AS market_cap"),
        F.expr("min(struct(-cap, symbol)).symbol AS largest_symbol"),
        F.expr("max(cap) / sum(cap) AS largest_share"),
    )
    return rollup.select("level", *rollup.drop("level").columns)


def detect_listing_changes(listings: DataFrame) -> DataFrame:
    """Return symbols added, removed or changed between consecutive listing snapshots of each exchange.

    Each record is emitted twice, as the new value for its own snapshot and as the old value for the next one,
    so a single aggregation both deduplicates and compares the records.
    """
    window_sql = "OVER (PARTITION BY exchange_code ORDER BY fetched_at)"
    snapshots = (
        listings.select("exchange_code", "fetched_at")
        .distinct()
        .selectExpr(
            "*",
            f"lead(fetched_at) {window_sql} AS next_fetch",
            f"row_number() {window_sql} = 1 AS is_first",
        )
    )
    stacked = (
        lookup_join(listings, snapshots, ["exchange_code", "fetched_at"], ["seq"])
        .filter("symbol IS NOT NULL")
        .selectExpr(
            "exchange_code",
            "symbol",
            "seq",
            "struct(description, security_type) AS record",
            "stack(2, IF(is_first, NULL, fetched_at), true, next_fetch, false) AS (compared_at, is_new)",
        )
    )
    record_pairs = (
        stacked.filter("compared_at IS NOT NULL")
        .groupBy("exchange_code", "compared_at", "symbol")
        .agg(
            F.expr("max_by(record, seq) FILTER (WHERE NOT is_new) AS old"),
            F.expr("max_by(record, seq) FILTER (WHERE is_new) AS new"),
        )
    )
    return record_pairs.filter("old IS DISTINCT FROM new").selectExpr(
        "exchange_code",
        "compared_at AS fetched_at",
        "symbol",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change",
        "old.description AS old_description",
        "old.security_type AS old_type",
        "new.description AS new_description",
        "new.security_type AS new_type",
    )


def market_cap_rollup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return market capitalization with subtotals."""
    return market_cap_rollup(read_capture(spark, data_dir, "profile_polls"))


def listing_changes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new listings, delistings and changed records."""
    return detect_listing_changes(read_capture(spark, data_dir, "listing_polls"))
