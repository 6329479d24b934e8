"""Reports on earnings, margins and valuation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import (
    get_latest_financials,
    get_latest_points,
    get_latest_profiles,
    get_daily_closes,
    get_quarterly_values,
    get_snapshot_metric,
)
from tickerlake.operators.asof import with_last_poll
from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.ranks import median, rank_values
from tickerlake.operators.selection import keep_first
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import checkpoint_dataframe, stored_copy

TREND_METRICS = ("netMargin", "roeTTM", "eps")
PER_SHARE_METRICS = ("eps", "ebitPerShare", "salesPerShare")

# Includes the first quarter of a fiscal year but excludes the previous year end, even for a 52-week year.
FISCAL_YEAR_LOOKBACK_DAYS = 350


def quarter_window_sql(start: int, end: int) -> str:
    """Build a per-symbol OVER clause spanning `start` to `end` calendar quarters before the current one."""
    return f"OVER (PARTITION BY symbol ORDER BY quarter_index RANGE BETWEEN {start} PRECEDING AND {end} PRECEDING)"


def eps_growth(financials: DataFrame) -> DataFrame:
    """Compute trailing-twelve-month EPS and year-over-year growth. Each is null if a required quarter is missing."""
    quarters = get_quarterly_values(financials, ["eps"]).selectExpr(
        "symbol",
        "period",
        "v AS eps",
        f"IF(count(*) {quarter_window_sql(3, 0)} = 4, sum(v) {quarter_window_sql(3, 0)}, NULL) AS eps_ttm",
        f"max(v) {quarter_window_sql(4, 4)} AS base",
    )
    return quarters.withColumn(
        "growth_yoy", F.expr("try_divide(100 * (eps - base), abs(base))")
    ).drop("base")


def reconcile_years(financials: DataFrame) -> DataFrame:
    """Check each fiscal year's per-share values against the sum of its four quarters, within 1% plus rounding."""
    points = get_latest_points(financials, PER_SHARE_METRICS).filter("v IS NOT NULL")
    deduped = keep_first(
        points, ["symbol", "metric", "frequency", "period"], "position"
    )
    window_sql = f"OVER (PARTITION BY symbol, metric ORDER BY period RANGE {FISCAL_YEAR_LOOKBACK_DAYS} PRECEDING)"
    quarter_sql = "IF(frequency = 'quarterly', v, NULL)"
    totals = deduped.selectExpr(
        "*",
        f"count({quarter_sql}) {window_sql} AS quarters",
        f"sum({quarter_sql}) {window_sql} AS quarter_sum",
    )
    return totals.filter("frequency = 'annual'").selectExpr(
        "symbol",
        "metric",
        "period",
        "v AS annual_v",
        "quarters",
        "quarter_sum",
        """CASE WHEN quarters <> 4 THEN 'incomplete'
                WHEN abs(quarter_sum - v) <= 0.0005D + 0.01D * abs(v) THEN 'match'
                ELSE 'mismatch'
           END AS status""",
    )


def point_in_time_pe(quotes: DataFrame, financials: DataFrame) -> DataFrame:
    """Compute daily P/E ratios from earnings known before each day, avoiding look-ahead bias in backtests."""
    earnings = financials.select(
        "symbol", "fetched_at", "seq", get_snapshot_metric("epsTTM").alias("eps")
    )
    return with_last_poll(
        get_daily_closes(quotes), earnings.filter("eps IS NOT NULL")
    ).selectExpr(
        "symbol",
        "day",
        "close",
        "poll.eps AS eps_ttm",
        "poll.fetched_at AS known_at",
        "IF(poll.eps > 0, close / poll.eps, NULL) AS pe",
    )


def _get_symbol_industries(profiles: DataFrame) -> DataFrame:
    return get_latest_profiles(profiles).select("symbol", "industry")


def industry_trends(financials: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the mean, exact median and count of negative values per industry, metric and quarter.

    Unclassified symbols are grouped under a null industry.
    """
    values = get_quarterly_values(financials, TREND_METRICS).join(
        _get_symbol_industries(profiles), "symbol", "left"
    )
    ranked = rank_values(values, ["industry", "metric", "period"], "v")
    return ranked.groupBy(
        "industry",
        "metric",
        F.expr("bigint(year(period)) AS year"),
        F.expr("bigint(quarter(period)) AS quarter"),
    ).agg(
        F.expr("sum(ties) AS companies"),
        F.expr("sum(v * ties) / sum(ties) AS mean_value"),
        median("v").alias("median_value"),
        F.expr("sum(IF(v < 0, ties, 0)) AS negatives"),
    )


def valuation_ranks(financials: DataFrame, profiles: DataFrame) -> DataFrame:
    """Rank profitable companies within each industry by ascending P/E ratio."""
    ratios = get_latest_financials(
        financials, get_snapshot_metric("peTTM").alias("pe_ttm")
    ).filter("pe_ttm > 0")
    companies = checkpoint_dataframe(
        ratios.join(_get_symbol_industries(profiles), "symbol").filter(
            "industry IS NOT NULL"
        )
    )
    ranked = stored_copy(rank_values(companies, ["industry"], "pe_ttm"))
    medians = ranked.groupBy("industry").agg(median("pe_ttm").alias("industry_median"))
    ranks_with_medians = lookup_join(ranked, medians, ["industry"], ["pe_ttm"])
    return lookup_join(
        companies, ranks_with_medians, ["industry", "pe_ttm"], ["symbol"]
    ).selectExpr(
        "symbol",
        "industry",
        "pe_ttm",
        "total AS peers",
        "below + 1 AS pe_rank",
        "industry_median",
        "pe_ttm / industry_median AS relative_pe",
    )


def _read_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_capture(spark, data_dir, "financial_polls")


def series_points_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all quarterly and annual series in long format."""
    return get_latest_points(_read_financials(spark, data_dir))


def eps_growth_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trailing EPS and year-over-year growth."""
    return eps_growth(_read_financials(spark, data_dir))


def annual_quarterly_reconciliation_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Reconcile annual values against the sums of their quarters."""
    return reconcile_years(_read_financials(spark, data_dir))


def point_in_time_pe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily point-in-time P/E ratios."""
    return point_in_time_pe(
        read_capture(spark, data_dir, "quote_polls"), _read_financials(spark, data_dir)
    )


def industry_quarter_trends_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize net margin, return on equity and EPS per industry and quarter."""
    return industry_trends(
        _read_financials(spark, data_dir),
        read_capture(spark, data_dir, "profile_polls"),
    )


def industry_valuation_ranks_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by P/E ratio within each industry."""
    return valuation_ranks(
        _read_financials(spark, data_dir),
        read_capture(spark, data_dir, "profile_polls"),
    )
