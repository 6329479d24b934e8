"""Cleaned views shared by all reports. Raw polls can be duplicated, conflicting or out of order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.clock import epoch_day, is_valid_epoch
from tickerlake.functions.values import numeric, real_date
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.selection import keep_last, composite_sort_key

FREQUENCIES = ("quarterly", "annual")


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a positive price `c` and a valid timestamp `t`."""
    return quotes.filter((F.col("c") > 0) & is_valid_epoch(F.col("t")))


def get_daily_closes(quotes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the `close` and `extra_columns` of the latest quote by (t, seq) for each `symbol` and UTC `day`.

    This leaves at most one row per symbol and day regardless of polling frequency, so windows by symbol are safe.
    """
    sort_key = F.expr(composite_sort_key("t", "seq")).alias("order")
    valid_quotes = filter_valid_quotes(quotes).select(
        "*", epoch_day(F.col("t")).alias("day"), sort_key
    )
    extra_aggregates = [F.max_by(name, "order").alias(name) for name in extra_columns]
    return valid_quotes.groupBy("symbol", "day").agg(
        F.max_by("c", "order").alias("close"), *extra_aggregates
    )


def with_previous_close(closes: DataFrame) -> DataFrame:
    """Add `previous`, the symbol's preceding close, regardless of any gap in dates."""
    return closes.selectExpr(
        "*", "lag(close) OVER (PARTITION BY symbol ORDER BY day) AS previous"
    )


def build_market_calendar(days: DataFrame) -> DataFrame:
    """Return each distinct `day` with its zero-based `day_index`, the `day_count`, and the adjacent trading days.

    The result has one row per date (under three million through the year 9999), so it is safe to broadcast.
    """
    calendar = (
        days.select("day")
        .distinct()
        .selectExpr("sort_array(collect_list(day)) AS days")
    )
    return calendar.selectExpr(
        "days", "posexplode(days) AS (day_index, day)"
    ).selectExpr(
        "day",
        "day_index",
        "size(days) AS day_count",
        "get(days, day_index - 1) AS day_before",
        "get(days, day_index + 1) AS day_after",
    )


def filter_named_profiles(profiles: DataFrame) -> DataFrame:
    """Return profile polls with a company name, which excludes funds and empty responses."""
    return profiles.filter("company_name IS NOT NULL")


def get_latest_profiles(profiles: DataFrame) -> DataFrame:
    """Return the latest named profile for each symbol, by arrival order."""
    return keep_last(filter_named_profiles(profiles), ["symbol"], "seq")


def get_latest_financials(financials: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `symbol` and `columns` from each symbol's latest poll by `seq`, pruning columns before the shuffle."""
    return keep_last(
        financials.select("symbol", "seq", *columns), ["symbol"], "seq"
    ).drop("seq")


def get_snapshot_metric(name: str) -> Column:
    """Return a metric from a financial poll's snapshot, or null if it is not a finite number."""
    return numeric(F.col("metric")[name])


def _select_series(frequency: str, metrics: Sequence[str] | None) -> Column:
    series_map = F.col(frequency)
    return (
        F.map_filter(series_map, lambda name, _: name.isin(*metrics))
        if metrics
        else series_map
    ).alias(frequency)


def explode_metric_series(polls: DataFrame, *columns: str) -> DataFrame:
    """Explode each poll into one row per series, with `columns`, `frequency`, `metric` and the `points` array."""
    map_args = ", ".join(
        f"'{name}', {name}" for name in FREQUENCIES if name in polls.columns
    )
    by_frequency = polls.selectExpr(
        *columns, f"explode(map({map_args})) AS (frequency, lists)"
    )
    return by_frequency.selectExpr(
        *columns, "frequency", "explode(lists) AS (metric, points)"
    )


def explode_dated_points(series: DataFrame) -> DataFrame:
    """Explode `points` into rows of `position`, `period` and `v`, dropping points without a valid date."""
    other_columns = [name for name in series.columns if name != "points"]
    points = series.selectExpr(
        *other_columns, "posexplode(points) AS (position, point)"
    )
    dated = with_computed_once(
        points, real_date(F.col("point.period")).alias("period")
    ).filter("period IS NOT NULL")
    return dated.selectExpr(
        *other_columns, "bigint(position) AS position", "period", "point.v"
    )


def get_latest_points(
    financials: DataFrame,
    metrics: Sequence[str] | None = None,
    frequencies: Sequence[str] = FREQUENCIES,
) -> DataFrame:
    """Apply `explode_dated_points` to the series in each symbol's latest poll, optionally filtered to `metrics`."""
    polls = get_latest_financials(
        financials, *[_select_series(name, metrics) for name in frequencies]
    )
    return explode_dated_points(explode_metric_series(polls, "symbol"))


def get_quarterly_values(financials: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return the latest value `v` per `symbol`, `metric` and calendar quarter, breaking ties by lowest position.

    `period` is the first day of the quarter, and `quarter_index` numbers quarters consecutively.
    """
    points = get_latest_points(financials, metrics, ["quarterly"]).filter(
        "v IS NOT NULL"
    )
    latest_value = F.expr(
        "max_by(v, shiftleft(bigint(unix_date(period)), 32) - position) AS v"
    )
    values = points.groupBy(
        "symbol", "metric", F.trunc("period", "quarter").alias("start")
    ).agg(latest_value)
    return values.selectExpr(
        "symbol",
        "metric",
        "start AS period",
        "4 * year(start) + quarter(start) AS quarter_index",
        "v",
    )


def explode_articles(news: DataFrame, *fields: str) -> DataFrame:
    """Explode each poll into one row per article, with `seq`, `symbol`, `fetched_at`, `position` and `fields`.

    The fields are projected before the array is exploded, so the scan prunes large, unused text fields.
    A null element produces null fields.
    """
    projected = F.arrays_zip(
        *[F.col(f"articles.{field}").alias(field) for field in fields]
    )
    articles = news.select(
        "seq",
        "symbol",
        "fetched_at",
        F.posexplode(projected).alias("position", "article"),
    )
    return articles.selectExpr(
        "seq", "symbol", "fetched_at", "bigint(position) AS position", "article.*"
    )


def get_latest_articles(news: DataFrame, *fields: str) -> DataFrame:
    """Return `datetime` and `fields` of the last version received per `symbol` and `id`, if its timestamp is valid."""
    articles = (
        explode_articles(news, "id", "datetime", *fields)
        .filter("id IS NOT NULL")
        .drop("fetched_at")
    )
    latest = keep_last(articles, ["symbol", "id"], "struct(seq, position)")
    return latest.filter(is_valid_epoch(F.col("datetime"))).drop("seq", "position")
