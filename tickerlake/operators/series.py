"""Align independent per-metric time series into one row per symbol and calendar period.

The input has one row per `symbol`, with `series`: a map from metric name to an array of `(period, v)` strings.
Every group here comes from a single input row, so input that is partitioned by symbol is not shuffled again.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.values import numeric, real_date
from tickerlake.model.tables import series_column
from tickerlake.operators.decoding import with_computed_once

POINTS_TYPE = "array<struct<period:string,v:string>>"
SERIES_TYPE = f"map<string,{POINTS_TYPE}>"


def align_by_period(series: DataFrame, metrics: Sequence[str], grain: str) -> DataFrame:
    """Pivot to one column per metric, holding its latest numeric value in each calendar `quarter` or `year`.

    Date ties are broken by the lowest array position. A metric with no value in a period is null.
    """
    metric_arrays = series.select(
        "symbol", F.posexplode(_get_metric_arrays(metrics)).alias("metric", "points")
    )
    points = with_computed_once(
        metric_arrays.selectExpr(
            "symbol", "metric", "posexplode(points) AS (position, point)"
        ),
        real_date(F.col("point.period")).alias("day"),
        numeric(F.col("point.v")).alias("v"),
    )
    # Pack day and position into one integer to keep the aggregation hash-based.
    latest = F.expr(
        "max_by(v, shiftleft(bigint(unix_date(day)), 32) - position) FILTER (WHERE v IS NOT NULL)"
    )
    values = (
        points.filter("day IS NOT NULL")
        .groupBy("symbol", F.trunc("day", grain).alias("period"), "metric")
        .agg(latest.alias("v"))
    )
    columns = [
        F.expr(f"max(IF(metric = {index}, v, NULL))") for index in range(len(metrics))
    ]
    return _to_metric_columns(values.groupBy("symbol", "period").agg(*columns), metrics)


def zip_by_position(series: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return one row per symbol and array `position`, with the metrics' `days` and `numbers` at that position.

    Both arrays follow the order of `metrics`; missing or shorter series are padded with null.
    """
    metric_arrays = series.select("symbol", _get_metric_arrays(metrics).alias("lists"))
    max_length_sql = (
        "coalesce(array_max(transform(lists, list -> array_size(list))), 0)"
    )
    zipped = metric_arrays.selectExpr(
        "symbol",
        f"""posexplode(transform(array_repeat(0, {max_length_sql}), (_, at) -> transform(lists, list -> get(list, at))))
            AS (position, points)""",
    )
    return with_computed_once(
        zipped,
        F.transform("points.period", real_date).alias("days"),
        F.transform("points.v", numeric).alias("numbers"),
    ).drop("points")


def align_by_position(
    series: DataFrame, metrics: Sequence[str], grain: str
) -> DataFrame:
    """Apply the legacy positional alignment, for comparison with figures that were produced that way.

    Points at the same array position are treated as one row. Each date in it yields a candidate for its calendar
    period, in which a metric takes its value if its own date is in the same *year*, and 0 otherwise. The non-null
    candidate at the lowest position is kept. So when arrays differ in length, a value can shift to another
    quarter or be masked by a 0; `align_by_period` has neither problem.
    """
    with_periods = zip_by_position(series, metrics).selectExpr(
        "*",
        f"explode(array_distinct(array_compact(transform(days, day -> trunc(day, '{grain}'))))) AS period",
    )
    candidate_values = F.expr(
        "zip_with(days, numbers, (day, v) -> IF(trunc(day, 'year') = trunc(period, 'year'), v, 0D))"
    )
    candidates = with_computed_once(with_periods, candidate_values.alias("offers"))
    columns = [
        F.expr(f"min_by(offers[{index}], IF(offers[{index}] IS NULL, NULL, position))")
        for index in range(len(metrics))
    ]
    return _to_metric_columns(
        candidates.groupBy("symbol", "period").agg(*columns), metrics
    )


def _get_metric_arrays(metrics: Sequence[str]) -> Column:
    return F.transform(
        F.lit(list(metrics)), lambda metric: F.try_element_at("series", metric)
    )


def _to_metric_columns(aligned: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Name the metric columns. Column names are case-insensitive, so later case variants get a numeric suffix."""
    name_counts, names = Counter(), []
    for name in map(series_column, metrics):
        name_counts[name.lower()] += 1
        names.append(
            name
            if name_counts[name.lower()] == 1
            else f"{name}{name_counts[name.lower()]}"
        )
    return aligned.toDF("symbol", "period", *names)
