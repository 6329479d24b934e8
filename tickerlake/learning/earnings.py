"""Forecast quarterly earnings per share (EPS) from the previous four quarters."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.analytics.polls import get_quarterly_values
from tickerlake.sources.captures import read_capture
from tickerlake.workspace import checkpoint_dataframe

_LAG_COLUMNS = ("eps_1", "eps_2", "eps_3", "eps_4")
# Seasonal naive forecast (same quarter last year): the initial weights, and the fallback without training data.
_SEASONAL_WEIGHTS = (0.0, 0.0, 0.0, 1.0)
_RIDGE_PENALTY = 0.01
_IRLS_ITERATIONS = 3
# The loss is linear rather than quadratic for residuals above this fraction of the mean absolute lagged EPS.
_HUBER_DELTA = 0.25


def forecast_eps(financials: DataFrame) -> DataFrame:
    """Forecast each symbol's latest quarterly EPS with a pooled linear model trained on all earlier quarters."""
    symbol_window = "OVER (PARTITION BY symbol ORDER BY quarter_index)"
    quarters = get_quarterly_values(financials, ["eps"]).selectExpr(
        "symbol",
        "period",
        "v AS eps",
        *[
            f"lag(v, {offset}) {symbol_window} AS {name}"
            for offset, name in enumerate(_LAG_COLUMNS, 1)
        ],
        f"quarter_index - lag(quarter_index, {len(_LAG_COLUMNS)}) {symbol_window} = {len(_LAG_COLUMNS)} AS has_history",
        f"lead(v) {symbol_window} IS NULL AS is_target",
    )
    examples = checkpoint_dataframe(quarters.filter("has_history"))
    weights = _fit_huber_regression(examples.filter("NOT is_target"))
    return examples.filter("is_target").select(
        "symbol",
        "period",
        F.col("eps").alias("actual_eps"),
        F.col(_LAG_COLUMNS[0]).alias("previous_eps"),
        _forecast(weights).alias("forecast_eps"),
    )


def _forecast(weights: Sequence[float]) -> Column:
    return sum(
        F.col(name) * float(weight) for name, weight in zip(_LAG_COLUMNS, weights)
    )


def _fit_huber_regression(examples: DataFrame) -> Sequence[float]:
    """Fit Huber regression by iteratively reweighted least squares, aggregating the 4x4 normal equations in Spark.

    Examples are normalized so that companies with large EPS don't dominate. A small ridge penalty shrinks towards
    the seasonal forecast, which keeps the system solvable with constant earnings or no training data.
    """
    with_scale = examples.withColumn(
        "size", sum(F.abs(name) / len(_LAG_COLUMNS) for name in _LAG_COLUMNS)
    ).filter("size > 0")
    normalized = with_scale.selectExpr(
        *[f"{name} / size AS {name}" for name in (*_LAG_COLUMNS, "eps")]
    )
    sum_exprs = [
        f"coalesce(sum(trust * {row} * {column}), 0)"
        for row in _LAG_COLUMNS
        for column in (*_LAG_COLUMNS, "eps")
    ]
    weights = prior = np.array(_SEASONAL_WEIGHTS)
    for _ in range(_IRLS_ITERATIONS):
        sample_weight = _HUBER_DELTA / F.greatest(
            F.abs(F.col("eps") - _forecast(weights)), F.lit(_HUBER_DELTA)
        )
        sums = np.reshape(
            tuple(
                normalized.withColumn("trust", sample_weight)
                .selectExpr(*sum_exprs)
                .first()
            ),
            (len(_LAG_COLUMNS), -1),
        )
        weights = np.linalg.solve(
            sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(_LAG_COLUMNS)),
            sums[:, -1] + _RIDGE_PENALTY * prior,
        )
    return weights


def forecast_quarterly_eps_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual EPS for each company's latest quarter."""
    return forecast_eps(read_capture(spark, data_dir, "financial_polls"))
