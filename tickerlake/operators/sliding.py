"""Rolling aggregates over long trailing windows of days, at a cost independent of the window length."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.totals import Aggregate

_MERGE_FUNCTIONS = {
    F.max: F.greatest,
    F.min: F.least,
    F.sum: lambda prefix_sum, suffix_sum: prefix_sum + F.coalesce(suffix_sum, F.lit(0)),
}


def with_rolling_aggregates(
    daily_rows: DataFrame, window_days: int, aggregates: Mapping[str, Aggregate]
) -> DataFrame:
    """Add rolling sums, minima or maxima per `symbol` over each `day` and the prior `window_days - 1` calendar days.

    Spark recomputes a sliding frame for every row. Instead, time is split into blocks of one window length (the
    van Herk / Gil-Werman method): any window is a prefix of one block plus a suffix of the previous block, and both
    are running aggregates. Each row is duplicated `window_days` ahead so that both fall in the same partition.
    """
    replicated = daily_rows.withColumn("_shift", F.explode(F.lit([0, window_days])))
    shifted = replicated.withColumn("_slot", F.unix_date("day") + F.col("_shift"))
    block_window = Window.partitionBy("symbol", "_block").rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_window = block_window.orderBy("_slot")
    suffix_window = block_window.orderBy(F.desc("_slot"), "_shift")
    is_original = F.col("_shift") == 0
    columns = {
        name: _MERGE_FUNCTIONS[combine](
            combine(F.when(is_original, value)).over(prefix_window),
            combine(F.when(~is_original, value)).over(suffix_window),
        )
        for name, (combine, value) in aggregates.items()
    }
    with_blocks = shifted.withColumn("_block", F.floor(F.col("_slot") / window_days))
    return (
        with_blocks.withColumns(columns)
        .filter(is_original)
        .drop("_shift", "_slot", "_block")
    )
