"""Deduplication by key, watchlist filtering and DataFrame unions.

Deduplication uses an aggregation instead of a window. Each map task then shuffles at most one row per key,
however often the key occurs, and unused columns are still pruned from the scan.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_last(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row per key with the maximum value of the SQL expression `order`, preserving its null fields."""
    return _deduplicate_by_key(rows, keys, "max_by", order)


def keep_first(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row per key with the minimum value of the SQL expression `order`, preserving its null fields."""
    return _deduplicate_by_key(rows, keys, "min_by", order)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], agg_func: str, order: str
) -> DataFrame:
    agg_exprs = [
        F.expr(f"{agg_func}(`{name}`, {order}) AS `{name}`")
        for name in rows.columns
        if name not in keys
    ]
    return rows.groupBy(*keys).agg(*agg_exprs)


def composite_sort_key(major: str, minor: str) -> str:
    """Return SQL for a single numeric key that sorts by `major` (up to 12 digits), then by `minor` (any bigint).

    A struct would give the same order, but forces a sort aggregation instead of a hash aggregation.
    """
    return f"CAST({major} AS decimal(12, 0)) * {10**20}BD + {minor}"


def get_watched_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols of a manually maintained watchlist."""
    return watchlist.filter("symbol IS NOT NULL").select("symbol").distinct()


def filter_by_watchlist(rows: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Return rows whose symbol exactly matches one on the watchlist.

    Watchlist size is unbounded, so there is no broadcast hint: Spark broadcasts it only when it is small.
    """
    return rows.join(get_watched_symbols(watchlist), "symbol", "left_semi")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
