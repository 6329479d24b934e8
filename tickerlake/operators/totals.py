"""Add group-level aggregates to every row when group sizes may be heavily skewed."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FEWEST_BLOCKS = 16
_MAX_BLOCKS = 4096


class Aggregate(NamedTuple):
    """An aggregate of `value`. `combine` must also merge its own partial results, as sum, min and max do."""

    combine: Callable[[Column | str], Column]
    value: Column


def row_count() -> Aggregate:
    return Aggregate(F.sum, F.lit(1))


def block_count(rows: DataFrame) -> int:
    """Return how many blocks to split a very large group into to use the cluster's full parallelism."""
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions, _FEWEST_BLOCKS),
        _MAX_BLOCKS,
    )


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    aggregates: Mapping[str, Aggregate],
) -> DataFrame:
    """Add aggregates over all rows with the same non-null `keys`. The `salt_by` columns must vary within a group.

    A window would put a group in one task. So would joining an aggregate back, because adaptive query execution
    can't split a skewed join directly above an aggregation. Here both sides are salted; totals are replicated
    only for the salts that occur, so small groups are not inflated.
    """
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), block_count(rows)))
    partial_totals = salted.groupBy(*keys, "_salt").agg(
        *[agg.combine(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    group_window = Window.partitionBy(*keys)
    group_totals = partial_totals.withColumns(
        {name: agg.combine(name).over(group_window) for name, agg in aggregates.items()}
    )
    return salted.join(group_totals, [*keys, "_salt"]).drop("_salt")
