"""Exact ranks and medians for groups of any size. Spark's built-ins process a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.running import with_running_aggregates
from tickerlake.operators.totals import Aggregate

_BLOCKS_PER_DOUBLING = 128
# Offset that makes the base-2 logarithm of every positive double greater than zero.
_EXPONENT_BIAS = 1100


def rank_values(rows: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and distinct finite value, with row counts for `ties`, `below` and the group `total`."""
    counts = rows.groupBy(*keys, value_col).agg(F.count("*").alias("ties"))
    magnitude = (
        f"floor((log2(abs({value_col})) + {_EXPONENT_BIAS}) * {_BLOCKS_PER_DOUBLING})"
    )
    block = F.expr(
        f"CASE WHEN {value_col} > 0 THEN {magnitude} WHEN {value_col} < 0 THEN -{magnitude} ELSE 0 END"
    )
    ties_sum = Aggregate(F.sum, F.col("ties"))
    ranked = with_running_aggregates(
        counts,
        keys,
        block,
        [value_col],
        before={"below": ties_sum},
        after={"above": ties_sum},
    )
    return (
        ranked.fillna(0, ["below", "above"])
        .withColumn("total", F.expr("below + ties + above"))
        .drop("above")
    )


def median(value_col: str) -> Column:
    """Return a median aggregate over `rank_values` output: the mean of the one or two middle values."""
    return F.expr(
        f"avg({value_col}) FILTER (WHERE 2 * below <= total AND 2 * (below + ties) >= total)"
    )
