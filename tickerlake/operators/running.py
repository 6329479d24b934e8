"""Running aggregates over groups that are too large for one task.

A window partitioned by key sorts all rows of a key in a single task. Here the sort order is split into blocks: each
block is aggregated, a window over those few totals computes each block's initial value, and the row-level window is
partitioned by key *and* block. The result is identical to that of the plain window.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.operators.totals import Aggregate, block_count


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[str],
    before: Mapping[str, Aggregate],
    after: Mapping[str, Aggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows of the same key strictly `before`, or strictly `after`, each row.

    Rows are ordered by `block`, then by `order`. An aggregate over no rows is null.
    """
    after = after or {}
    aggregates = {**before, **after}

    def accumulate(
        df: DataFrame,
        partition_cols: Sequence[str],
        order_prefix: Sequence[str],
        order_cols: Sequence[str],
    ):
        preceding = Window.partitionBy(*partition_cols).rowsBetween(
            Window.unboundedPreceding, -1
        )
        windows = dict.fromkeys(before, preceding.orderBy(*order_prefix, *order_cols))
        if after:
            windows |= dict.fromkeys(
                after, preceding.orderBy(*order_prefix, *map(F.desc, order_cols))
            )
        return df.withColumns(
            {
                name: aggregates[name].combine(name).over(windows[name])
                for name in aggregates
            }
        )

    values = {name: agg.value for name, agg in aggregates.items()}
    with_blocks = rows.withColumns({"_block": block, "_is_row": F.lit(True), **values})
    block_totals = with_blocks.groupBy(*keys, "_block").agg(
        *[aggregates[name].combine(name).alias(name) for name in aggregates]
    )
    initial_values = accumulate(block_totals, keys, [], ["_block"])

    # Union each block's initial value in as the first row of its window to avoid a join.
    seeded = with_blocks.unionByName(initial_values, allowMissingColumns=True)
    return (
        accumulate(seeded, [*keys, "_block"], ["_is_row"], order)
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def fit_quantile_bucketizer(rows: DataFrame, column: str) -> Bucketizer:
    """Return a `Bucketizer` that adds `block`, splitting a numeric column into ranges with similar row counts.

    Use it for sort keys with no natural bucket size, such as sequence numbers with gaps. Scans the column once.
    """
    num_blocks = block_count(rows)
    quantiles = rows.approxQuantile(
        column, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="block")
