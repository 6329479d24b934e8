"""Checks for primary and foreign key constraints that the warehouse declares but doesn't enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_violations(
    rows: DataFrame, key: str, content_cols: Sequence[str] = ()
) -> DataFrame:
    """Return null or duplicate primary key values.

    `row_count` is the number of rows per value, and `versions` the number of distinct `content_cols` combinations.
    """
    versions = rows.groupBy(key, *content_cols).count()
    key_counts = versions.groupBy(key).agg(
        F.sum("count").alias("row_count"), F.count("*").alias("versions")
    )
    return key_counts.filter(f"`{key}` IS NULL OR row_count > 1").selectExpr(
        f"`{key}`",
        f"IF(`{key}` IS NULL, 'null_key', 'repeated_key') AS problem",
        "row_count",
        "versions",
    )


def find_orphan_keys(
    facts: DataFrame, foreign_key: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign key values that have no parent, with counts of `orphan_rows` and distinct `symbols`.

    Facts are aggregated to one row per value first, so a hot key such as a frequent date can't skew the join.
    """
    key_counts = (
        facts.filter(F.col(foreign_key).isNotNull())
        .groupBy(F.col(foreign_key).alias("key_value"))
        .agg(
            F.count("*").alias("orphan_rows"),
            F.count_distinct("symbol").alias("symbols"),
        )
    )
    return key_counts.join(
        parents.select(F.col(parent_key).alias("key_value")), "key_value", "left_anti"
    )
