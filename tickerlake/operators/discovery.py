"""Schema discovery for exports that keep every incoming metric."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def collect_distinct_keys(
    rows: DataFrame, column: str, max_keys: int | None = None
) -> list[str]:
    """Return the sorted distinct keys of a map column. Set `max_keys` to fail above a warehouse's column limit."""
    distinct_keys = rows.select(F.explode(F.map_keys(column))).distinct()
    keys = (
        distinct_keys.collect()
        if max_keys is None
        else distinct_keys.take(max_keys + 1)
    )
    if max_keys is not None and len(keys) > max_keys:
        raise ValueError(f"{column} holds more than {max_keys} different names")
    return sorted(key for (key,) in keys)


def rename_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns, raising `ValueError` if any of the new names collide."""
    require_distinct_names(names)
    return rows.toDF(*names)


def require_distinct_names(names: Sequence[str]) -> None:
    """Raise `ValueError` on duplicate names, compared case-insensitively as in Spark and warehouses."""
    name_counts = Counter(name.lower() for name in names)
    if duplicates := [name for name in names if name_counts[name.lower()] > 1]:
        raise ValueError(f"Field names collide as columns: {duplicates}")
