"""Warehouse tables extended with a column for every source field that is not in the declared schema."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.model.tables import (
    FACT_NEWS,
    FACT_SNAPSHOT,
    STOCK_INFO,
    Table,
    series_column,
    snapshot_column,
)
from tickerlake.operators.decoding import with_computed_once
from tickerlake.operators.discovery import collect_distinct_keys, require_distinct_names
from tickerlake.operators.series import align_by_period
from tickerlake.plans.star import (
    FIELD_PATHS,
    SERIES_GRAINS,
    parse_field,
    extract_series,
)

_STRING_MAP_TYPE = "map<string,string>"


def with_all_fields(
    records: DataFrame, table: Table, aliases: Mapping[str, str]
) -> DataFrame:
    """Return a table's declared columns plus one per undeclared field: a double for a series, otherwise a string.

    `aliases` renames source fields first, so it can also map a field to a declared column. Raises `ValueError` if
    the resulting names collide, ignoring case. `records` is scanned twice.
    """
    if table in SERIES_GRAINS:
        series = extract_series(records, table)
        source_fields = _sources(
            collect_distinct_keys(series, "series"),
            table,
            lambda key: series_column(aliases.get(key, key)),
        )
        aligned = align_by_period(
            series, list(source_fields.values()) or [""], SERIES_GRAINS[table]
        )
        aligned = aligned.toDF(*map(str, range(len(aligned.columns))))
        columns = {
            name: F.col(str(index))
            for index, name in enumerate(["symbol", "period", *source_fields])
        }
        names = list({**table.columns, **source_fields})
        return aligned.select(
            *[columns.get(name, F.lit(None).cast("double")) for name in names]
        ).toDF(*names)

    rows = _extract_field_maps(records, table)
    # A listing record's `symbol` field duplicates its envelope key.
    keys = [
        key
        for key in collect_distinct_keys(rows, "fields")
        if (table, key) != (STOCK_INFO, "symbol")
    ]
    to_column_name = snapshot_column if table is FACT_SNAPSHOT else str
    source_fields = _sources(
        keys, table, lambda key: to_column_name(aliases.get(key, key))
    )
    raw_columns = dict.fromkeys(table.columns, F.lit(None).cast("string")) | {
        "symbol": F.col("symbol")
    }
    raw_columns |= {name: F.col("fields")[key] for name, key in source_fields.items()}
    columns = [
        parse_field(table, name, text) if name in table.columns else text
        for name, text in raw_columns.items()
    ]
    return rows.select(*columns).toDF(*raw_columns)


def _sources(
    keys: list[str], table: Table, to_column_name: Callable[[str], str]
) -> dict[str, str]:
    """Map output column names to the source fields that populate them."""
    names = [to_column_name(key) for key in keys]
    require_distinct_names(
        [
            *names,
            *(name for name in table.columns if name == "symbol" or name not in names),
        ]
    )
    return dict(zip(names, keys))


def _extract_field_maps(records: DataFrame, table: Table) -> DataFrame:
    """Return `symbol` and a `fields` string map for each row of the table."""
    if table is FACT_NEWS:
        articles = F.try_variant_get(
            "record", FIELD_PATHS[table], f"array<{_STRING_MAP_TYPE}>"
        )
        return records.select("symbol", F.explode(articles).alias("fields")).filter(
            "fields IS NOT NULL"
        )
    fields = F.try_variant_get("record", FIELD_PATHS[table], _STRING_MAP_TYPE).alias(
        "fields"
    )
    return with_computed_once(records, fields).filter("size(fields) > 0")
