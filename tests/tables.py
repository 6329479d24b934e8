"""Helpers for building input tables from Python rows. Omitted fields default to null."""

import datetime
import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.sources.captures import SCHEMAS, capture_path


def seconds(timestamp: str) -> int:
    """Convert an ISO date or datetime string, interpreted as UTC, to epoch seconds."""
    return int(
        datetime.datetime.fromisoformat(timestamp)
        .replace(tzinfo=datetime.UTC)
        .timestamp()
    )


def utc_datetime(epoch_seconds: float) -> datetime.datetime:
    return datetime.datetime.fromtimestamp(epoch_seconds, datetime.UTC)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def watchlist(spark: SparkSession, *symbols: str | None) -> DataFrame:
    return make_dataframe(
        spark, "watchlist", [{"symbol": symbol} for symbol in symbols]
    )


def envelope(category: str, **metrics: object) -> str:
    """Build a JSON message envelope with one metrics record per symbol."""
    records = {
        symbol: {"symbol": symbol, "metrics": value}
        for symbol, value in metrics.items()
    }
    return json.dumps(records | {"category": category})


def make_landed_file(category: str, content: str) -> dict:
    return {
        "file_name": f"message_{category}.json",
        "modified_at": utc_datetime(0),
        "content": content,
    }


def message(offset: int, content: str | bytes | None) -> dict:
    value = content.encode() if isinstance(content, str) else content
    return {"msg_offset": offset, "msg_time": utc_datetime(0), "msg_value": value}


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write each table as a directory of two Parquet files and return `data_dir`. Omitted tables are written empty."""
    for name in SCHEMAS:
        path = Path(capture_path(str(data_dir), name))
        path.mkdir()
        for part in (0, 1):
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])[part::2]),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)
