"""Helpers for comparing Spark results against DuckDB."""

import json
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tickerlake.sources.captures import SCHEMAS, capture_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "JSON": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(capture_path(data_dir, name))
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def assert_matches_sql(
    result_df: DataFrame, sql: str, data_dir: str, json_columns: Sequence[str] = ()
) -> None:
    """Assert that column names, types and rows match the DuckDB query. `json_columns` are compared as parsed JSON."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = relation.fetchall()
    assert result_df.dtypes == expected_dtypes

    def normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
        return [
            tuple(
                _normalize_json(value) if name in json_columns else value
                for (name, _), value in zip(expected_dtypes, row)
            )
            for row in rows
        ]

    assert_same_rows(normalize_rows(result_df.collect()), normalize_rows(expected))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicate counts. Floats are compared with a tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} instead of {wanted}"
    assert len(actual) == len(expected)


def _normalize_json(text: str) -> str:
    number_parsers = {
        "parse_int": lambda digits: float(digits) + 0.0,
        "parse_float": lambda digits: float(digits) + 0.0,
    }
    return json.dumps(json.loads(text, **number_parsers), sort_keys=True)


def _sort_key(row: tuple) -> tuple:
    non_float_key = ["" if isinstance(value, float) else repr(value) for value in row]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return got == wanted
