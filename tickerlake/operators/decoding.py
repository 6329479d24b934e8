"""Strict JSON decoding inside the JVM.

A VARIANT is limited to 128 MiB, which a listing can exceed, so each top-level member is parsed as its own VARIANT.

Spark's parser ignores trailing content after the first value. Parsing `[text, sentinel]` detects such content,
because the sentinel is the second element only if the text is exactly one value.
"""

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SENTINEL = secrets.token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_NUMBER_PATTERN = r"-?[\d.]{1,18}+(?![\d.eE])"
_ANY_NUMBER_PATTERN = r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(?!\s*+:)"


def is_json(text: Column) -> Column:
    """Return whether the text is a single complete JSON value; false for null."""
    return F.get(_parse_with_sentinel(text, f'"{_SENTINEL}"', "string"), 1).eqNullSafe(
        _SENTINEL
    )


def decode_array(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse a JSON array into column `name` as an array of VARIANTs; null for any other input."""
    pair = F.col("_pair")
    is_complete = F.get(F.get(pair, 1), 0).try_cast("string") == _SENTINEL
    return _with_decoded_json(
        rows,
        _parse_with_sentinel(text, f'["{_SENTINEL}"]', "array<variant>"),
        F.when(is_complete, pair[0]).alias(name),
    )


def decode_object(rows: DataFrame, text: Column, name: str) -> DataFrame:
    """Parse a JSON object into column `name` as a map of VARIANTs, else null. Duplicate keys keep the last value."""
    pair = F.col("_pair")
    members = F.when(
        F.map_contains_key(F.get(pair, 1), _SENTINEL), _deduplicate_keys(pair[0])
    )
    return _with_decoded_json(
        rows,
        _parse_with_sentinel(text, f'{{"{_SENTINEL}":0}}', "map<string,variant>"),
        members.alias(name),
    )


def escape_numbers(text: Column) -> Column:
    """Encode JSON numbers that a VARIANT might round as sentinel-prefixed strings. See `unescape_numbers`."""
    prefix_pattern = rf'(?:[^"\d-]++|{_STRING_PATTERN}|{_SHORT_NUMBER_PATTERN})*+'
    return F.regexp_replace(
        text, rf"\G({prefix_pattern})({_ANY_NUMBER_PATTERN})", f'$1"{_SENTINEL}$2"'
    )


def unescape_numbers(text: Column) -> Column:
    """Restore the original number literals in text produced by `escape_numbers`."""
    return F.regexp_replace(text, f'"?{_SENTINEL}([^"]*)"?', "$1")


def _parse_with_sentinel(text: Column, sentinel_json: str, sql_type: str) -> Column:
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f",{sentinel_json}]")),
        f"array<{sql_type}>",
        _STRICT_JSON_OPTIONS,
    )


def _with_decoded_json(rows: DataFrame, pair: Column, members: Column) -> DataFrame:
    # Tasks read this setting at execution time, so it can't be reset here. Without it, duplicate keys are an error.
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return with_computed_once(
        with_computed_once(rows, pair.alias("_pair")), members
    ).drop("_pair")


def _deduplicate_keys(members: Column) -> Column:
    keys = F.map_keys(members)
    sorted_keys = F.sort_array(
        F.transform(
            keys, lambda key, index: F.struct(key.alias("key"), index.alias("at"))
        )
    )
    last_occurrences = _bind_once(
        sorted_keys,
        lambda entries: F.filter(
            entries,
            lambda entry, index: ~entry.key.eqNullSafe(F.get(entries, index + 1).key),
        ),
    )
    deduplicated = F.map_from_entries(
        F.transform(
            last_occurrences,
            lambda entry: F.struct(entry.key, F.map_values(members)[entry["at"]]),
        )
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), members).otherwise(
        deduplicated
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if a lambda references it."""
    return F.transform(F.array(value), func)[0]


def with_computed_once(rows: DataFrame, *columns: Column) -> DataFrame:
    """Add expensive aliased columns through a generator so that they are evaluated only once.

    With a plain projection, predicate pushdown copies the expression into the filter, so it is evaluated twice.
    """
    return rows.select("*", F.inline(F.array(F.struct(*columns))))
