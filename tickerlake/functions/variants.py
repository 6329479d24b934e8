"""Helpers for inspecting JSON stored as VARIANT. Type mismatches return null or false instead of raising."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Casting to an empty struct checks a value's type without copying its contents.
_KEYS_ONLY_TYPE = "map<string,struct<>>"


def string_struct_type(fields: Iterable[str]) -> str:
    """Build a DDL struct type that reads each field as a string. Non-string values are read as JSON text."""
    return "struct<" + ",".join(f"`{field}`:string" for field in fields) + ">"


def is_object(value: Column | str, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "struct<>").isNotNull()


def is_non_empty_object(value: Column | str, path: str = "$") -> Column:
    return (
        F.coalesce(F.size(F.try_variant_get(value, path, _KEYS_ONLY_TYPE)), F.lit(0))
        > 0
    )


def is_array(value: Column | str, path: str = "$") -> Column:
    return F.try_variant_get(value, path, "array<struct<>>").isNotNull()


def json_string(text: Column | str) -> Column:
    """Encode text as a quoted and escaped JSON string."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))
