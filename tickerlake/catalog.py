"""Catalog of built-in queries. Each is a `<name>_query(spark, data_dir)` function defined next to the code it runs."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickerlake import analytics, learning, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_SUFFIX = "_query"


def discover_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in alphabetical order."""
    queries = {}
    for package in (plans, streaming, analytics, learning):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                name.removesuffix(_QUERY_SUFFIX): query
                for name, query in members.items()
                if name.endswith(_QUERY_SUFFIX)
            }
    return dict(sorted(queries.items()))
