"""Predefined queries. Each takes a SparkSession and an input folder, and returns a DataFrame.

Queries that write data use a temporary directory scoped to the application's lifetime; the jobs in
`tipsight.plans` and `tipsight.streaming` take a persistent output path instead. Where a query can
be expressed in plain SQL, an accompanying `*_SQL` constant provides the DuckDB equivalent, and the
tests check that the results match.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
