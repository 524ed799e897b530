"""Predefined queries that run each job and report against a directory of Parquet tables.

Each query takes a SparkSession and the input directory, and returns a DataFrame. The input is read-only: queries that
write use their own store in the shared scratch directory and return the results read back from it.

Each module has a companion `_sql` module with a simple reference implementation in DuckDB SQL. The tests compare the
query results against it.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ["feed", "listings", "loading", "upkeep", "reports", "streams", "estimates"]


def by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    modules = [import_module(f"{__name__}.{area}") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
