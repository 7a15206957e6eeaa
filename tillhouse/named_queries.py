"""Look up queries by name and run them against a stored warehouse."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import RAW_TABLES

QUERY_PACKAGES = (
    "ingest",
    "marts",
    "plans",
    "quality",
    "profiling",
    "reports",
    "streaming",
    "sketches",
    "mining",
    "models",
)


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that can run on a snapshot directory, keyed by name."""
    modules = [
        importlib.import_module(f"tillhouse.{package}.queries")
        for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def query_warehouse(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a check or report on the stored raw tables without modifying them, and return the full result.

    Raises an error naming the missing inputs if any of the four raw tables is absent, or if the query
    also requires a pending export.
    """
    warehouse.require(RAW_TABLES)
    return get_snapshot_queries()[name](warehouse.spark, warehouse.root)
