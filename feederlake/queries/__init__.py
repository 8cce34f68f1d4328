"""Predefined queries: each takes a SparkSession and a data folder, and returns a DataFrame.

The folder is treated as read-only (see `feederlake.grid.Grid`). Queries that write tables use a new
lake under `spark.checkpoint.dir`; use `feederlake.jobs` to maintain your own lake.

Each module has a matching `*_sql` module with equivalent DuckDB queries, used by the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feederlake.queries import (
    continuity,
    events,
    forecasts,
    health,
    live,
    losses,
    merges,
    messages,
    network,
    quality,
    readings,
    runs,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    messages,
    quality,
    events,
    readings,
    continuity,
    health,
    losses,
    network,
    runs,
    merges,
    live,
    forecasts,
)


def catalog() -> dict[str, Query]:
    """Return all public queries, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
