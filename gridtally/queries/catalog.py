"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridtally.queries import (
    accounts,
    customers,
    estimates,
    filings,
    gaps,
    incremental,
    models,
    quality,
    readings,
    reconciliation,
    usage,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    readings,
    gaps,
    estimates,
    quality,
    usage,
    customers,
    accounts,
    filings,
    reconciliation,
    incremental,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
