"""Registry of the built-in jobs and reports."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.queries import (
    arrivals,
    customers,
    estimates,
    files,
    increments,
    predictions,
    products,
    quality,
    returns,
    revenue,
    streams,
    upkeep,
    warehouse,
)

_LOADING = (warehouse, files, quality, arrivals, increments, streams, upkeep)
_ANALYSIS = (revenue, returns, customers, products, estimates, predictions)


def get_query_functions() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_LOADING, *_ANALYSIS)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
