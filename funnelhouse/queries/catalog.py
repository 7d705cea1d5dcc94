"""Catalog of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelhouse.queries import (
    audits,
    cleaning,
    daily,
    estimates,
    files,
    insights,
    leads,
    streams,
    syncs,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            syncs,
            files,
            cleaning,
            leads,
            daily,
            audits,
            insights,
            estimates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
