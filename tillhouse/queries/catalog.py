"""Query lookup by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    feed,
    files,
    loads,
    orders,
    quality,
    reports,
    runs,
    streams,
    totals,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (files, feed, orders, totals, quality, runs, loads, reports, streams)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def describe_queries() -> str:
    """Return help text listing each query's name and docstring."""
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in discover_queries().items()
    )
