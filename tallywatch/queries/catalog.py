"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywatch.queries import (
    alerts,
    audits,
    cleaning,
    estimates,
    jobs,
    matching,
    streams,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public DataFrame-returning functions, keyed by name."""
    return {
        name: function
        for module in (
            jobs,
            cleaning,
            alerts,
            audits,
            timelines,
            matching,
            estimates,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
