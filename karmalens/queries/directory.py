"""Registry of the built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from karmalens.queries import (
    activity,
    clustering,
    dumps,
    estimates,
    jobs,
    labels,
    learning,
    profiles,
    refresh,
    stages,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TEXT_MODULES = (jobs, dumps, stages)
_TABLE_MODULES = (
    activity,
    profiles,
    clustering,
    labels,
    refresh,
    streams,
    estimates,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_TEXT_MODULES, *_TABLE_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
