"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleettrail.queries import (
    cleaning,
    collection,
    learning,
    loading,
    monitoring,
    network,
    operations,
    steps,
    streams,
)

_MODULES = (
    cleaning,
    steps,
    collection,
    loading,
    streams,
    monitoring,
    operations,
    network,
    learning,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
