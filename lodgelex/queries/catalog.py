"""Lookup of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lodgelex.queries import (
    builds,
    classes,
    estimates,
    features,
    identity,
    learning,
    quality,
    raw_files,
    store,
    streams,
    vectors,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    raw_files,
    identity,
    features,
    quality,
    store,
    classes,
    vectors,
    vocabulary,
    estimates,
    builds,
    streams,
    learning,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
