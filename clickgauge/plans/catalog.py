"""Registry of all queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickgauge.plans import (
    estimates,
    experiments,
    exports,
    feed,
    inference,
    predictions,
    readers,
    reports,
    state,
    streams,
)

MODULES = (
    reports,
    exports,
    feed,
    state,
    experiments,
    inference,
    readers,
    estimates,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
