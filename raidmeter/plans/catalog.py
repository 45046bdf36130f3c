"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from raidmeter.plans import (
    encounters,
    estimates,
    files,
    lines,
    live,
    meters,
    rotations,
    standings,
    timelines,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    lines,
    encounters,
    meters,
    timelines,
    rotations,
    standings,
    live,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}
