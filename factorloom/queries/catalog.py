"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from factorloom.queries import (
    data_quality,
    exchange,
    holdings,
    loading,
    modelling,
    profiling,
    research,
    scoring,
    streams,
    trading,
)

_QUERY_MODULES = (
    loading,
    exchange,
    data_quality,
    holdings,
    scoring,
    trading,
    profiling,
    research,
    modelling,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
