"""Predefined plans over a data directory: functions that take (spark, data_dir) and return a DataFrame.

Plans that write data also accept ``output``. If it is omitted, they write to scratch storage that lasts
for the lifetime of the application. Plans that can be expressed in SQL have an accompanying ``*_SQL``
constant with the equivalent DuckDB query, and the tests compare the two results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastemill.plans import (
    evaluation,
    genres,
    live,
    loading,
    modelling,
    neighbours,
    profiling,
    serving,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in (
            loading,
            profiling,
            modelling,
            evaluation,
            serving,
            genres,
            neighbours,
            live,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
