"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from scoremill.plans import (
    analytics,
    audits,
    batch_scores,
    estimates,
    fair_play,
    live_tables,
    live_windows,
    loading,
    reports,
    upkeep,
)

_MODULES = (
    batch_scores,
    loading,
    reports,
    upkeep,
    audits,
    analytics,
    fair_play,
    live_windows,
    live_tables,
    estimates,
)


def get_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
