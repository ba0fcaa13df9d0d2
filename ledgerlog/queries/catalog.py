"""Registry of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerlog.queries import (
    errors,
    estimates,
    evidence,
    ledger,
    logs,
    losses,
    overdrafts,
    service,
    stores,
    subscribers,
)

_MODULES = (
    logs,
    ledger,
    losses,
    overdrafts,
    subscribers,
    errors,
    service,
    stores,
    evidence,
    estimates,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
