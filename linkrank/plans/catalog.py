"""Catalog for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from linkrank.plans import (
    chains,
    estimates,
    files,
    maintenance,
    models,
    preparation,
    ranking,
    reports,
    steps,
    streams,
    structure,
)

_QUERY_MODULES = (
    chains,
    files,
    preparation,
    steps,
    ranking,
    reports,
    structure,
    maintenance,
    streams,
    estimates,
    models,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
