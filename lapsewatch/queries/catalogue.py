"""Discovery of built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from lapsewatch.queries import (
    evaluation,
    features,
    labels,
    loading,
    preparation,
    quality,
    reports,
    streams,
    training,
)

_QUERY_MODULES = (
    loading,
    quality,
    features,
    labels,
    preparation,
    training,
    evaluation,
    reports,
    streams,
)


def discover_queries() -> dict[str, Callable]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
