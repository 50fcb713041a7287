"""Query lookup by name for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from muletrace.queries import (
    exporting,
    groups,
    learning,
    loading,
    reporting,
    risk,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name, in pipeline order."""
    return {
        name: function
        for module in (
            loading,
            signals,
            groups,
            risk,
            exporting,
            reporting,
            streams,
            learning,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
