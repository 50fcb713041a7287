"""Runs whose stages are computed when first asked for, and then only once.

A caller therefore pays for just the stages that it reads, and threads that need the same one share it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Hashable
from functools import partial, wraps
from typing import Any, TypeVar

from pyspark.sql import DataFrame

from muletrace.session import run_concurrently

T = TypeVar("T")


class StagedRun:
    """A computation over the transactions ``tx`` that keeps its intermediate results."""

    def __init__(self, tx: DataFrame) -> None:
        self.tx = tx
        self._locks: dict[Hashable, threading.Lock] = {}
        self._results: dict[Hashable, Any] = {}

    def once(self, key: Hashable, compute: Callable[[], T]) -> T:
        """The result of the first successful ``compute`` under ``key``."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._results:
                self._results[key] = compute()
            return self._results[key]

    def together(self, *stages: Callable[[], Any]) -> list[Any]:
        """Compute independent stages side by side."""
        return run_concurrently(self.tx.sparkSession, *stages)


def stage(compute: Callable[[Any], Any]) -> property:
    """Turn a method of a ``StagedRun`` into a property that is computed once."""

    @wraps(compute)
    def kept(run: StagedRun) -> Any:
        return run.once(compute.__name__, partial(compute, run))

    return property(kept)
