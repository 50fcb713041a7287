"""Helpers for flag columns. Flags are non-null integers (1 or 0) so they can be summed and weighted."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, when


def as_flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(operator.and_, (col(name).isNotNull() for name in columns))
