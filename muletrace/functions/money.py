"""Monetary aggregations that are exact to the cent, regardless of row order.

Each amount is split into whole blocks and a remainder in cents, and both parts are summed as whole numbers. This
is much cheaper than summing high-precision decimals and, unlike a single sum of cents, scales to trillions of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    try_multiply,
    try_sum,
    when,
)

# A power of two, so splitting a double into blocks introduces no rounding error.
_BLOCK = 2**13


def money_sum(amount_col: str, where: Column | None = None) -> Column:
    """Sum ``amount_col`` as a double over rows matching ``where``. Ignores nulls and returns 0 for empty input."""
    blocks, cents = _partial_sums(amount_col, where)
    return coalesce((blocks * (100 * _BLOCK) + cents) / 100, lit(0.0))


def exact_sum(amount_col: str, where: Column | None = None) -> Column:
    """Compute ``money_sum`` as a decimal, returning null on overflow."""
    blocks, cents = (
        coalesce(part, lit(0)) for part in _partial_sums(amount_col, where)
    )
    return blocks.try_cast("decimal(28,0)") * _BLOCK + cents * lit(Decimal("0.01"))


def money_total(amount_col: str, where: Column | None = None) -> Column:
    """Sum into a struct of ``value`` (double) and ``exact`` (decimal) for comparison, sorting or re-aggregation."""
    exact = exact_sum(amount_col, where)
    return struct(
        coalesce(exact.cast("double"), money_sum(amount_col, where)).alias("value"),
        exact.alias("exact"),
    )


def sum_of_totals(total_col: str) -> Column:
    """Sum a ``money_total`` column as a double. Exact if every row is exact; returns 0 for empty input."""
    exact = col(total_col)["exact"]
    value = col(total_col)["value"]
    exact_result = when(count(exact) == count(value), try_sum(exact).cast("double"))
    return coalesce(exact_result, F.sum(value), lit(0.0))


def exceeds_multiple(total_col: str, factor: float, other_col: str) -> Column:
    """Check if one ``money_total`` strictly exceeds ``factor`` times another. Uses doubles only on decimal overflow."""
    left, right = col(total_col), col(other_col)
    exact_result = left["exact"] > try_multiply(
        right["exact"], lit(Decimal(str(factor)))
    )
    return coalesce(exact_result, left["value"] > right["value"] * factor)


def _partial_sums(amount_col: str, where: Column | None) -> list[Column]:
    blocks = expr(f"({amount_col} - {amount_col} % {_BLOCK}) / {_BLOCK}")
    cents = expr(f"bigint({amount_col} % {_BLOCK} * 100 + signum({amount_col}) / 2)")
    return [
        F.sum(part if where is None else when(where, part)) for part in (blocks, cents)
    ]
