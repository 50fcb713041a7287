"""Strict numeric parsing of raw string columns. Anything other than a plain decimal number becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, regexp_extract, translate, when

# A bare cast would also accept NaN, Infinity, hexadecimal and suffixes such as 12.5d.
DECIMAL_NUMBER = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
_DOUBLE_DIGITS = 15
_LONG_NUMBER_PATTERN = rf"\A( *[+-]?[0.]*[0-9.]{{0,{_DOUBLE_DIGITS}}})([0-9.]*)(.*)"


def parse_double(text: str) -> Column:
    """Parse column ``text`` as a double, returning null for invalid or out-of-range values."""
    value = when(col(text).rlike(DECIMAL_NUMBER), col(text).try_cast("double"))
    return when(F.abs(value) < float("inf"), value)


def parse_int(text: str) -> Column:
    """Parse column ``text`` as a 32-bit integer, truncating toward zero. Invalid or out-of-range values become null."""
    # Zero out digits beyond double precision first, or 7.99999999999999999999 would round up to 8.
    significant, excess, exponent = (
        regexp_extract(text, _LONG_NUMBER_PATTERN, group) for group in (1, 2, 3)
    )
    truncated = concat(significant, translate(excess, "123456789", "0" * 9), exponent)
    normalized = when(length(text) > _DOUBLE_DIGITS, truncated).otherwise(col(text))
    return when(
        col(text).rlike(DECIMAL_NUMBER), normalized.try_cast("double").try_cast("int")
    )
