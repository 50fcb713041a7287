"""Convert a ``step``, the payment service's hour counter, to calendar time.

Step 1 is the first hour of ``FIRST_DAY``. All conversions use integer date arithmetic, so results are
independent of the session time zone and locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    floor,
    format_string,
    get,
    lit,
    pmod,
    sequence,
    weekday,
)

FIRST_DAY = "2026-03-01"
HOURS_PER_DAY = 24
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def step_day(step: str) -> Column:
    """Return the step's offset in whole days from ``FIRST_DAY``; negative for steps below 1."""
    return floor((col(step).cast("long") - 1) / HOURS_PER_DAY).cast("int")


def step_to_day(step: int) -> int:
    """Compute ``step_day`` for a Python integer, to identify the partitions that store the step."""
    return (step - 1) // HOURS_PER_DAY


def step_date(step: str) -> Column:
    """Return the calendar date of the step."""
    return date_add(lit(FIRST_DAY).cast("date"), step_day(step))


def step_hour(step: str) -> Column:
    """Return the hour of the day, 0 to 23."""
    return pmod(col(step).cast("long") - 1, lit(HOURS_PER_DAY)).cast("int")


def step_datetime(step: str) -> Column:
    """Format the step's start time as a string, such as ``2026-03-01 05:00:00``."""
    return format_string(
        "%s %02d:00:00", step_date(step).cast("string"), step_hour(step)
    )


def step_weekday(step: str) -> Column:
    """Return the step's weekday name in English."""
    return get(lit(list(WEEKDAYS)), weekday(step_date(step)))


def time_bucket(step: Column, bucket_hours: int) -> Column:
    """Return the index of the step's time bucket. Using it as a join key bounds the time gap between matched rows."""
    return floor(step / bucket_hours)


def time_buckets(first_step: Column, last_step: Column, bucket_hours: int) -> Column:
    """Return an array of the time bucket indices covering ``first_step`` through ``last_step``."""
    return sequence(
        time_bucket(first_step, bucket_hours), time_bucket(last_step, bucket_hours)
    )
