"""Tests for monetary aggregation, number parsing and date/time functions."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

from muletrace.functions import steps
from muletrace.functions.money import (
    exact_sum,
    exceeds_multiple,
    money_sum,
    money_total,
    sum_of_totals,
)
from muletrace.functions.parsing import parse_double, parse_int
from muletrace.sources.schemas import DOUBLE, INT, STRING, schema
from tests.support import create_df

AMOUNT_SCHEMA = schema(amount=DOUBLE)


def test_sums_are_exact_where_double_addition_loses_precision(spark):
    rng = random.Random(1)
    large_cents = [rng.randrange(10**15) for _ in range(300)]
    cents = [
        *large_cents,
        *(rng.randrange(-(10**7), 10**7) for _ in range(300)),
        *(-value for value in large_cents),
    ]
    amounts_df = create_df(
        spark, [(value / 100,) for value in cents] + [(None,)], AMOUNT_SCHEMA
    )
    exact, as_double, naive = amounts_df.agg(
        exact_sum("amount"), money_sum("amount"), F.sum("amount")
    ).first()
    assert exact == Decimal(sum(cents)) / 100
    assert as_double == sum(cents) / 100 != naive


def test_sum_is_zero_when_no_rows_match(spark):
    amounts_df = create_df(spark, [(None,), (5.0,)], AMOUNT_SCHEMA)
    is_negative = col("amount") < 0
    assert tuple(
        amounts_df.agg(
            money_sum("amount", is_negative), exact_sum("amount", is_negative)
        ).first()
    ) == (0, 0)


def test_money_sum_handles_decimal_overflow(spark):
    assert create_df(spark, [(1e300,), (1.0,)], AMOUNT_SCHEMA).agg(
        money_sum("amount")
    ).first()[0] == pytest.approx(1e300)


@pytest.mark.parametrize(
    ("inside", "outside", "exceeds"),
    [
        (1e35, 1.0, True),
        (1.0, 1e35, False),
        (4e35, 1e35, True),
        (8e31, 8e31, False),
        (0.9, 0.3, False),
    ],
)
def test_compares_and_sums_totals_within_and_beyond_decimal_range(
    spark, inside, outside, exceeds
):
    amounts_df = create_df(
        spark, [(inside, outside)], schema(inside=DOUBLE, outside=DOUBLE)
    )
    totals_df = amounts_df.agg(
        *(money_total(name).alias(name) for name in amounts_df.columns)
    )
    assert totals_df.select(
        "inside.value", exceeds_multiple("inside", 3, "outside")
    ).first() == (inside, exceeds)
    exploded_df = totals_df.select(explode(array("inside", "outside")).alias("total"))
    assert exploded_df.agg(sum_of_totals("total")).first()[0] == pytest.approx(
        inside + outside
    )


def test_parsers_accept_only_finite_decimal_numbers(spark):
    # Synthetic edge-case and malformed fields, mapped to their expected (double, integer) values.
    expected = {
        "1.25E7": (1.25e7, 12_500_000),
        " 5.00 ": (5.0, 5),
        "-7.75": (-7.75, -7),
        "+.5": (0.5, 0),
        "7.99999999999999999999": (8.0, 7),
        " -799999999999999999999e-20 ": (-8.0, -7),
        "0.000000000000000000001299999999999999999999e22": (13.0, 12),
        "2147483647.9": (2147483647.9, 2147483647),
        "2147483648": (2147483648.0, None),
        **dict.fromkeys(
            [
                "",
                " ",
                ".",
                "n/a",
                "NaN",
                "Infinity",
                "12.5d",
                "0x10",
                "1e999",
                "\t5",
                "١٢",
            ],
            (None, None),
        ),
    }
    texts_df = create_df(spark, [(text,) for text in expected], schema(text=STRING))
    parsed = texts_df.select("text", parse_double("text"), parse_int("text")).collect()
    assert {text: (as_double, as_int) for text, as_double, as_int in parsed} == expected


def test_step_conversion_ignores_daylight_saving_time(spark):
    steps_df = create_df(spark, [(step,) for step in range(1, 800)], schema(step=INT))
    converters = (
        steps.step_datetime,
        steps.step_date,
        steps.step_hour,
        steps.step_weekday,
        steps.step_day,
    )
    for step, text, date, hour, weekday, day in steps_df.select(
        "step", *(convert("step") for convert in converters)
    ).collect():
        expected_dt = datetime(2026, 3, 1) + timedelta(hours=step - 1)
        assert (text, date, hour) == (
            str(expected_dt),
            expected_dt.date(),
            expected_dt.hour,
        )
        assert (weekday, day) == (
            steps.WEEKDAYS[expected_dt.weekday()],
            steps.step_to_day(step),
        )
