"""Derive flags, risk scores and score explanations from the accounts matched by each signal."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, bit_or, expr, inline

from muletrace.operators.relational import union_all
from muletrace.rules import SIGNAL_POINTS, flag_name


def build_flag_table(accounts_by_signal: Mapping[str, DataFrame]) -> DataFrame:
    """Build a table with one row per flagged account and one flag column per signal.

    ``accounts_by_signal`` maps each signal name to a DataFrame with an ``account_id`` column, which may
    contain duplicates. All signals are combined in a single aggregation to avoid one join per signal.
    """
    hits = union_all(
        accounts.selectExpr("account_id", f"{1 << bit} AS signals")
        for bit, accounts in enumerate(accounts_by_signal.values())
    )
    flags = (
        f"int(getbit(signals, {bit})) AS {flag_name(signal)}"
        for bit, signal in enumerate(accounts_by_signal)
    )
    bitmasks = hits.groupBy("account_id").agg(bit_or("signals").alias("signals"))
    return bitmasks.selectExpr("account_id", *flags)


def with_flags(accounts: DataFrame, *flag_tables: DataFrame) -> DataFrame:
    """Left join each ``build_flag_table`` result to ``accounts``, filling missing flags with 0."""
    for flags in flag_tables:
        flag_columns = [name for name in flags.columns if name != "account_id"]
        accounts = accounts.join(flags, "account_id", "left").fillna(0, flag_columns)
    return accounts


def with_risk_score(flags: DataFrame) -> DataFrame:
    """Add ``risk_score``, the summed points of the signals that fired."""
    score_expr = " + ".join(
        f"{points} * {flag_name(signal)}" for signal, points in SIGNAL_POINTS.items()
    )
    return flags.withColumn("risk_score", expr(score_expr))


def explain_scores(scores: DataFrame) -> DataFrame:
    """Return one row per account and fired signal, with the signal's points and the total risk score."""
    return scores.filter("risk_score > 0").select(
        "account_id", inline(_fired_signals()), "risk_score"
    )


def format_fired_signals() -> Column:
    """Return the names of a row's fired signals as a sorted, comma-separated string."""
    return array_join(_fired_signals()["signal"], ",")


def _fired_signals() -> Column:
    signal_exprs = ", ".join(
        f"IF({flag_name(signal)} = 1, struct('{signal}' AS signal, {points} AS points), NULL)"
        for signal, points in sorted(SIGNAL_POINTS.items())
    )
    return expr(f"array_compact(array({signal_exprs}))")
