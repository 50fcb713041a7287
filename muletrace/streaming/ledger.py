"""Per-stream transaction history for rules that late-arriving data can trigger.

Each micro-batch uses it to apply the batch operator to only the hours around its own transactions. This keeps
a single definition of each rule and, unlike keyed state, distributes a hot account across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set

from muletrace.functions.steps import step_to_day, step_day
from muletrace.operators.cleaning import has_both_accounts
from muletrace.sources.schemas import INT, TRANSACTION_SCHEMA, schema
from muletrace.sources.tables import Table


def expand_hours(hours: Iterable[int], margin: int) -> list[int]:
    """Return the sorted, distinct hours within ``margin`` of any of ``hours``, inclusive."""
    return sorted(
        {hour + offset for hour in hours for offset in range(-margin, margin + 1)}
    )


class Ledger:
    """A deduplicated, day-partitioned table of the transactions that have both accounts and a step."""

    def __init__(self, folder: str) -> None:
        self._table = Table(
            f"{folder}/ledger", schema(TRANSACTION_SCHEMA, day=INT), partition="day"
        )

    def record(self, batch_df: DataFrame) -> list[int]:
        """Insert the batch's new valid transactions and return the distinct hours of all its valid ones."""
        valid_df = batch_df.filter(has_both_accounts() & col("step").isNotNull())
        self._table.insert_missing(
            valid_df.withColumn("day", step_day("step")), "tx_id"
        )
        return valid_df.agg(collect_set("step")).first()[0]

    def during(self, spark: SparkSession, hours: list[int]) -> DataFrame:
        """Return the recorded transactions for the given hours, pruning all other day partitions."""
        days = sorted({step_to_day(hour) for hour in hours})
        return self._table.read(spark).filter(
            col("day").isin(days) & col("step").isin(hours)
        )
