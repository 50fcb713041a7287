"""Cursor-based pagination of transactions by ``tx_id``, for consumers that read in bounded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from muletrace.functions.money import money_sum
from muletrace.operators.relational import top_n_rows, with_global_row_number

PAGE_SIZE = 25_000
_MAX_ID = 2**63 - 1


def filter_after_cursor(tx: DataFrame, cursor: int | None) -> DataFrame:
    """Return transactions with an id above ``cursor``, or all transactions if it is None."""
    return tx if cursor is None else tx.filter(col("tx_id") > cursor)


def get_next_page(
    tx: DataFrame, cursor: int | None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the next ``page_size`` rows after ``cursor`` (None for the first page), with ``page_position``.

    Only an id range wide enough to fill the page is scanned. If the table is roughly sorted by id,
    Parquet statistics skip the rest, so the cost of a page doesn't grow with the table.
    """
    remaining = filter_after_cursor(tx, cursor)
    range_size = 4 * page_size
    while (upper_bound := (cursor or 0) + range_size) <= _MAX_ID:
        candidates = remaining.filter(col("tx_id") <= upper_bound)
        if candidates.count() >= page_size:
            remaining = candidates
            break
        range_size *= 1024
    return top_n_rows(remaining, ["tx_id"], page_size, "page_position")


def describe_batches(
    tx: DataFrame,
    batch_size: int = PAGE_SIZE,
    batch_offset: int = 0,
    row_offset: int = 0,
) -> DataFrame:
    """Return one log row per batch of ``tx`` in cursor order, continuing the numbering from the given offsets."""
    numbered = with_global_row_number(
        tx.select("tx_id", "step", "amount"), ["tx_id"], "position"
    )
    batch_no = expr(f"{batch_offset} + 1 + (position - 1) div {batch_size}")
    return numbered.groupBy(batch_no.alias("batch_no")).agg(
        count("*").alias("row_count"),
        (F.max("position") + row_offset).alias("total_rows"),
        F.max("tx_id").alias("last_cursor"),
        F.max("step").alias("max_step"),
        money_sum("amount").alias("total_amount"),
    )
