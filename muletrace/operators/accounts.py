"""Helpers for building and querying the account graph of a transactions table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, xxhash64

from muletrace.functions.flags import as_flag
from muletrace.functions.steps import time_bucket, time_buckets
from muletrace.operators.relational import bloom_filter, skew_join, union_all
from muletrace.sources.scratch import materialize

MERCHANT_PREFIX = "M"


def is_merchant(account_col: str) -> Column:
    """Return 1 if ``account_col`` holds a merchant id, else 0."""
    return as_flag(col(account_col).startswith(MERCHANT_PREFIX))


def explode_by_account(tx: DataFrame) -> DataFrame:
    """Emit a sender row and a receiver row per transaction, adding ``account_id``, ``counterparty`` and ``sent``."""
    return tx.selectExpr(
        "*",
        "stack(2, name_orig, name_dest, true, name_dest, name_orig, false)"
        " AS (account_id, counterparty, sent)",
    )


def distinct_accounts(tx: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``is_merchant`` for each distinct sender or receiver."""
    account_ids = tx.select(
        explode(array("name_orig", "name_dest")).alias("account_id")
    ).distinct()
    return account_ids.withColumn("is_merchant", is_merchant("account_id"))


def undirected_edges(tx: DataFrame) -> DataFrame:
    """Return (``account_id``, ``counterparty``) edges in both directions per transaction, excluding self-transfers."""
    return explode_by_account(tx.filter("name_orig != name_dest")).select(
        "account_id", "counterparty"
    )


def directed_edges(tx: DataFrame) -> DataFrame:
    """Return one directed (``src``, ``dst``) edge per transaction, as input for the graph algorithms."""
    return tx.selectExpr("name_orig AS src", "name_dest AS dst")


def neighbourhood(tx: DataFrame, accounts: DataFrame, max_hops: int) -> DataFrame:
    """Return every ``account_id`` within ``max_hops`` upstream or downstream of ``accounts``."""
    frontiers = [
        accounts.select(
            "account_id", explode(array(lit(True), lit(False))).alias("sent")
        )
    ]
    for _ in range(max_hops):
        candidates = bloom_filter(
            explode_by_account(tx), frontiers[-1].select("account_id"), "account_id"
        )
        edges = skew_join(
            candidates, frontiers[-1], ["account_id", "sent"], "left_semi"
        )
        frontiers.append(
            materialize(
                edges.selectExpr("counterparty AS account_id", "sent").distinct(),
                "nearby",
            )
        )
    return union_all(frontiers).select("account_id").distinct()


def prefilter_by_time_gap(
    df: DataFrame, step_col: str, events: DataFrame, min_gap: int, max_gap: int
) -> DataFrame:
    """Prefilter ``df`` to rows whose ``step_col`` is ``min_gap`` to ``max_gap`` hours after one of ``events``.

    Uses a Bloom filter over time buckets to avoid shuffling ``df``, so some false positives remain.
    ``events`` has an account column and an hour column, and is matched on ``account_id``. Gaps may be negative.
    """
    bucket_hours = 4 * (max_gap - min_gap + 1)
    event_hour = col("hour").cast("long")
    bucket = explode(
        time_buckets(event_hour + min_gap, event_hour + max_gap, bucket_hours)
    )
    event_keys = events.toDF("account_id", "hour").withColumn("bucket", bucket)
    event_keys = event_keys.select(xxhash64("account_id", col("bucket").cast("long")))
    row_key = xxhash64(
        "account_id", time_bucket(col(step_col).cast("long"), bucket_hours).cast("long")
    )
    return bloom_filter(df.withColumn("_slot", row_key), event_keys, "_slot").drop(
        "_slot"
    )


def filter_between_accounts(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Keep the transactions whose sender and receiver are both in ``accounts``."""
    tx = bloom_filter(tx, accounts.select("account_id"), "name_orig", "name_dest")
    for join_key in ("name_orig", "name_dest"):
        tx = skew_join(
            tx,
            accounts.select(col("account_id").alias(join_key)),
            join_key,
            "left_semi",
        )
    return tx
