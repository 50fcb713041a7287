"""Detect drained accounts, where a payment leaves the balance near zero shortly after a receipt.

A payment needs only one matching receipt, so receipts are pre-aggregated to the best candidates.
This avoids a cross join of each account's receipts and payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode

from muletrace.functions.steps import time_bucket, time_buckets
from muletrace.operators.accounts import prefilter_by_time_gap
from muletrace.operators.relational import bloom_filter, skew_join, top_n_per_group
from muletrace.rules import AS_RUN_RULES, SPECIFIED_RULES, DrainRule, LowBalanceRule


def draining_payments(
    tx: DataFrame,
    rule: DrainRule = SPECIFIED_RULES.drain,
    relays: DataFrame | None = None,
) -> DataFrame:
    """Find payments whose remaining balance is a small fraction of a receipt from the same or preceding hours.

    Returns ``tx_id``, ``account_id`` (the sender), ``step`` and ``new_balance_orig``. Pass ``relays``, the ids of
    all accounts that both send and receive, to avoid shuffling the rows of other accounts.
    """
    receipts = bloom_filter(_select_receipts(tx), relays, "account_id").filter(
        "received IS NOT NULL"
    )
    if rule.min_inflow is not None:
        receipts = receipts.filter(col("received") >= rule.min_inflow)
    payments = bloom_filter(_select_payments(tx), relays, "account_id")
    if relays is not None:
        payments = prefilter_by_time_gap(
            payments,
            "step",
            receipts.select("account_id", "received_at"),
            0,
            rule.max_gap,
        )
        receipts = prefilter_by_time_gap(
            receipts,
            "received_at",
            payments.select("account_id", "step"),
            -rule.max_gap,
            0,
        )
    # Make buckets several times wider than the maximum gap so few receipts are replicated into a second bucket.
    bucket_width = 4 * (rule.max_gap + 1)
    largest_receipts = _top_receipts_per_group(
        receipts, ["account_id", "received_at"], "received"
    ).withColumn(
        "bucket",
        explode(
            time_buckets(
                col("received_at"), col("received_at") + rule.max_gap, bucket_width
            )
        ),
    )
    payments = payments.withColumn("bucket", time_bucket(col("step"), bucket_width))
    within_max_gap = (col("step") - col("received_at")).between(0, rule.max_gap)
    is_drained = col("new_balance_orig") < col("received") * rule.balance_share
    join_condition = within_max_gap & is_drained & _is_different_transaction()
    return skew_join(
        payments,
        largest_receipts,
        ["account_id", "bucket"],
        "left_semi",
        join_condition,
    ).drop("bucket")


def low_balance_payments(
    tx: DataFrame,
    rule: LowBalanceRule = AS_RUN_RULES.drain,
    relays: DataFrame | None = None,
) -> DataFrame:
    """Find payments that leave less than a fixed balance, shortly after a receipt or at any time before one.

    Takes the same ``relays`` and returns the same columns as ``draining_payments``.
    """
    latest_receipts = _top_receipts_per_group(
        bloom_filter(_select_receipts(tx), relays, "account_id"),
        ["account_id"],
        "received_at",
    )
    payments = bloom_filter(_select_payments(tx), relays, "account_id").filter(
        col("new_balance_orig") < rule.max_balance
    )
    within_max_gap = col("step") - col("received_at") <= rule.max_gap
    return skew_join(
        payments,
        latest_receipts,
        "account_id",
        "left_semi",
        within_max_gap & _is_different_transaction(),
    )


def drained_accounts(payments: DataFrame) -> DataFrame:
    """Aggregate draining payments into ``drain_count`` and ``first_drain_step`` per account."""
    return payments.groupBy("account_id").agg(
        count("*").alias("drain_count"), F.min("step").alias("first_drain_step")
    )


def _select_payments(tx: DataFrame) -> DataFrame:
    return tx.filter("step IS NOT NULL AND new_balance_orig IS NOT NULL").selectExpr(
        "tx_id", "name_orig AS account_id", "step", "new_balance_orig"
    )


def _select_receipts(tx: DataFrame) -> DataFrame:
    return tx.filter("step IS NOT NULL").selectExpr(
        "tx_id AS receipt_id",
        "name_dest AS account_id",
        "bigint(step) AS received_at",
        "amount AS received",
        "name_orig = name_dest AS from_itself",
    )


def _top_receipts_per_group(
    receipts: DataFrame, group_keys: Sequence[str], value_column: str
) -> DataFrame:
    """Keep at most three receipts per group, including the highest ``value_column`` any payment can match.

    A self-transfer is also a payment and must not match itself, so the top two self-transfers are kept.
    """
    top_external_receipts = (
        receipts.filter("NOT from_itself")
        .groupBy(*group_keys)
        .agg(F.max(value_column).alias(value_column))
    )
    self_transfers = receipts.filter("from_itself").select(
        *group_keys, value_column, "receipt_id"
    )
    top_self_transfers = top_n_per_group(
        self_transfers, group_keys, [desc(value_column), "receipt_id"], 2
    )
    return top_external_receipts.unionByName(
        top_self_transfers, allowMissingColumns=True
    )


def _is_different_transaction() -> Column:
    return ~col("receipt_id").eqNullSafe(col("tx_id"))
