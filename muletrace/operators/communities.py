"""Internal and outgoing money flows for each community of accounts.

``nodes`` is any table that maps each ``account_id`` to at most one ``community_id``. An account that is missing
from it or has a null ``community_id`` belongs to no community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from muletrace.functions.flags import as_flag
from muletrace.functions.money import exceeds_multiple, money_total
from muletrace.operators.buckets import bucketed_join, partition_by_key, replace_keys
from muletrace.operators.relational import skew_join
from muletrace.rules import AS_RUN_RULES, LowCashoutRule
from muletrace.sources.schemas import CASH_OUT


def with_communities(tx: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the sender's ``from_community`` and the receiver's ``to_community``, null if unassigned."""
    members = nodes.filter("community_id IS NOT NULL")
    for join_key, community_column in (
        ("name_orig", "from_community"),
        ("name_dest", "to_community"),
    ):
        tx = skew_join(
            tx,
            members.selectExpr(
                f"account_id AS {join_key}", f"community_id AS {community_column}"
            ),
            join_key,
            "left",
        )
    return tx


def internal_transactions(tx: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the transactions whose sender and receiver share a community, adding it as ``community_id``."""
    internal_tx = with_communities(tx, nodes).filter("from_community = to_community")
    return internal_tx.select(*tx.columns, col("from_community").alias("community_id"))


def community_flows(tx: DataFrame, nodes: DataFrame, buckets: int = 0) -> DataFrame:
    """Aggregate transactions by the sender's community in one pass, with each amount as a ``money_total``.

    ``internal_count`` and ``internal_amount`` cover transactions within the community, ``outgoing_amount`` covers
    the rest, and ``cashout_count`` and ``cashout_amount`` cover all cash-outs regardless of destination.
    """
    is_internal = col("from_community").eqNullSafe(col("to_community"))
    is_cashout = col("is_cashout")
    projected_tx = tx.select(
        "name_orig",
        "name_dest",
        "amount",
        (col("tx_type") == CASH_OUT).alias("is_cashout"),
    )
    members = nodes.filter("community_id IS NOT NULL").select(
        "account_id", "community_id"
    )
    # Join on the sender last, so that each sender's rows are partially aggregated before the shuffle by community.
    alias_lists = ("name_dest", "to_community"), ("name_orig", "from_community")
    return (
        replace_keys(projected_tx, members, *alias_lists, how="left", buckets=buckets)
        .filter("from_community IS NOT NULL")
        .groupBy(col("from_community").alias("community_id"))
        .agg(
            count_if(is_internal).alias("internal_count"),
            money_total("amount", is_internal).alias("internal_amount"),
            money_total("amount", ~is_internal).alias("outgoing_amount"),
            count_if(is_cashout).alias("cashout_count"),
            money_total("amount", is_cashout).alias("cashout_amount"),
        )
    )


def community_statistics(flows: DataFrame) -> DataFrame:
    """Return internal ``transaction_count`` and ``total_amount`` for communities with multiple internal transactions."""
    return _filter_active_communities(flows).selectExpr(
        "community_id",
        "internal_count AS transaction_count",
        "internal_amount.value AS total_amount",
    )


def cashout_profiles(
    flows: DataFrame, rule: LowCashoutRule = AS_RUN_RULES.dense
) -> DataFrame:
    """Return ``community_statistics`` plus cash-out metrics and a ``dense_flag`` for low cash-out activity."""
    has_few_cashouts = col("cashout_count").between(
        rule.min_cashouts, rule.max_cashouts
    )
    is_dense = has_few_cashouts & exceeds_multiple(
        "internal_amount", rule.ratio, "cashout_amount"
    )
    return _filter_active_communities(flows).select(
        "community_id",
        col("internal_count").alias("transaction_count"),
        col("internal_amount.value").alias("total_amount"),
        col("cashout_amount.value").alias("out_amount"),
        "cashout_count",
        as_flag(is_dense).alias("dense_flag"),
    )


def with_community_statistics(
    accounts: DataFrame, nodes: DataFrame, statistics: DataFrame, buckets: int = 0
) -> DataFrame:
    """Add each account's ``community_id`` and that community's transaction count and amount, null if missing."""
    community_stats = statistics.selectExpr(
        "community_id",
        "transaction_count AS community_transaction_count",
        "total_amount AS community_total_amount",
    )
    nodes = nodes.select("account_id", "community_id")
    accounts_with_community = accounts.join(
        partition_by_key(nodes, "account_id", buckets) if buckets else nodes,
        "account_id",
        "left",
    )
    return bucketed_join(
        accounts_with_community, community_stats, "community_id", "left", buckets
    )


def active_members(nodes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return ``account_id`` and ``community_id`` for the ``accounts`` that belong to a community."""
    members = nodes.filter("community_id IS NOT NULL").select(
        "account_id", "community_id"
    )
    return members.join(accounts.select("account_id"), "account_id", "left_semi")


def _filter_active_communities(flows: DataFrame) -> DataFrame:
    return flows.filter("internal_count > 1")
