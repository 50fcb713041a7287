"""Detect suspicious rings: small communities whose internal volume far exceeds their outgoing volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, min_by, struct

from muletrace.functions.money import (
    exceeds_multiple,
    money_sum,
    money_total,
    sum_of_totals,
)
from muletrace.graph.components import connected_components
from muletrace.operators import cycles
from muletrace.operators.accounts import explode_by_account
from muletrace.operators.communities import internal_transactions, with_communities
from muletrace.operators.degrees import account_degrees
from muletrace.operators.relational import (
    bloom_filter,
    skew_join,
    with_global_row_number,
)
from muletrace.rules import SPECIFIED_RULES, CycleRule, RingRule
from muletrace.sources.scratch import materialize


def filter_ring_candidates(
    flows: DataFrame, rule: RingRule = SPECIFIED_RULES.ring
) -> DataFrame:
    """Filter ``community_flows`` by the rule's internal-to-outgoing ratio, regardless of community size."""
    return flows.filter(
        exceeds_multiple("internal_amount", rule.ratio, "outgoing_amount")
    )


def find_rings(
    flows: DataFrame, members: DataFrame, rule: RingRule = SPECIFIED_RULES.ring
) -> DataFrame:
    """Find the communities in ``community_flows`` that qualify as rings.

    ``members`` must include the ``active_members`` of every community that passes ``filter_ring_candidates``.
    Returns ``community_id``, ``member_count``, ``internal_count``, ``internal_amount`` and
    ``outgoing_amount``. A community with no sent transactions has no flows and is excluded.
    """
    member_counts = members.groupBy("community_id").agg(
        count("*").alias("member_count")
    )
    small_communities = member_counts.filter(
        col("member_count").between(rule.min_members, rule.max_members)
    )
    return small_communities.join(
        filter_ring_candidates(flows, rule), "community_id"
    ).selectExpr(
        "community_id",
        "member_count",
        "internal_count",
        "internal_amount.value AS internal_amount",
        "outgoing_amount.value AS outgoing_amount",
    )


def get_ring_members(rings: DataFrame, members: DataFrame) -> DataFrame:
    """Return ``account_id``, ``community_id`` and ``member_count`` for the ``members`` that belong to a ring."""
    return skew_join(
        members, rings.select("community_id", "member_count"), "community_id"
    )


def rank_rings_by_volume(rings: DataFrame) -> DataFrame:
    """Add ``volume_rank``, where 1 is the ring with the largest internal amount."""
    return with_global_row_number(
        rings, [desc("internal_amount"), "community_id"], "volume_rank"
    )


def with_ring_activity(
    rings: DataFrame, accounts: DataFrame, facts: DataFrame
) -> DataFrame:
    """Add ``max_risk_score`` and the intra-ring ``fact_count`` and ``fact_amount`` to the ring dimension."""
    members = accounts.filter("in_suspicious_ring_flag = 1")
    max_scores = members.groupBy("community_id").agg(
        F.max("risk_score").alias("max_risk_score")
    )
    facts_by_ring = internal_transactions(
        _prefilter_member_transactions(facts, members), members
    ).groupBy("community_id")
    totals = facts_by_ring.agg(
        count("*").alias("fact_count"), money_sum("amount").alias("fact_amount")
    )
    return (
        rings.join(max_scores, "community_id")
        .join(totals, "community_id", "left")
        .fillna(0)
    )


def compute_member_turnover(tx: DataFrame, ring_members: DataFrame) -> DataFrame:
    """Add each member's intra-ring totals, ``sent_inside`` and ``received_inside``."""
    turnover = (
        explode_by_account(internal_transactions(tx, ring_members))
        .groupBy("account_id")
        .agg(
            money_sum("amount", col("sent")).alias("sent_inside"),
            money_sum("amount", ~col("sent")).alias("received_inside"),
        )
    )
    return ring_members.join(turnover, "account_id", "left").fillna(
        0, ["sent_inside", "received_inside"]
    )


def aggregate_intra_ring_edges(tx: DataFrame, ring_members: DataFrame) -> DataFrame:
    """Compute ``tx_count``, ``volume``, ``first_step`` and ``last_step`` per sender-receiver edge in each ring."""
    return (
        internal_transactions(tx, ring_members)
        .groupBy("community_id", "name_orig", "name_dest")
        .agg(
            count("*").alias("tx_count"),
            money_sum("amount").alias("volume"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )


def get_inter_ring_transactions(tx: DataFrame, ring_members: DataFrame) -> DataFrame:
    """Return transactions between different rings, with ``from_community`` and ``to_community``."""
    return with_communities(
        _prefilter_member_transactions(tx, ring_members), ring_members
    ).filter("from_community != to_community")


def _prefilter_member_transactions(tx: DataFrame, members: DataFrame) -> DataFrame:
    return bloom_filter(tx, members.select("account_id"), "name_orig", "name_dest")


def aggregate_inter_ring_flows(tx: DataFrame, ring_members: DataFrame) -> DataFrame:
    """Compute ``tx_count`` and ``volume`` (a ``money_total``) for each ordered pair of rings with transactions."""
    return (
        get_inter_ring_transactions(tx, ring_members)
        .groupBy("from_community", "to_community")
        .agg(count("*").alias("tx_count"), money_total("amount").alias("volume"))
    )


def rank_flows_by_volume(flows: DataFrame) -> DataFrame:
    """Add ``volume_rank`` to the output of ``aggregate_inter_ring_flows``, where 1 is the largest flow."""
    ranked = with_global_row_number(
        flows, [desc("volume"), "from_community", "to_community"], "volume_rank"
    )
    return ranked.withColumn("volume", col("volume.value"))


def find_ring_networks(rings: DataFrame, flows: DataFrame) -> DataFrame:
    """Return each ring's network (its connected component in the flow graph) and that network's totals."""
    flows = materialize(flows, "ring-flows")
    edges = flows.selectExpr("from_community AS src", "to_community AS dst")
    networks = connected_components(
        rings.selectExpr("community_id AS node"), edges
    ).selectExpr("node AS community_id", "component AS network_id")
    outflows = flows.selectExpr("from_community AS community_id", "volume")
    ring_metrics = rings.select("community_id", "member_count").unionByName(
        outflows, allowMissingColumns=True
    )
    totals = (
        skew_join(ring_metrics, networks, "community_id")
        .groupBy("network_id")
        .agg(
            count("member_count").alias("ring_count"),
            F.sum("member_count").alias("account_count"),
            sum_of_totals("volume").alias("cross_volume"),
        )
    )
    return skew_join(networks, totals, "network_id")


def summarize_intra_ring_cycles(
    tx: DataFrame, ring_members: DataFrame, rule: CycleRule = SPECIFIED_RULES.cycle
) -> DataFrame:
    """Compute ``cycle_count``, ``members_in_cycles`` and ``cycled_amount`` for cycles contained in each ring."""
    projected_tx = tx.select("name_orig", "name_dest", "step", "amount")
    internal_tx = materialize(
        internal_transactions(projected_tx, ring_members), "ring-transactions"
    )
    links = cycles.cycle_links(internal_tx, account_degrees(internal_tx), rule)
    anchor_counts = cycles.count_cycles(internal_tx, links, rule).filter(
        "account_id = anchor"
    )
    cycle_counts = (
        skew_join(anchor_counts, ring_members, "account_id")
        .groupBy("community_id")
        .agg(F.sum("cycle_count").alias("cycle_count"))
    )
    cycle_totals = (
        cycles.cycle_transactions(internal_tx, links, rule)
        .groupBy("community_id")
        .agg(
            count_distinct("name_orig").alias("members_in_cycles"),
            money_sum("amount").alias("cycled_amount"),
        )
    )
    ring_ids = ring_members.select("community_id").distinct()
    return (
        ring_ids.join(cycle_counts, "community_id", "left")
        .join(cycle_totals, "community_id", "left")
        .fillna(0)
    )


def find_ring_leaders(ring_members: DataFrame, pageranks: DataFrame) -> DataFrame:
    """Return the member with the highest ``pagerank`` in each ring and its share of the ring's total."""
    # Round so that floating-point noise does not break ties between equally ranked members.
    sort_key = struct(-F.round("pagerank", 9), "account_id")
    return (
        ring_members.join(pageranks, "account_id")
        .groupBy("community_id")
        .agg(
            min_by("account_id", sort_key).alias("leader_id"),
            F.max("pagerank").alias("top_pagerank"),
            (F.max("pagerank") / F.sum("pagerank")).alias("pagerank_share"),
        )
    )
