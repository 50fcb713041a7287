"""Case studies: all transactions of selected accounts or rings, enriched with detection results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from muletrace.operators import cycles
from muletrace.operators.accounts import (
    filter_between_accounts,
    explode_by_account,
    neighbourhood,
)
from muletrace.operators.degrees import account_degrees
from muletrace.operators.relational import bloom_filter, skew_join, with_membership_flag
from muletrace.operators.reports import get_top_risk_accounts
from muletrace.operators.scoring import format_fired_signals
from muletrace.rules import SPECIFIED_RULES, CycleRule
from muletrace.sources.scratch import materialize

_DETAIL_COLUMNS = ("step", "tx_type", "amount")


def account_cases(
    tx: DataFrame, scores: DataFrame, cashout_legs: DataFrame, count: int = 3
) -> DataFrame:
    """Return one row per account and transaction for the ``count`` highest-risk accounts."""
    top_accounts = get_top_risk_accounts(scores, count).select(
        "account_id", "risk_score", format_fired_signals().alias("signals")
    )
    account_tx = explode_by_account(tx).filter("sent OR name_orig != name_dest")
    case_tx = account_tx.join(broadcast(top_accounts), "account_id")
    counterparty_scores = scores.selectExpr(
        "account_id AS counterparty", "risk_score AS counterparty_score"
    )
    case_tx = skew_join(
        case_tx,
        bloom_filter(
            counterparty_scores, case_tx.select("counterparty"), "counterparty"
        ),
        "counterparty",
    )
    return with_membership_flag(
        case_tx, cashout_legs, "tx_id", "transfer_cashout_flag"
    ).selectExpr(
        "account_id",
        "tx_id",
        "risk_score",
        "signals",
        "CASE WHEN name_orig = name_dest THEN 'self' WHEN sent THEN 'out' ELSE 'in' END AS direction",
        "counterparty",
        "counterparty_score",
        *_DETAIL_COLUMNS,
        "transfer_cashout_flag",
    )


def ring_cases(
    tx: DataFrame,
    rings: DataFrame,
    ring_members: DataFrame,
    cashout_legs: DataFrame,
    count: int = 3,
    rule: CycleRule = SPECIFIED_RULES.cycle,
) -> DataFrame:
    """Return one row per ring and transaction involving it, for the top ``count`` rings by internal amount."""
    top_rings = (
        rings.orderBy(desc("internal_amount"), "community_id")
        .limit(count)
        .select("community_id")
    )
    members = ring_members.join(broadcast(top_rings), "community_id").select(
        "community_id", "account_id"
    )
    return _case_transactions(tx, members, cashout_legs, rule)


def case_members(
    account_ids: DataFrame, ring_ids: DataFrame, ring_members: DataFrame
) -> DataFrame:
    """Expand ``account_id`` and ``community_id`` values into rows of ``case_kind``, ``case_id`` and ``account_id``.

    Each distinct id is one case. Nulls and communities that are not rings produce no rows.
    """
    accounts = account_ids.select("account_id").dropna().distinct()
    selected_members = skew_join(
        ring_members,
        ring_ids.select("community_id").distinct(),
        "community_id",
        "left_semi",
    )
    return accounts.selectExpr(
        "'account' AS case_kind", "account_id AS case_id", "account_id"
    ).union(selected_members.selectExpr("'ring'", "string(community_id)", "account_id"))


def look_up_cases(
    tx: DataFrame,
    members: DataFrame,
    scores: DataFrame,
    cashout_legs: DataFrame,
    rule: CycleRule = SPECIFIED_RULES.cycle,
) -> DataFrame:
    """Return one row per ``case_members`` case and transaction, with sender and receiver scores and signals."""
    case_tx = _case_transactions(tx, members, cashout_legs, rule)
    for side in ("orig", "dest"):
        account_scores = scores.select(
            "account_id", "risk_score", format_fired_signals()
        )
        case_tx = skew_join(
            case_tx,
            account_scores.toDF(f"name_{side}", f"{side}_score", f"{side}_signals"),
            f"name_{side}",
        )
    return case_tx.select(
        *sorted(case_tx.columns, key=lambda name: name.endswith("_flag"))
    )


def _case_transactions(
    tx: DataFrame, members: DataFrame, cashout_legs: DataFrame, rule: CycleRule
) -> DataFrame:
    """Return each case's transactions with their ``flow`` and flags.

    The case key consists of all columns of ``members`` except ``account_id``.
    """
    members = materialize(members, "case-members")
    case_keys = members.drop("account_id").columns
    tx_columns = ["name_orig", "name_dest", *_DETAIL_COLUMNS]
    flow = "CASE WHEN bool_and(sent) THEN 'outgoing' WHEN bool_or(sent) THEN 'internal' ELSE 'incoming' END AS flow"
    candidate_tx = bloom_filter(
        explode_by_account(tx), members.select("account_id"), "account_id"
    )
    case_tx = (
        skew_join(candidate_tx, members, "account_id")
        .groupBy(*case_keys, "tx_id", *tx_columns)
        .agg(expr(flow))
    )
    case_tx = case_tx.select(*case_keys, "tx_id", "flow", *tx_columns)

    # Every account on a cycle through a member is within half the cycle length of it, upstream or downstream.
    neighbourhood_tx = filter_between_accounts(
        tx, neighbourhood(tx, members, rule.max_hops // 2)
    )
    subgraph = materialize(
        neighbourhood_tx.select("tx_id", *tx_columns), "case-surroundings"
    )
    cycle_hops = cycles.cycle_transactions(
        subgraph, cycles.cycle_links(subgraph, account_degrees(subgraph), rule), rule
    )
    case_tx = with_membership_flag(case_tx, cycle_hops, "tx_id", "in_cycle_flag")
    return with_membership_flag(case_tx, cashout_legs, "tx_id", "transfer_cashout_flag")
