"""Boundary tests for each signal, using small transaction networks."""

import random
from collections import Counter

import pytest

from muletrace.operators import cashout, degrees, drain
from muletrace.operators.association import find_associated_accounts
from muletrace.plans.detection import AsRunDetection, Detection, Network
from muletrace.rules import (
    AS_RUN_RULES,
    MAX_SCORE,
    CashoutRule,
    CycleRule,
    DrainRule,
    SimilarityRule,
    apply_overrides,
)
from muletrace.sources.schemas import ACCOUNT_NODE_SCHEMA, STRING, schema
from tests import brute_force
from tests.support import (
    collect_as_dict,
    collect_column,
    create_df,
    assign_tx_ids,
    make_tx,
    transactions,
)


def make_transfer_cashout_pair(
    account, gap_hours, received=100.0, sent=100.0, left=1000.0
):
    """Return a transfer into ``account`` and a cash-out from it ``gap_hours`` later."""
    return [
        make_tx("origin", account, 15, received),
        make_tx(account, "agent", 15 + gap_hours, sent, "CASH_OUT", left),
    ]


def test_accounts_tied_at_percentile_are_not_outliers(spark):
    rows = [make_tx(f"C{i}", "shop") for i in range(196)]
    rows += [make_tx("tied", "shop"), make_tx("also tied", "shop")] * 2 + [
        make_tx("hub", "shop")
    ] * 3
    outliers = degrees.percentile_outliers(
        degrees.account_degrees(transactions(spark, rows))
    )
    assert sorted(map(tuple, outliers.collect())) == [
        ("hub", "out", 3, 2),
        ("shop", "in", 203, 0),
    ]


def test_drain_requires_balance_under_ten_percent_within_three_hours(spark):
    rows = [
        row
        for gap in (-1, 0, 3, 4)
        for row in make_transfer_cashout_pair(f"gap {gap}", gap, left=9.99)
    ]
    rows += make_transfer_cashout_pair(
        "keeps a tenth", 1, left=10.0
    ) + make_transfer_cashout_pair("keeps 50", 1, received=900.0, left=50.0)
    tx = transactions(spark, rows)
    assert collect_column(drain.draining_payments(tx), "account_id") == [
        "gap 0",
        "gap 3",
        "keeps 50",
    ]
    assert collect_column(
        drain.draining_payments(tx, DrainRule(min_inflow=900.0)), "account_id"
    ) == ["keeps 50"]
    assert collect_column(drain.low_balance_payments(tx), "account_id") == [
        "gap -1",
        "gap 0",
        "gap 3",
        "keeps a tenth",
    ]


@pytest.mark.parametrize(
    "payments", [drain.draining_payments, drain.low_balance_payments]
)
def test_drain_matches_self_transfer_with_another_but_not_itself(spark, payments):
    rows = [
        make_tx("once", "once", left=0.0),
        make_tx("twice", "twice", left=0.0),
        make_tx("twice", "twice", left=0.0),
    ]
    assert collect_column(payments(transactions(spark, rows)), "account_id") == [
        "twice",
        "twice",
    ]


def test_cashout_requires_amount_difference_under_ten_percent_within_two_hours(spark):
    rows = [
        row
        for gap in (-1, 0, 2, 3)
        for row in make_transfer_cashout_pair(f"gap {gap}", gap)
    ]
    rows += [
        row
        for sent in (90.0, 90.01, 109.99, 110.0)
        for row in make_transfer_cashout_pair(f"sent {sent}", 1, sent=sent)
    ]
    tx = transactions(
        spark,
        rows
        + make_transfer_cashout_pair("nothing", 1, 0.0, 0.0)
        + make_transfer_cashout_pair("debt", 1, -5.0, -5.0),
    )
    expected = ["gap 0", "gap 2", "sent 109.99", "sent 90.01"]
    assert collect_column(cashout.cashout_pairs(tx), "account_id") == expected
    assert collect_column(
        cashout.cashout_pairs(tx, AS_RUN_RULES.cashout), "account_id"
    ) == ["gap -1", *expected]


@pytest.mark.parametrize(
    "rule",
    [
        CashoutRule(),
        CashoutRule(None),
        CashoutRule(-3, 5, 0.01),
        CashoutRule(1, 1, 0.6),
    ],
)
def test_cashout_pairs_match_brute_force_for_high_volume_accounts(spark, rule):
    rng = random.Random(2)
    amounts = [round(1.1 ** rng.uniform(0, 90), 2) for _ in range(60)] + [
        100.0,
        90.0,
        110.0,
        1.0,
        1.1,
        0.9,
    ]
    rows = assign_tx_ids(
        make_tx(
            *rng.choices("AB", k=2), rng.randrange(-5, 40), rng.choice(amounts), tx_type
        )
        for tx_type in ["TRANSFER", "CASH_OUT"] * 250
    )
    expected_pairs = brute_force.cashout_pairs(rows, rule)
    tx = transactions(spark, rows)
    actual_pairs = (
        cashout.cashout_pairs(tx, rule)
        .select("transfer_tx_id", "cashout_tx_id")
        .collect()
    )
    assert sorted(map(tuple, actual_pairs)) == expected_pairs
    pair_counts = Counter(tx_id for pair in expected_pairs for tx_id in pair)
    legs = cashout.matched_legs(tx, rule)
    assert collect_column(legs, "tx_id") == sorted(pair_counts)
    if rule.min_gap is not None:
        assert (
            collect_as_dict(cashout.with_pair_counts(legs, rule), "tx_id", "pair_count")
            == pair_counts
        )


def build_community_network(spark, community_specs):
    """Build a network with one community per ``(size, internal_amounts, cashout_amounts)`` tuple."""
    rows, nodes = [], []
    for community_id, (size, internal_amounts, cashout_amounts) in enumerate(
        community_specs
    ):
        members = [f"C{community_id}-{i}" for i in range(size)]
        nodes += [
            (account_id, community_id)
            for account_id in [*members, f"C{community_id}-idle"]
        ]
        rows += [make_tx("outsider", member, amount=9e6) for member in members]
        rows += [
            make_tx(members[0], members[1], amount=amount)
            for amount in internal_amounts
        ]
        rows += [
            make_tx(members[0], "agent", amount=amount, kind="CASH_OUT")
            for amount in cashout_amounts
        ]
    return Network(
        transactions(spark, rows), create_df(spark, nodes, ACCOUNT_NODE_SCHEMA)
    )


def test_ring_requires_3_to_15_active_members_and_internal_volume_over_twice_outflow(
    spark,
):
    size_cases = [(size, [5.0], []) for size in (2, 3, 15, 16)]
    volume_cases = [(3, [0.1, 0.2], [0.15]), (3, [0.1, 0.21], [0.15])]
    assert collect_column(
        Detection(build_community_network(spark, size_cases + volume_cases)).rings,
        "community_id",
    ) == [1, 2, 5]


def test_dense_community_requires_3_to_15_cashouts_regardless_of_size(spark):
    count_cases = [(2, [900.0, 1.0], [1.0] * count) for count in (2, 3, 15, 16)]
    internal_flow_cases = [(2, [29.0, 1.0], [1.0] * 3), (2, [900.0], [1.0] * 3)]
    profiles = AsRunDetection(
        build_community_network(spark, count_cases + internal_flow_cases)
    ).community_profiles
    assert collect_as_dict(profiles, "community_id", "dense_flag") == {
        0: 0,
        1: 1,
        2: 1,
        3: 0,
        4: 0,
    }


def test_association_requires_two_distinct_flagged_counterparties_within_one_hop(spark):
    rows = [
        make_tx("guilty", "bad 1"),
        make_tx("bad 2", "guilty"),
        make_tx("bad 1", "bad 2"),
        make_tx("bad 1", "bad 3"),
    ]
    rows += [
        make_tx("loyal", "bad 1"),
        make_tx("bad 1", "loyal"),
        make_tx("loyal", "guilty"),
    ]
    flagged_df = create_df(
        spark, [("bad 1",), ("bad 2",), ("bad 3",)], schema(account_id=STRING)
    )
    associated_df = find_associated_accounts(transactions(spark, rows), flagged_df)
    assert collect_as_dict(associated_df, "account_id", "bad_neighbors") == {
        "guilty": 2
    }


def test_apply_overrides_preserves_other_fields_and_rejects_unknown_keys():
    assert apply_overrides(
        AS_RUN_RULES, {"cashout": {"max_gap": 5}}
    ).cashout == CashoutRule(min_gap=None, max_gap=5)
    with pytest.raises(ValueError, match="max_gap"):
        apply_overrides(AS_RUN_RULES, {"cashout": {"gap": 5}})


def test_signal_weights_sum_to_100():
    assert MAX_SCORE == 100


@pytest.mark.parametrize(
    ("rule", "values"),
    [
        (DrainRule, {"max_gap": -1}),
        (CashoutRule, {"tolerance": 1.0}),
        (CashoutRule, {"min_gap": 3}),
        (CycleRule, {"min_hops": 6}),
        (SimilarityRule, {"cutoff": 0.0}),
    ],
)
def test_invalid_rule_parameters_are_rejected(rule, values):
    with pytest.raises(ValueError):
        rule(**values)
