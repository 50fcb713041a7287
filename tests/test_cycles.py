"""Tests for cycle detection against brute-force path enumeration."""

import math
import random
from collections import Counter

import pytest

from muletrace.operators import cycles
from muletrace.operators.degrees import account_degrees
from muletrace.rules import CycleRule
from tests import brute_force
from tests.support import (
    collect_as_dict,
    collect_column,
    assign_tx_ids,
    make_tx,
    transactions,
)


def generate_cyclic_transactions():
    """Generate small subgraphs, from sparse to dense, with self-transfers, parallel edges and tied steps."""
    rng = random.Random(3)
    rows = []
    for subgraph_id in range(25):
        account_ids = [f"C{subgraph_id}-{i}" for i in range(rng.randint(1, 9))]
        for _ in range(rng.randint(5, 26)):
            row = make_tx(
                *rng.choices(account_ids, k=2),
                rng.randrange(-2, 12),
                rng.choice([0.0, 5.0, 5.0, 9.0, -1.0]),
            )
            rows += [row] * rng.choice([1, 1, 1, 1, 2])
    boundary_rows = [
        make_tx("X", "Y", -(2**31), 9.0),
        make_tx("Y", "Z", 0, 9.0),
        make_tx("Z", "X", 2**31 - 1, 9.0),
    ]
    return assign_tx_ids(
        [*rows, *boundary_rows, make_tx("Z", "X", None), make_tx("Z", "X", 5, None)]
    )


@pytest.mark.parametrize(
    "rule", [CycleRule(), CycleRule(2, 2), CycleRule(2, 4, 5.0), CycleRule(4, 7)]
)
def test_cycles_hops_and_counts_match_brute_force(spark, rule):
    rows = generate_cyclic_transactions()
    expected = brute_force.cycles(rows, rule)
    tx_df = transactions(spark, rows)
    assert {len(cycle) for cycle in expected} == set(
        range(rule.min_hops, rule.max_hops + 1)
    )
    links = cycles.cycle_links(tx_df, account_degrees(tx_df), rule)

    expected_ids = sorted([hop["tx_id"] for hop in cycle] for cycle in expected)
    assert (
        collect_column(cycles.list_cycles(tx_df, links, rule), "tx_ids") == expected_ids
    )
    assert collect_column(
        cycles.cycle_transactions(tx_df, links, rule), "tx_id"
    ) == sorted(set().union(*expected_ids))
    expected_counts = Counter(
        name for cycle in expected for name in {hop["name_orig"] for hop in cycle}
    )
    min_lengths = {
        hop["name_orig"]: len(cycle)
        for cycle in sorted(expected, key=len, reverse=True)
        for hop in cycle
    }
    # Run once with no anchors treated as hubs, and once with most of them treated as hubs.
    for hub_threshold in (len(rows), 1):
        counts_df = cycles.cycles_per_account(
            cycles.count_cycles(tx_df, links, rule, hub_threshold)
        )
        assert sorted(counts_df.collect()) == [
            (name, expected_counts[name], min_lengths[name])
            for name in sorted(expected_counts)
        ]


def test_flags_and_counts_millions_of_hub_cycles_without_enumeration(spark):
    # Any two round trips that don't overlap in time form a four-hop cycle.
    round_trips = [(f"C{i}", i % 200) for i in range(10_000)]
    rows = [
        row
        for name, step in round_trips
        for row in (make_tx("hub", name, step), make_tx(name, "hub", step + 1))
    ]
    tx_df = transactions(
        spark, [*rows, make_tx("hub", "too slow", -5), make_tx("too slow", "hub", 500)]
    )
    links = cycles.cycle_links(tx_df, account_degrees(tx_df))
    assert collect_column(cycles.cycle_transactions(tx_df, links), "tx_id") == list(
        range(1, len(rows) + 1)
    )

    trips_per_step = Counter(step for _, step in round_trips)
    expected = {
        name: len(round_trips)
        - sum(trips_per_step[step + offset] for offset in (-1, 0, 1))
        for name, step in round_trips
    }
    counts_df = cycles.cycles_per_account(cycles.count_cycles(tx_df, links))
    assert collect_as_dict(counts_df, "account_id", "cycle_count") == expected | {
        "hub": sum(expected.values()) // 2
    }


def test_counts_billions_of_self_transfer_cycles_without_enumeration(spark):
    tx_df = transactions(spark, [make_tx("A", "A", step) for step in range(100)] * 2)
    counts_df = cycles.cycles_per_account(
        cycles.count_cycles(tx_df, cycles.cycle_links(tx_df, account_degrees(tx_df)))
    )
    assert counts_df.collect() == [
        ("A", sum(math.comb(100, hops) * 2**hops for hops in (3, 4, 5)), 3)
    ]


def test_counts_cycles_between_two_hubs_without_cross_joining_counterparties(spark):
    # Funds move from A to B through one counterparty and return through another; each direction takes an hour.
    outbound, inbound = (
        {f"{prefix}{i}": i % 50 for i in range(5000)} for prefix in "PQ"
    )
    rows = [
        row
        for name, step in outbound.items()
        for row in (make_tx("A", name, step), make_tx(name, "B", step + 1))
    ]
    rows += [
        row
        for name, step in inbound.items()
        for row in (make_tx("B", name, step), make_tx(name, "A", step + 1))
    ]
    tx_df = transactions(spark, rows)
    expected = {
        name: 100 * sum(abs(other_step - step) > 1 for other_step in range(50))
        for name, step in (outbound | inbound).items()
    }
    counts_df = cycles.cycles_per_account(
        cycles.count_cycles(tx_df, cycles.cycle_links(tx_df, account_degrees(tx_df)))
    )
    assert collect_as_dict(
        counts_df, "account_id", "cycle_count"
    ) == expected | dict.fromkeys("AB", sum(expected.values()) // 2)
