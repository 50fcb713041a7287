"""Tests for reports and case studies, using inputs small enough to verify by hand."""

import pytest

from muletrace.operators import cases, reports
from muletrace.operators.feed import audit_batches
from muletrace.queries import reporting
from muletrace.sources.schemas import FEED_SCHEMA, INT, LONG, STRING, schema
from tests.support import create_df, assign_tx_ids, make_tx, transactions, write_tables


@pytest.fixture(scope="module")
def three_rings(tmp_path_factory):
    """Write a dataset with ring 1 (a cycle) paying ring 2 (a chain), ring 3 (a non-chronological cycle) and mule M."""
    rows = [
        make_tx("A1", "A2", 1, 100.0),
        make_tx("A2", "A3", 2, 100.0),
        make_tx("A3", "A1", 3, 100.0),
        make_tx("A1", "B1", 4, 10.5),
        make_tx("B1", "B2", 5, 80.0),
        make_tx("B2", "B3", 6, 80.0),
        make_tx("C1", "C2", 9, 20.0),
        make_tx("C2", "C3", 8, 20.0),
        make_tx("C3", "C1", 7, 20.0),
        make_tx("payer", "M", 20, 500.0),
        make_tx("M", "agent", 19, 500.0, "CASH_OUT"),
    ]
    nodes = [
        (f"{prefix}{i}", ring_id)
        for ring_id, prefix in enumerate("ABC", 1)
        for i in (1, 2, 3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("rings"),
        tx_edges=assign_tx_ids(rows),
        account_nodes=[*nodes, ("M", 4)],
    )


@pytest.mark.parametrize(
    ("counts", "expected"),
    [
        pytest.param(
            [9, 2, 9, 1, 1, 0, 0, 0, 0, 0, 0], (10, 0, 13, 22), id="tied peak"
        ),
        pytest.param(
            [11, 10, 9, 8, 7, 6, 5, 4, 3, 2, 1], (100, 0, 1, 66), id="no valley"
        ),
        pytest.param(
            [5, 1, 8, 3, 3, 4, 0, 0, 0, 0, 0],
            (30, 20, 10, 24),
            id="flat valley, and one before the peak",
        ),
    ],
)
def test_threshold_is_first_valley_after_lowest_modal_bin(spark, counts, expected):
    histogram = create_df(
        spark,
        list(zip(range(0, 101, 10), counts)),
        schema(bin_start=INT, account_count=LONG),
    )
    assert reports.find_valley_threshold(histogram).collect() == [expected]


def test_batch_audit_assigns_each_input_row_to_one_category(spark):
    first_batch = [make_tx("A", "B", 50, tx_id=2, batch_no=1)] * 2 + [
        make_tx("A", None, 60, tx_id=3, batch_no=1)
    ]
    second_batch = [
        make_tx("A", "B", step, tx_id=tx_id, batch_no=2)
        for tx_id, step in ((1, 5), (4, 59), (5, 60), (6, None))
    ]
    audit = audit_batches(
        create_df(spark, first_batch + second_batch, FEED_SCHEMA),
        transactions(spark, [make_tx("A", "B")]),
    )
    assert sorted(audit.collect()) == [(1, 3, 1, 1, 0, 1, 0), (2, 4, 0, 0, 1, 3, 1)]


def test_only_as_run_rule_matches_cashout_before_transfer(spark, three_rings):
    parity = {
        row.signal: row[1:]
        for row in reporting.signal_parity(spark, three_rings).collect()
    }
    assert parity.pop("transfer_cashout") == (0, 0, 1, 11)
    assert parity.pop("in_suspicious_ring") == (0, 9, 0, 3)
    assert list(parity.values()) == [(0, 0, 0, 12)] * 4


def test_case_study_lists_cycle_members(spark, three_rings):
    case_study = reporting.case_study(spark, three_rings)
    assert case_study.select("risk_score", "signals").distinct().collect() == [
        (30, "in_cycle,in_suspicious_ring")
    ]
    assert sorted(
        case_study.select(
            "account_id", "tx_id", "direction", "counterparty", "counterparty_score"
        ).collect()
    ) == [
        ("A1", 1, "out", "A2", 30),
        ("A1", 3, "in", "A3", 30),
        ("A1", 4, "out", "B1", 20),
        ("A2", 1, "in", "A1", 30),
        ("A2", 2, "out", "A3", 30),
        ("A3", 2, "in", "A2", 30),
        ("A3", 3, "out", "A1", 30),
    ]


def test_inter_ring_payment_appears_in_both_case_studies(spark, three_rings):
    case_study = reporting.ring_case_study(spark, three_rings).select(
        "community_id", "tx_id", "flow", "in_cycle_flag"
    )
    assert sorted(case_study.collect()) == [
        *((1, tx_id, "internal", 1) for tx_id in (1, 2, 3)),
        (1, 4, "outgoing", 0),
        (2, 4, "incoming", 0),
        *((2, tx_id, "internal", 0) for tx_id in (5, 6)),
        *((3, tx_id, "internal", 0) for tx_id in (7, 8, 9)),
    ]


def test_case_lookup_ignores_duplicate_null_and_unknown_ids(spark, three_rings):
    detection = reporting.specified_run(spark, three_rings)
    accounts = create_df(
        spark,
        [("A2",), ("A2",), (None,), ("a2",), ("agent",)],
        schema(account_id=STRING),
    )
    rings = create_df(spark, [(2,), (2,), (None,), (4,)], schema(community_id=LONG))
    result_df = cases.look_up_cases(
        detection.tx,
        cases.case_members(accounts, rings, detection.ring_members),
        detection.scores,
        detection.cashout_legs,
    )
    assert sorted(
        result_df.select(
            "case_kind", "case_id", "tx_id", "flow", "orig_score", "in_cycle_flag"
        ).collect()
    ) == [
        ("account", "A2", 1, "incoming", 30, 1),
        ("account", "A2", 2, "outgoing", 30, 1),
        ("account", "agent", 11, "incoming", 0, 0),
        ("ring", "2", 4, "incoming", 30, 0),
        ("ring", "2", 5, "internal", 20, 0),
        ("ring", "2", 6, "internal", 20, 0),
    ]
