"""Rows that cannot contribute to a result are filtered out before the shuffle."""

from itertools import pairwise

import pytest
from muletrace.graph.betweenness import betweenness, search
from muletrace.models.evaluation import with_involvement
from muletrace.operators import relational, rings
from muletrace.operators.accounts import filter_between_accounts, neighbourhood
from muletrace.operators.association import find_associated_accounts
from muletrace.plans.detection import Detection, Network
from muletrace.sources import schemas
from muletrace.sources.scratch import materialize
from tests.support import (
    FILLER_TX_COUNT,
    with_filler_transactions,
    collect_as_dict,
    collect_column,
    create_df,
    create_graph_dfs,
    make_tx,
    shuffling_under,
)

TRIANGLE = [
    make_tx("A", "B", 1),
    make_tx("B", "C", 2, kind="CASH_OUT", left=0.0),
    make_tx("C", "A", 3),
]


@pytest.fixture(scope="module")
def tx(spark):
    return with_filler_transactions(spark, TRIANGLE)


def members(spark, **community_by_account):
    return create_df(
        spark, list(community_by_account.items()), schemas.ACCOUNT_NODE_SCHEMA
    )


@pytest.mark.parametrize(("blocks", "most"), [(500_000, 1010), (1, 10_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, blocks, most
):
    monkeypatch.setattr(relational, "SIEVE_BLOCKS", blocks)
    matched_ids = collect_column(
        relational.bloom_filter(
            spark.range(10_000), spark.range(1000).selectExpr("int(id)"), "id"
        ),
        "id",
    )
    assert matched_ids[:1000] == list(range(1000))
    assert len(matched_ids) <= most


def test_signals_skip_accounts_that_do_not_forward_funds(spark, tx):
    detection = Detection(Network(tx, members(spark)))
    assert detection.network.degrees.count() == 3 + 2 * FILLER_TX_COUNT
    with shuffling_under(spark, 2 * FILLER_TX_COUNT):
        assert collect_column(detection.draining_payments, "account_id") == ["B"]
        assert collect_column(detection.cashout_legs, "tx_id") == [1, 2]
        assert collect_column(detection.cycle_links, "name_orig") == ["A", "B", "C"]
        assert find_associated_accounts(tx, members(spark, A=1, B=1)).collect() == [
            ("C", 2)
        ]


def test_pruning_acyclic_chains_preserves_downstream_cycle(spark):
    chains = [
        make_tx(*edge)
        for i in range(4000)
        for edge in pairwise([*(f"K{i}-{position}" for position in range(4)), "A"])
    ]
    detection = Detection(
        Network(with_filler_transactions(spark, [*TRIANGLE, *chains]), members(spark))
    )
    assert collect_column(detection.cycle_links, "name_orig") == ["A", "B", "C"]


def test_subgraph_is_filtered_before_shuffle(spark, tx):
    with shuffling_under(spark, FILLER_TX_COUNT):
        assert collect_column(
            filter_between_accounts(tx, members(spark, A=1, B=1)), "tx_id"
        ) == [1]


def test_bloom_filtered_search_finds_all_shortest_paths_in_cycle_graph(
    spark, monkeypatch
):
    monkeypatch.setattr(search, "_WORTH_SIEVING", 0)
    edges = [*pairwise("ABCDEA"), *pairwise("AEDCBA")]
    assert collect_as_dict(
        betweenness(*create_graph_dfs(spark, edges)), "node", "betweenness"
    ) == dict.fromkeys("ABCDE", 2)


def test_frontier_sampling_skips_join_when_within_budget(spark, capsys):
    columns = [
        "id AS source",
        "1L AS senders",
        ".5D AS draw",
        "1D AS chance",
        "id AS next",
        "1D AS paths",
    ]
    frontier = search._sample_frontier(
        materialize(spark.range(100).selectExpr(*columns, "2L AS onward"), "steps"), 10
    )
    frontier.explain()
    assert "Join" not in capsys.readouterr().out
    assert collect_column(frontier, "chance") == [1] * 100


def test_ring_activity_shuffles_only_ring_member_facts(spark, tx):
    accounts = members(spark, A=1, B=1).selectExpr(
        "*", "1 AS in_suspicious_ring_flag", "20 AS risk_score"
    )
    with shuffling_under(spark, FILLER_TX_COUNT):
        activity = rings.with_ring_activity(
            accounts.select("community_id").distinct(), accounts, tx
        )
        assert activity.collect() == [(1, 20, 1, 100.0)]


def test_inter_ring_transactions_are_filtered_before_shuffle(spark, tx):
    with shuffling_under(spark, FILLER_TX_COUNT):
        assert collect_column(
            rings.get_inter_ring_transactions(tx, members(spark, A=1, B=2)), "tx_id"
        ) == [1]


def test_neighbourhood_shuffles_only_reachable_accounts(spark, tx):
    with shuffling_under(spark, FILLER_TX_COUNT):
        assert collect_column(
            neighbourhood(tx, members(spark, A=1), 2), "account_id"
        ) == ["A", "B", "C"]


def test_with_involvement_shuffles_only_fraudulent_transactions(spark, tx):
    labels = create_df(
        spark,
        [{"tx_id": 1, "is_fraud": 1}, {"tx_id": 2, "is_fraud": 0}],
        schemas.LABEL_SCHEMA,
    )
    with shuffling_under(spark, FILLER_TX_COUNT):
        result_df = with_involvement(members(spark, A=1, B=1, C=1), tx, labels)
        assert collect_as_dict(result_df, "account_id", "involved") == {
            "A": 1,
            "B": 1,
            "C": 0,
        }
