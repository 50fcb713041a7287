"""Tests for incremental feed merges, covering partial batches, replays and crash recovery."""

import pytest

from muletrace.operators import communities
from muletrace.plans.incremental import SCORE_SCHEMA, IncrementalStore
from muletrace.rules import FLAGS
from muletrace.sources.inputs import read_account_nodes, read_feed, read_transactions
from muletrace.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    collect_as_dict,
    assert_same_rows,
    list_data_files,
    create_df,
    make_tx,
    run_reference_query,
    stopped_at,
    transactions,
)


def test_merges_are_idempotent_across_partial_batches_crashes_and_replays(
    spark, awkward_data, tmp_path, monkeypatch
):
    tx_df, nodes_df, feed_df = (
        read(spark, awkward_data)
        for read in (read_transactions, read_account_nodes, read_feed)
    )
    store = IncrementalStore(str(tmp_path))
    store.seed_accounts(nodes_df)
    store.seed_transactions(tx_df)
    store.community_stats.replace(
        communities.community_statistics(communities.community_flows(tx_df, nodes_df))
    )
    with stopped_at(monkeypatch, Table, "append", call=2), pytest.raises(
        SimulatedCrash
    ):
        store.merge_transactions(feed_df.filter("batch_no > 2"))
    for batch_df in (feed_df.filter("batch_no > 2"), feed_df):
        accounts_df = store.merge_accounts(batch_df)
        merged_df = store.merge_transactions(batch_df)
        store.refresh_community_stats(merged_df, nodes_df, batch_df)

    assert_same_rows(accounts_df, run_reference_query(awkward_data, "merge_accounts"))
    assert_same_rows(merged_df, run_reference_query(awkward_data, "merge_transactions"))
    expected_stats = [
        row | {"outcome": "unchanged"}
        for row in run_reference_query(awkward_data, "community_stats_upsert")
    ]
    assert_same_rows(
        store.refresh_community_stats(merged_df, nodes_df, feed_df), expected_stats
    )
    assert store.unusable.read(spark).count() == 3


def test_backfill_writes_only_affected_partitions_and_extends_date_dimension(
    spark, tmp_path
):
    tx_df = transactions(
        spark, [make_tx("A", "B", 1), make_tx("A", "B", 25), make_tx("A", "B", None)]
    )
    replayed_rows = [make_tx("A", "B", 70, tx_id=1), make_tx("A", "B", 2, tx_id=3)]
    new_rows = [
        make_tx("A", "B", 26, tx_id=7),
        make_tx("A", "B", 100, tx_id=8),
        make_tx("A", "B", 0, tx_id=9),
    ]
    feed_df = transactions(spark, replayed_rows + new_rows * 2)
    store = IncrementalStore(str(tmp_path))
    store.seed_facts(tx_df)
    files_before = set(list_data_files(store.facts.path))

    for rows_added in (1, 0):
        report_df = store.backfill_facts(feed_df, loaded=tx_df).selectExpr(
            "day(date)", "rows_added", "rows_after"
        )
        assert sorted(map(tuple, report_df.collect())) == [
            (1, 0, 1),
            (2, rows_added, 2),
            (5, rows_added, 1),
        ]
    changed_files = files_before ^ set(list_data_files(store.facts.path))
    assert sorted(path.parent.name for path in changed_files) == [
        "date=2026-03-02",
        "date=2026-03-05",
    ]
    assert store.dates.read(spark).count() == 100
    assert collect_as_dict(store.unexportable.read(spark), "tx_id", "reason") == {
        9: "no_date"
    }


def test_refresh_scores_persists_all_changes_and_reports_only_score_changes(
    spark, tmp_path
):
    def make_score_row(account_id, *flags):
        return {"account_id": account_id, "risk_score": 10 * len(flags)} | {
            flag: int(flag in flags) for flag in FLAGS
        }

    store = IncrementalStore(str(tmp_path))
    store.scores.replace(
        create_df(
            spark,
            [
                make_score_row(name, "fan_in_flag")
                for name in ("same", "fell", "swapped")
            ],
            SCORE_SCHEMA,
        )
    )
    rows = [
        make_score_row("same", "fan_in_flag"),
        make_score_row("fell"),
        make_score_row("swapped", "fan_out_flag"),
        make_score_row("new"),
    ]
    changes_df = store.refresh_scores(create_df(spark, rows, SCORE_SCHEMA))
    assert sorted(map(tuple, changes_df.collect())) == [
        ("fell", 10, 0),
        ("new", None, 0),
    ]
    assert store.refresh_scores(create_df(spark, rows, SCORE_SCHEMA)).collect() == []
    assert_same_rows(store.scores.read(spark), rows)
