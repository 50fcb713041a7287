"""Tests for the star schema file layout, resumable export and keyset pagination."""

import pyarrow.parquet as pq
import pytest

from muletrace.operators.cashout import matched_legs
from muletrace.operators.paging import get_next_page
from muletrace.plans.export import BatchedExport
from muletrace.plans.star_schema import StarSchema
from muletrace.sources import filesystem
from muletrace.sources.schemas import RECORD_SCHEMA
from muletrace.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    collect_as_dict,
    collect_column,
    list_data_files,
    make_tx,
    stopped_at,
    transactions,
)


def test_fact_table_is_partitioned_by_date_and_drops_stale_partitions(
    spark, tmp_path, caplog
):
    star = StarSchema(str(tmp_path))
    for steps in ([500], [24, 25, 0, None]):
        tx_df = transactions(spark, [make_tx("A", "B", step) for step in steps])
        star.write_facts(tx_df, matched_legs(tx_df))
    assert [path.parent.name for path in list_data_files(star.facts.path)] == [
        "date=2026-03-01",
        "date=2026-03-02",
    ]
    assert collect_as_dict(star.quarantine.read(spark), "tx_id", "reason") == {
        3: "no_date",
        4: "null_field",
    }
    assert "1 transactions not exported (no_date)" in caplog.text


def test_reexport_rewrites_only_changed_partitions(spark, tmp_path):
    star = StarSchema(str(tmp_path))
    rows = [make_tx("X", "Y", 1, kind="CASH_OUT"), make_tx("A", "B", 48)]
    files_per_run = []
    # The added cash-out falls on day 3 and flags the transfer on day 2.
    for tx_df in (
        transactions(spark, rows),
        transactions(spark, [*rows, make_tx("B", "Y", 49, kind="CASH_OUT")]),
    ):
        facts_df = star.write_facts(tx_df, matched_legs(tx_df))
        files_per_run.append(set(list_data_files(star.facts.path)))
    assert collect_as_dict(facts_df, "tx_id", "transfer_cashout_flag") == {
        1: 0,
        2: 1,
        3: 1,
    }
    assert [path.parent.name for path in files_per_run[0] & files_per_run[1]] == [
        "date=2026-03-01"
    ]


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "append", 1),
        (Table, "append", 2),
        (Table, "replace", 5),
        (filesystem, "move", 2),
    ],
)
def test_export_resumes_after_crash_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, stop
):
    rows = [make_tx("A", "B", step, 1.0, tx_id=10 * step - 50) for step in range(11)]
    tx_df = transactions(spark, [*rows[::-1], make_tx("A", "B", None, tx_id=5)])
    export = BatchedExport(str(tmp_path), batch_size=3, batches_per_write=2)
    with stopped_at(monkeypatch, *stop), pytest.raises(SimulatedCrash):
        export.start(tx_df)
    assert sorted(map(tuple, export.resume(tx_df).collect())) == [
        (1, 3, 3, -30, 2, 3.0),
        (2, 3, 6, 0, 5, 3.0),
        (3, 3, 9, 30, 8, 3.0),
        (4, 2, 11, 50, 10, 2.0),
    ]
    assert collect_column(export.transactions.read(spark), "step") == list(range(11))
    assert collect_column(export.quarantine.read(spark), "tx_id") == [5]
    assert spark.read.parquet(export.transactions.path).columns == RECORD_SCHEMA.names
    assert pq.read_table(export.transactions.path)["step"].to_pylist() == list(
        range(11)
    )


def test_new_export_of_empty_input_leaves_empty_table_with_schema(spark, tmp_path):
    export = BatchedExport(str(tmp_path))
    export.start(transactions(spark, [make_tx("A", "B")]))
    assert export.start(transactions(spark, [])).collect() == []
    exported_df = spark.read.parquet(export.transactions.path)
    assert (exported_df.columns, exported_df.count()) == (RECORD_SCHEMA.names, 0)


def test_keyset_pagination_returns_each_row_exactly_once(spark):
    ids = [-(2**63), -4, 0, 1, 2, 900, 2**40, 2**63 - 1]
    tx_df = transactions(spark, [make_tx("A", "B", tx_id=tx_id) for tx_id in ids])
    pages = []
    cursor = None
    while page := collect_column(get_next_page(tx_df, cursor, page_size=3), "tx_id"):
        pages.append(page)
        cursor = page[-1]
    assert pages == [ids[:3], ids[3:6], ids[6:]]
