"""Test every streaming job on a feed that arrives out of order and in batches, with restarts in between."""

import random
from functools import partial

import pyarrow.parquet as pq
import pytest

from muletrace.operators import cashout
from muletrace.sources.inputs import read_transactions
from muletrace.sources.schemas import FEED_SCHEMA, STRING, schema
from muletrace.streaming import jobs
from muletrace.streaming.runtime import read_feed_stream
from tests.support import (
    to_arrow_table,
    list_data_files,
    create_df,
    make_tx,
    run_reference_query,
)

JOBS = {
    "stream_fact_export": jobs.export_facts,
    "stream_fan_in_alerts": jobs.watch_fan_in,
    "stream_fan_out_burst": jobs.watch_bursts,
    "stream_transfer_cashout": jobs.watch_cashouts,
    "stream_drain_alerts": jobs.watch_drains,
    "stream_guilt_alerts": jobs.watch_associates,
    "stream_flagged_volume": jobs.track_volume,
}


def bind_static_input(spark, data_dir, job):
    if job is jobs.watch_bursts:
        return partial(job, history=read_transactions(spark, data_dir))
    if job is jobs.watch_associates:
        return partial(
            job,
            flagged=create_df(
                spark,
                run_reference_query(data_dir, "first_pass_flags"),
                schema(account_id=STRING),
            ),
        )
    return job


def delete_last_commit(job_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        commits_dir.glob("[0-9]*"), key=lambda path: int(path.name.partition(".")[0])
    ).name.partition(".")[0]
    for path in [
        *commits_dir.glob(f"{last_batch_id}*"),
        *commits_dir.glob(f".{last_batch_id}*"),
    ]:
        path.unlink()


def test_rerun_without_new_files_writes_nothing(spark, tmp_path):
    rows = [
        make_tx("A", "B", 1, tx_id=1, batch_no=1),
        make_tx("A", None, 1, tx_id=2, batch_no=1),
    ]
    pq.write_table(to_arrow_table(rows, FEED_SCHEMA), tmp_path / "feed.parquet")
    feed_df = read_feed_stream(spark, str(tmp_path / "feed.parquet"))
    job_dir = str(tmp_path / "job")
    jobs.export_facts(feed_df, job_dir)
    files_before_rerun = list_data_files(job_dir)
    assert jobs.export_facts(feed_df, job_dir).count() == 1
    assert list_data_files(job_dir) == files_before_rerun
    assert (
        spark.read.parquet(f"{job_dir}/quarantine/unexportable").first().reason
        == "null_field"
    )


def test_late_cashout_updates_transfer_hour_without_rescanning_other_accounts(
    spark, tmp_path, monkeypatch
):
    scanned_row_counts = []
    original_matched_legs = cashout.matched_legs
    input_dir = tmp_path / "inbox"
    monkeypatch.setattr(
        cashout,
        "matched_legs",
        lambda tx, rule: scanned_row_counts.append(tx.count())
        or original_matched_legs(tx, rule),
    )

    def make_leg(tx_id, tx_type, sender, receiver, step):
        return make_tx(
            sender,
            receiver,
            step,
            tx_id=tx_id,
            tx_type=tx_type,
            amount=100.0,
            batch_no=1,
        )

    transfers = [make_leg(i, "TRANSFER", "A", f"B{i}", 1) for i in range(50)]
    batches = [
        [*transfers, make_leg(50, "CASH_OUT", "B0", "agent", 2)],
        [make_leg(51, "CASH_OUT", "B1", "agent", 2)],
    ]
    input_dir.mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(
            to_arrow_table(rows, FEED_SCHEMA), input_dir / f"{batch_index}.parquet"
        )
        hourly_volume_df = jobs.track_volume(
            read_feed_stream(spark, str(input_dir)), str(tmp_path / "job")
        )
    assert sorted(map(tuple, hourly_volume_df.collect())) == [
        (1, 50, 5000.0, 2, 200.0),
        (2, 2, 200.0, 2, 200.0),
    ]
    assert scanned_row_counts == [51, 2]
