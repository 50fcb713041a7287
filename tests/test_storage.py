"""Tests for write semantics, crash recovery and cleanup of output and scratch tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from muletrace.session import run_concurrently
from muletrace.sources import scratch
from muletrace.sources.schemas import INT, STRING, schema
from muletrace.sources.tables import KeyedTable, Table
from tests.support import (
    SimulatedCrash,
    collect_as_dict,
    collect_column,
    configured,
    list_data_files,
    create_df,
    stopped_at,
)

ITEM_SCHEMA = schema(id=INT, shelf=STRING)


def test_partitioned_table_can_be_truncated_and_reloaded(spark, tmp_path):
    table = Table(str(tmp_path), ITEM_SCHEMA, partition="shelf")
    table.replace(create_df(spark, [(1, "stale")], ITEM_SCHEMA))
    assert table.replace(create_df(spark, [], ITEM_SCHEMA)).collect() == []
    assert spark.read.parquet(table.path).columns == ITEM_SCHEMA.names
    assert collect_as_dict(
        table.insert_missing(create_df(spark, [(2, "a"), (2, "a")], ITEM_SCHEMA), "id"),
        "id",
        "shelf",
    ) == {2: "a"}


def test_append_does_not_commit_orphaned_files_from_killed_job(spark, tmp_path):
    table = Table(str(tmp_path), ITEM_SCHEMA)
    table.append(create_df(spark, [(1, "a")], ITEM_SCHEMA).coalesce(1))
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202603010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    shutil.copy(
        list_data_files(tmp_path)[0], orphaned_task_dir / "part-00000-killed.parquet"
    )
    assert collect_column(
        table.insert_missing(create_df(spark, [(1, "b"), (2, "b")], ITEM_SCHEMA), "id"),
        "id",
    ) == [1, 2]


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "items"), ITEM_SCHEMA, ("id",), buckets=4)
    table.upsert(create_df(spark, [(i, "old") for i in range(40)], ITEM_SCHEMA))
    files_before = set(list_data_files(table.path))
    result_df = table.upsert(create_df(spark, [(7, "new")], ITEM_SCHEMA))
    assert collect_as_dict(result_df, "id", "shelf") == dict.fromkeys(
        range(40), "old"
    ) | {7: "new"}
    assert len(files_before & set(list_data_files(table.path))) == 3


def test_interrupted_upsert_recovers_without_data_loss(spark, tmp_path, monkeypatch):
    table = KeyedTable(str(tmp_path / "items"), ITEM_SCHEMA, ("id",), buckets=1)
    table.upsert(create_df(spark, [], ITEM_SCHEMA))
    table.upsert(create_df(spark, [(1, "old"), (2, "old")], ITEM_SCHEMA))
    with stopped_at(monkeypatch, KeyedTable, "_copy_staged"), pytest.raises(
        SimulatedCrash
    ):
        table.upsert(create_df(spark, [(2, "new")], ITEM_SCHEMA))
    # Simulate the worst-case crash: the old bucket is deleted but the staged one has not been copied yet.
    shutil.rmtree(tmp_path / "items" / "bucket=0")
    assert collect_as_dict(table.read(spark), "id", "shelf") == {1: "old", 2: "new"}
    assert collect_as_dict(
        table.upsert(create_df(spark, [(3, "new")], ITEM_SCHEMA)), "id", "shelf"
    ) == {1: "old", 2: "new", 3: "new"}


def generate_items_df(spark, start, end):
    return spark.range(start, end).selectExpr(
        "int(id) AS id", "md5(string(id)) AS shelf"
    )


def test_small_upserts_do_not_rewrite_large_table_until_compaction(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "items"), ITEM_SCHEMA, ("id",))
    table.replace(generate_items_df(spark, 0, 100_000))
    files_before = list_data_files(table.path)
    table.upsert(create_df(spark, [(7, "first"), (-1, "added")], ITEM_SCHEMA))
    result_df = table.upsert(create_df(spark, [(7, "second")], ITEM_SCHEMA))
    assert list_data_files(table.path) == files_before
    assert collect_as_dict(result_df.filter("length(shelf) < 32"), "id", "shelf") == {
        7: "second",
        -1: "added",
    }
    assert result_df.count() == 100_001

    table.upsert(generate_items_df(spark, 90_000, 120_000))
    base_df = spark.read.parquet(table.path)
    assert (base_df.count(), base_df.filter("id = 7").first().shelf) == (
        120_001,
        "second",
    )
    assert table.upsert(create_df(spark, [(7, "third")], ITEM_SCHEMA)).filter(
        "id = 7"
    ).collect() == [(7, "third")]


def test_interrupted_compaction_can_be_retried(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        str(tmp_path / "items"),
        ITEM_SCHEMA,
        ("id",),
        buckets=1,
        rewrite_bytes=0,
        max_change_sets=1,
    )
    table.replace(generate_items_df(spark, 0, 5000))
    table.upsert(create_df(spark, [(1, "first"), (2, "first")], ITEM_SCHEMA))
    with stopped_at(monkeypatch, KeyedTable, "_copy_staged"), pytest.raises(
        SimulatedCrash
    ):
        table.upsert(create_df(spark, [(2, "second")], ITEM_SCHEMA))
    shutil.rmtree(tmp_path / "items" / "bucket=0")
    assert collect_as_dict(
        table.read(spark).filter("length(shelf) < 32"), "id", "shelf"
    ) == {1: "first", 2: "second"}
    result_df = table.upsert(create_df(spark, [(1, "third")], ITEM_SCHEMA))
    assert collect_as_dict(result_df.filter("length(shelf) < 32"), "id", "shelf") == {
        1: "third",
        2: "second",
    }
    assert result_df.count() == 5000


def test_small_insert_pushes_down_key_range_and_does_not_shuffle_existing_keys(
    spark, tmp_path, monkeypatch, capsys
):
    table = Table(str(tmp_path), ITEM_SCHEMA)
    appended_rows = []
    table.replace(generate_items_df(spark, 0, 100_000))
    monkeypatch.setattr(
        Table,
        "append",
        lambda _, df: (df.explain("formatted"), appended_rows.extend(df.collect())),
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        table.insert_missing(
            create_df(spark, [(99_999, "known"), (100_000, "new")], ITEM_SCHEMA), "id"
        )
    plan = capsys.readouterr().out
    assert appended_rows == [(100_000, "new")]
    assert "GreaterThanOrEqual(id,99999)" in plan
    assert "BroadcastHashJoin LeftSemi" in plan


def test_scratch_tables_use_shared_dir_and_cleanup_preserves_other_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "_run_folders", {})
    external_df = Table(str(tmp_path / "foreign"), ITEM_SCHEMA).replace(
        create_df(spark, [(1, "a")], ITEM_SCHEMA)
    )
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            released_df, retained_df = (
                scratch.materialize(external_df, label)
                for label in ("released", "kept")
            )
    scratch.release(released_df, external_df)
    assert [path.name.split("-")[0] for path in tmp_path.glob("muletrace-*/*")] == [
        "kept"
    ]
    assert retained_df.collect() == external_df.collect()
    scratch.clear_scratch(spark)
    assert list(tmp_path.iterdir()) == [tmp_path / "foreign"]


def test_scratch_scope_removes_worker_thread_tables_and_preserves_existing_ones(spark):
    existing_df = scratch.materialize(spark.range(3), "before-scope")
    scratch_dir = Path(
        scratch.new_scratch_path(spark, "unused").removeprefix("file:")
    ).parent
    with scratch.scratch_scope():
        run_concurrently(spark, lambda: scratch.materialize(existing_df, "in-scope"))
        assert len(list(scratch_dir.glob("in-scope-*"))) == 1
    assert not list(scratch_dir.glob("in-scope-*"))
    assert existing_df.count() == 3


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_get_shared_dir_falls_back_to_warehouse_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": "file:/warehouse"}
    )
    assert scratch.get_shared_dir(session) == "file:/warehouse"
