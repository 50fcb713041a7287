import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from muletrace.llm import queries
from muletrace.llm.recipe import read_table
from muletrace.llm.resharding import ShardedTable, plan_transfers, reshard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    create_documents_df,
    table,
    write_corpus,
)
from tests.support import SimulatedCrash, configured, stopped_at


def row_size_bytes(text):
    return len((text or "").encode()) + 16


def write_sharded_table(spark, df, path):
    df.write.parquet(str(path))
    return ShardedTable.of_files(spark, str(path))


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    slots, sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        sizes[row.shard] += row_size_bytes(row.text) if "text" in row else row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return sizes


@given(
    st.lists(st.integers(0, 50), max_size=9),
    st.lists(st.integers(0, 50), min_size=1, max_size=9),
)
def test_transfer_plan_minimizes_total_and_cross_site_bytes_moved(
    old_sizes, new_capacities
):
    new_capacities[0] += max(sum(old_sizes) - sum(new_capacities), 0)
    sizes = Counter(dict(enumerate(old_sizes)))
    capacities = Counter(dict(enumerate(new_capacities)))
    transfers = plan_transfers(sizes, new_capacities, site_of=lambda shard: shard % 2)
    sent, received = Counter(), Counter()
    for transfer in transfers:
        sent[transfer.old_shard] += transfer.size
        received[transfer.new_shard] += transfer.size
    assert sent == sizes
    assert received <= capacities
    assert (
        sum(size for source, target, size in transfers if source != target)
        == (sizes - capacities).total()
    )
    overflow = sum(
        max(sum(old_sizes[site::2]) - sum(new_capacities[site::2]), 0)
        for site in (0, 1)
    )
    assert (
        sum(size for source, target, size in transfers if source % 2 != target % 2)
        == overflow
    )


def test_transfer_plan_rejects_insufficient_capacity():
    with pytest.raises(ValueError, match="capacities"):
        plan_transfers({0: 10}, [4, 5])


@pytest.mark.parametrize("shards", [3, 20])
def test_changing_shard_count_preserves_rows_and_minimizes_data_movement(
    spark, tmp_path, shards
):
    rng = random.Random(1)
    docs_df = create_documents_df(spark, ["é" * rng.randrange(40) for _ in range(9000)])
    old_table = write_sharded_table(
        spark, docs_df.repartition(6), tmp_path / "old files"
    )
    new_table, transfers = reshard(old_table, shards, str(tmp_path / "new"))
    before = {row.doc_id: row for row in old_table.rows().collect()}
    after = new_table.rows().collect()
    assert as_multiset(row[:3] for row in after) == as_multiset(
        row[:3] for row in before.values()
    )
    sizes = get_shard_sizes(after)
    assert set(sizes) == set(range(shards))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * row_size_bytes("é" * 40)
    capacities = Counter(dict.fromkeys(range(shards), sizes.total() // shards))
    min_bytes_moved = (get_shard_sizes(before.values()) - capacities).total()
    bytes_moved = sum(
        row_size_bytes(row.text)
        for row in after
        if row.shard != before[row.doc_id].shard
    )
    assert bytes_moved == pytest.approx(min_bytes_moved, rel=0.002)
    assert sum(transfer.size for transfer in transfers) == sizes.total()


def test_rewrites_only_files_that_lose_rows_and_output_can_be_resharded(
    spark, tmp_path
):
    old_table = write_sharded_table(
        spark,
        spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "'four' AS text"),
        tmp_path / "old",
    )
    original_contents = {
        path: path.read_bytes() for path in (tmp_path / "old").iterdir()
    }
    reshard(old_table, [2000, 2000, 2500, 1500], str(tmp_path / "new"))
    new_table = ShardedTable.open(spark, str(tmp_path / "new"))
    assert set(new_table.files) & set(old_table.files) == set(old_table.files[:3])
    assert get_shard_sizes(new_table.rows().collect()) == {
        0: 2000,
        1: 2000,
        2: 2500,
        3: 1500,
    }
    assert {
        path: path.read_bytes() for path in (tmp_path / "old").iterdir()
    } == original_contents

    assert (
        reshard(new_table, [2000, 2000, 2500, 1500], str(tmp_path / "same"))[0].files
        == new_table.files
    )
    assert get_shard_sizes(
        reshard(new_table, 2, str(tmp_path / "halves"))[0].rows().collect()
    ) == {0: 4000, 1: 4000}


def test_slots_are_independent_of_input_splits(spark, tmp_path):
    with configured(spark, {"parquet.block.size": "2000"}):
        old_table = write_sharded_table(
            spark,
            create_documents_df(spark, [f"text {n}" for n in range(3000)]).coalesce(1),
            tmp_path / "old",
        )
    unsplit_table, _ = reshard(old_table, 3, str(tmp_path / "whole"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        split_table, _ = reshard(old_table, 3, str(tmp_path / "split"))
    assert len(split_table.files) > len(unsplit_table.files)
    assert as_multiset(split_table.rows().collect()) == as_multiset(
        unsplit_table.rows().collect()
    )


def test_crashed_run_publishes_nothing_and_published_output_is_not_overwritten(
    spark, tmp_path, monkeypatch
):
    old_table = write_sharded_table(
        spark, create_documents_df(spark, ["text"] * 50), tmp_path / "old"
    )
    output_dir = str(tmp_path / "new")
    with stopped_at(monkeypatch, ShardedTable, "publish"), pytest.raises(
        SimulatedCrash
    ):
        reshard(old_table, 2, output_dir)
    assert not Path(output_dir, "manifest").exists()
    assert reshard(old_table, 2, output_dir)[0].rows().count() == 50
    with pytest.raises(FileExistsError):
        reshard(old_table, 2, output_dir)


def test_handles_edge_case_rows_duplicates_and_column_name_collisions(spark, tmp_path):
    rows = [(None, text, None) for text in EDGE_CASE_TEXTS] * 2
    extra_columns = {
        name: lit(name)
        for name in (
            "record",
            "uri",
            "row",
            "origin",
            "_metadata",
            "a.b",
            "shard",
            "slot",
        )
    }
    old_table = write_sharded_table(
        spark,
        table(spark, "documents", rows).withColumns(extra_columns),
        tmp_path / "old",
    )
    after = reshard(old_table, 40, str(tmp_path / "new"))[0].rows().collect()
    assert as_multiset(row[:-2] for row in after) == as_multiset(
        (*row, *list(extra_columns)[:-2]) for row in rows
    )
    assert set(get_shard_sizes(after)) <= set(range(40))


def test_query_balances_sample_data_and_handles_empty_table(
    spark, sample_data, tmp_path
):
    rows = queries.min_cost_resharding(spark, sample_data).collect()
    documents = read_table(spark, sample_data, "documents").collect()
    expected = (
        (row.doc_id, row_size_bytes(row.text), zlib.crc32(row.text.encode()))
        for row in documents
    )
    assert as_multiset(row[:3] for row in rows) == as_multiset(expected)
    sizes = get_shard_sizes(rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 40) <= max(row.size for row in rows)
        for shard in range(40)
    )
    assert queries.min_cost_resharding(spark, write_corpus(tmp_path)).collect() == []
