"""Execute a transfer plan by splitting files into blocks of rows and rewriting the affected files.

Only row sizes are shuffled. The rows themselves are written to their new files by the task that reads them.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    format_string,
    lead,
    lit,
    octet_length,
    sort_array,
    struct,
)

from muletrace.llm.frames import create_local_df, hint_lookup_join, unique_column_name
from muletrace.llm.manifests import ensure_not_published
from muletrace.llm.resharding.table import ShardedTable, ShardFile
from muletrace.llm.resharding.transfers import Transfer, plan_transfers
from muletrace.sources.scratch import materialize, scratch_scope

RECORD_OVERHEAD = 16
_CHUNK_ROWS = 1024


class Block(NamedTuple):
    """A file segment and its target shard, from ``from_byte`` (in cumulative row size) up to the next block."""

    uri: str
    file_number: int
    from_byte: int
    shard: int


def record_size(text: Column) -> Column:
    """Return a row's size in a shard: the UTF-8 byte length of its text (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD


@scratch_scope()
def reshard(
    table: ShardedTable,
    capacities: int | Sequence[int],
    folder: str,
    site_of: Callable[[int], Hashable] = lambda shard: None,
) -> tuple[ShardedTable, list[Transfer]]:
    """Reshard ``table``, publish it to ``folder``, and return the new table and the transfers applied.

    ``capacities`` is either the byte capacity of each new shard, as measured by ``record_size``, or a number of
    equal-sized shards. Each shard keeps its leading rows and transfers the rest in contiguous blocks. A row that
    spans a block boundary is assigned by its midpoint, so a shard deviates from its planned size by at most half
    a row per boundary. Files with no moved rows are reused without rewriting, and existing files are never
    modified or deleted. The manifest is written last, so an interrupted run publishes nothing and can be retried.

    A row with null or empty text counts only the overhead, and a row larger than a shard is not split. Duplicate
    rows and texts each get their own slot and may land in different shards. Empty input gives a table with no
    files. All other columns are preserved, regardless of their names or null values.
    """
    ensure_not_published(table.spark, folder)
    chunks_df = materialize(_chunk_row_sizes(table), "row-sizes")
    file_sizes = dict(chunks_df.groupBy("uri").sum("bytes").collect())
    shard_sizes = Counter()
    for file in table.files:
        shard_sizes[file.shard] += file_sizes[file.uri]
    if isinstance(capacities, int):
        capacities = [
            (shard_sizes.total() + shard) // capacities for shard in range(capacities)
        ]

    transfers = plan_transfers(shard_sizes, capacities, site_of)
    blocks = list(_blocks(table.files, file_sizes, transfers))
    affected_uris = {
        block.uri
        for block in blocks
        if block.shard != table.files[block.file_number].shard
    }
    files = [file for file in table.files if file.uri not in affected_uris]
    if affected_uris:
        affected_blocks = [block for block in blocks if block.uri in affected_uris]
        rows_df = table.scan(file for file in table.files if file.uri in affected_uris)
        files += _write_blocks(
            rows_df,
            hint_lookup_join(
                _blocks_to_row_ranges(affected_blocks, chunks_df), len(affected_blocks)
            ),
            f"{folder}/data-{uuid.uuid4().hex}",
        )
    resharded = ShardedTable(table.spark, table.schema, files)
    resharded.publish(folder)
    return resharded, transfers


def _chunk_row_sizes(table: ShardedTable) -> DataFrame:
    """Group each file's row sizes into fixed-length chunks, preserving row order."""
    sizes_df = table.scan(table.files).select(
        "uri", "row", record_size(col("record.text")).alias("size")
    )
    return sizes_df.groupBy(
        "uri", (col("row") - col("row") % _CHUNK_ROWS).alias("run_start")
    ).agg(
        sort_array(collect_list(struct("row", "size")))["size"].alias("sizes"),
        F.sum("size").alias("bytes"),
    )


def _blocks(
    files: Sequence[ShardFile],
    file_sizes: Mapping[str, int],
    transfers: Sequence[Transfer],
) -> Iterator[Block]:
    """Split each source shard's files into blocks according to its transfers, starting with the retained bytes."""
    pending = defaultdict(deque)
    for transfer in sorted(
        transfers, key=lambda transfer: transfer.old_shard != transfer.new_shard
    ):
        pending[transfer.old_shard].append(transfer)
    for file_number, file in enumerate(files):
        offset = 0
        while offset < file_sizes[file.uri]:
            transfer = pending[file.shard].popleft()
            yield Block(file.uri, file_number, offset, transfer.new_shard)
            offset += transfer.size
            if offset > file_sizes[file.uri]:
                pending[file.shard].appendleft(
                    transfer._replace(size=offset - file_sizes[file.uri])
                )


def _blocks_to_row_ranges(blocks: Sequence[Block], chunks_df: DataFrame) -> DataFrame:
    """Convert blocks to row ranges, scanning individual row sizes only in the chunk where each block starts."""
    blocks_df = create_local_df(
        chunks_df.sparkSession,
        blocks,
        "uri string, file_number int, from_byte long, shard int",
    )
    file_window = Window.partitionBy("uri")
    chunk_offsets_df = chunks_df.withColumn(
        "before", F.sum("bytes").over(file_window.orderBy("run_start")) - col("bytes")
    )
    first_row = expr(
        """aggregate(sizes, struct(before AS byte, run_start AS row), (at, size) ->
            struct(at.byte + size AS byte, at.row + IF(2 * at.byte + size < 2 * from_byte, 1, 0) AS row)).row"""
    )
    starts_df = blocks_df.join(chunk_offsets_df, "uri").filter(
        "before <= from_byte AND from_byte < before + bytes"
    )
    starts_df = starts_df.select(*Block._fields, first_row.alias("first_row"))
    return materialize(
        starts_df.withColumn(
            "end_row", lead("first_row").over(file_window.orderBy("from_byte"))
        ),
        "blocks",
    )


def _write_blocks(
    rows_df: DataFrame, blocks_df: DataFrame, path: str
) -> list[ShardFile]:
    """Write the blocks partitioned by target shard, in subdirectories whose names sort in original row order."""
    assigned_df = rows_df.join(blocks_df, "uri").filter(
        "row >= first_row AND coalesce(row < end_row, true)"
    )
    records_df = rows_df.select("record.*")
    shard_col, origin_col, row_col = (
        unique_column_name(records_df, name) for name in ("shard", "origin", "row")
    )
    # Each input split is read by a single task, so each partition directory gets one file.
    origin_name = format_string("%09d-%015d", "file_number", "split_start")
    output_df = assigned_df.select(
        "record.*",
        col("shard").alias(shard_col),
        origin_name.alias(origin_col),
        col("row").alias(row_col),
    )
    output_df.sortWithinPartitions(shard_col, origin_col, row_col).drop(
        row_col
    ).write.partitionBy(shard_col, origin_col).parquet(path)

    written_df = rows_df.sparkSession.read.parquet(path)
    row_counts_df = written_df.groupBy(
        written_df.metadataColumn("_metadata")["file_path"], shard_col
    ).count()
    return [ShardFile(*file) for file in sorted(row_counts_df.collect())]
