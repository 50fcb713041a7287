"""The token-group matrix (Li, Yu and Koudas, "LES3", 2021) implemented with Spark DataFrames.

Similar sets are packed into groups of bounded size, and the matrix records which groups contain each token.
A set can only match within a group that contains one of its rarest tokens, so joining on those tokens gives the
candidate group pairs. A set's overlap with the other group's token union bounds its similarity to every member,
and only sets that pass this filter are compared. Any grouping finds all links, but a good one keeps the matrix
small: a thousand near duplicates, or texts that share a passage, need only one entry per token.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    xxhash64,
)

from muletrace.llm.frames import arrow_schema, with_running_total
from muletrace.llm.jaccard.groups import GROUP_SCHEMA, Group
from muletrace.llm.jaccard.shingles import ShingleSets, Similarity
from muletrace.operators.relational import grid_join, skew_join, get_task_count
from muletrace.sources.scratch import materialize

_GROUPS_SCHEMA = f"group_id long, group {GROUP_SCHEMA}"
PREFIX_SCHEMA = f"group {GROUP_SCHEMA}, " + ", ".join(
    f"{name} array<long>" for name in "set_id proxy token smallest reach".split()
)
_PREFIX_TABLE_SCHEMA = f"group_id long, {PREFIX_SCHEMA}, frequencies array<long>"
_LINKS_SCHEMA = "set_id long, root long, links long"
SIZE_FILTER = "smallest <= other_reach AND other_smallest <= reach"

# Group id layout, from high bits to low: strip, position within the strip, part number.
_PLACE_BITS, _PART_BITS = 3, 3
# Near duplicates compress so well that thousands of full groups would otherwise end up in one task and one reader batch.
SMALL_ROW_GROUP_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
}


def assign_groups(sets: DataFrame, max_members: int, max_tokens: int) -> DataFrame:
    """Assign a ``group_id`` to each ``set_id`` based on its ``size`` and ``anchors`` (MinHash signatures).

    Each set is bucketed by its most frequent anchor, so related near duplicates fall into very few buckets. Each
    bucket is sorted by size and split into groups of at most ``max_members`` sets and about ``max_tokens`` tokens.
    Up to eight consecutive groups with the same anchor form a strip and are shuffled together.
    """
    set_anchors = sets.select("set_id", "size", explode("anchors").alias("anchor"))
    with_counts = skew_join(
        set_anchors,
        set_anchors.groupBy("anchor").agg(count("*").alias("popularity")),
        "anchor",
    )
    top_anchors = with_counts.groupBy("set_id", "size").agg(
        F.max(struct("popularity", "anchor"))["anchor"].alias("anchor")
    )
    padded_size = greatest("size", lit(-(-max_tokens // max_members)))
    with_offsets = with_running_total(
        materialize(top_anchors, "anchors"),
        ["anchor", "size", "set_id"],
        padded_size,
        "before",
    )
    group_index = expr(f"before div {max_tokens}")
    strip_base = shiftleft(
        xxhash64("anchor", shiftright(group_index, _PLACE_BITS)), _PLACE_BITS
    )
    return with_offsets.select(
        "set_id",
        shiftleft(strip_base + group_index % 2**_PLACE_BITS, _PART_BITS).alias(
            "group_id"
        ),
    )


def pack_groups(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize one ``group`` struct per ``group_id`` from its members' ``set_id``, ``copies`` and ``text``."""
    schema = arrow_schema(_GROUPS_SCHEMA)

    def pack_group(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        sets = ShingleSets(rows["text"].combine_chunks(), similarity.words)
        group = Group.of_sets(
            rows["set_id"].to_numpy(), rows["copies"].to_numpy(), sets
        )
        return pa.Table.from_pylist(
            [{"group_id": key[0].as_py(), "group": group.as_struct()}], schema
        )

    grouped = members.select("group_id", "set_id", "copies", "text").groupBy("group_id")
    return materialize(
        grouped.applyInArrow(pack_group, _GROUPS_SCHEMA),
        "groups",
        SMALL_ROW_GROUP_OPTIONS,
    )


def find_links(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Find all links and return them as rows of ``set_id``, ``root`` and ``links``.

    The (``set_id``, ``root``) edges preserve connectivity, and summing ``links`` per set gives its link count.
    """
    prefixes = build_prefixes(groups, similarity)
    return find_intra_group_links(groups, similarity).union(
        links_across(prefixes, meeting_groups(prefixes), similarity)
    )


def find_intra_group_links(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the links within each group, in the format of ``find_links``."""

    def compare_within_groups(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _to_record_batches(
                [
                    group.links_to(group, similarity)
                    for group in Group.each_of(batch["group"])
                ]
            )

    return (
        groups.filter("size(group.set_ids) > 1")
        .select("group")
        .mapInArrow(compare_within_groups, _LINKS_SCHEMA)
    )


def links_across(
    fronts: DataFrame, pairs: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the cross-group links for ``pairs`` (``group_id`` < ``other_id``), in the format of ``find_links``."""

    def compare_group_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_tile, tile_groups = None, {}
        for batch in batches:
            results = []
            for row, group in zip(
                batch.drop_columns("group").to_pylist(),
                Group.each_of(batch["group"]),
                strict=True,
            ):
                if row["tile"] != current_tile:
                    current_tile, tile_groups = row["tile"], {}
                tile_groups[row["group_id"]] = group
                results += [
                    tile_groups[partner_id].links_to(group, similarity)
                    for partner_id in row["partners"]
                ]
            yield from _to_record_batches(results)

    cross_links = _assign_tiles(fronts, pairs).mapInArrow(
        compare_group_pairs, _LINKS_SCHEMA
    )
    cross_links = cross_links.groupBy("set_id", "root").agg(
        F.sum("links").alias("links")
    )
    cross_links = materialize(cross_links, "links-across")

    proxy_counts = cross_links.groupBy(col("set_id").alias("proxy")).agg(
        F.sum("links").alias("links")
    )
    member_links = fronts.select(inline(arrays_zip("set_id", "proxy"))).join(
        proxy_counts, "proxy"
    )
    return cross_links.withColumn("links", lit(0)).union(
        member_links.select("set_id", "proxy", "links")
    )


def explode_probes(fronts: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each group's ``Group.probes`` into rows, keeping ``group_id`` and ``extra_cols``."""
    return fronts.select(
        "group_id", *extra_cols, inline(arrays_zip("token", "smallest", "reach"))
    )


def meeting_groups(fronts: DataFrame) -> DataFrame:
    """Return the candidate pairs of distinct groups (``group_id``, ``other_id``) that may be linked."""
    probes = explode_probes(fronts)
    other_probes = probes.toDF("other_id", "token", "other_smallest", "other_reach")
    join_condition = expr(f"group_id < other_id AND {SIZE_FILTER}")
    return (
        grid_join(probes, other_probes, ["token"], join_condition)
        .select("group_id", "other_id")
        .distinct()
    )


def build_prefixes(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Materialize ``Group.front`` and ``Group.probes`` for every group that could link to another."""
    matrix = groups.select("group_id", explode("group.tokens").alias("token"))
    frequencies = (
        matrix.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    shared_tokens = skew_join(
        matrix, frequencies.hint("shuffle_hash"), "token"
    ).groupBy("group_id")
    shared_tokens = shared_tokens.agg(
        sort_array(collect_list(struct("token", "frequency"))).alias("shared")
    )
    schema = arrow_schema(_PREFIX_TABLE_SCHEMA)

    def build_prefix_row(
        group_id: pa.Scalar, group: Group, entries: pa.ListScalar
    ) -> dict[str, object]:
        tokens, counts = (field.to_numpy() for field in entries.values.flatten())
        reduced_group, proxies = group.front(tokens)
        base_row = {
            "group_id": group_id.as_py(),
            "group": reduced_group.as_struct(),
            "set_id": group.set_ids,
            "proxy": proxies,
        }
        return (
            base_row
            | reduced_group.probes(counts, similarity)
            | {"frequencies": counts}
        )

    def build_prefix_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = map(
                build_prefix_row,
                batch["group_id"],
                Group.each_of(batch["group"]),
                batch["shared"],
            )
            yield pa.RecordBatch.from_pylist(
                [row for row in rows if len(row["token"])], schema
            )

    prefixes = groups.join(shared_tokens.hint("merge"), "group_id").mapInArrow(
        build_prefix_batches, _PREFIX_TABLE_SCHEMA
    )
    return materialize(prefixes, "fronts", SMALL_ROW_GROUP_OPTIONS)


def _assign_tiles(fronts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each ``group`` to every ``tile`` that needs it, sorted after the ``partners`` it is compared with.

    A tile covers the pairs between two strips, so up to 64 comparisons require shuffling only 16 groups.
    """
    tile = array(
        *(
            shiftright(id_col, _PLACE_BITS + _PART_BITS)
            for id_col in ("group_id", "other_id")
        )
    )
    endpoints = pairs.select(
        tile.alias("tile"),
        expr("stack(2, group_id, NULL, other_id, group_id) AS (needed, partner)"),
    )
    assignments = endpoints.groupBy("tile", col("needed").alias("group_id")).agg(
        collect_list("partner").alias("partners")
    )
    tiled_groups = skew_join(
        assignments, fronts.select("group_id", "group").hint("merge"), "group_id"
    )
    # Set the partition count explicitly, or Spark would coalesce these small but compute-heavy partitions.
    return tiled_groups.repartition(
        get_task_count(fronts), "tile"
    ).sortWithinPartitions("tile", "group_id")


def _to_record_batches(
    results: list[dict[str, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    if results:
        yield pa.record_batch(
            {
                name: np.concatenate([result[name] for result in results])
                for name in results[0]
            }
        )
