"""Connect large clusters of near-duplicates without comparing every pair of groups.

Counting links requires comparing all candidate pairs. Clustering does not, because a link between two sets that
are already connected is redundant. Each group with a high-frequency token is first compared with one or two
others, which connects a cluster in linear time. Groups are then split by connected component, and the search
continues only between parts that are not yet connected. Every skipped pair lies within one component, so the
resulting clusters are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    row_number,
    size,
    struct,
    when,
)

from muletrace.graph.components import connected_components
from muletrace.llm.frames import arrow_schema
from muletrace.llm.jaccard import matrix
from muletrace.llm.jaccard.groups import Group
from muletrace.llm.jaccard.shingles import Similarity
from muletrace.operators.relational import grid_join, skew_join
from muletrace.sources.scratch import materialize, materialize_with_count

# When at most this many groups share a token, comparing all pairs is cheaper than running the initial pass.
CROWD = 8
# A component gets its own part if it contains at least 1 / _MAX_PARTS of a group's members.
_MAX_PARTS = 4
_PARTS_SCHEMA = f"group_id long, component long, {matrix.PREFIX_SCHEMA}"


def find_connecting_links(groups: DataFrame, similarity: Similarity) -> DataFrame:
    """Return edges with the same connectivity as ``find_links``. ``links`` only indicates whether a set has any."""
    prefixes = matrix.build_prefixes(groups, similarity)
    known_links = matrix.find_intra_group_links(groups, similarity)
    initial_pairs, n_pairs = materialize_with_count(
        _initial_candidate_pairs(prefixes), "trial-pairs"
    )
    if not n_pairs:
        return known_links.union(
            matrix.links_across(prefixes, matrix.meeting_groups(prefixes), similarity)
        )
    known_links = materialize(
        known_links.union(matrix.links_across(prefixes, initial_pairs, similarity)),
        "trial-links",
    )
    parts = _split_by_component(
        prefixes, _members_by_component(prefixes, known_links), similarity
    )
    return known_links.union(
        matrix.links_across(parts, _cross_component_pairs(parts), similarity)
    )


def _initial_candidate_pairs(prefixes: DataFrame) -> DataFrame:
    """Generate initial candidate pairs from hot tokens, those probed by more than ``CROWD`` groups.

    The lowest group ID for each token and size is its anchor. Each group is paired with the anchor for its most
    frequent token and size, and each anchor with the anchor of the next smaller size.
    """
    probes = matrix.explode_probes(prefixes)
    hot_tokens = (
        probes.groupBy("token")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > CROWD)
    )
    most_frequent = F.max(struct("holders", "token", "smallest")).alias("crowd")
    top_tokens = (
        skew_join(probes, hot_tokens, "token")
        .groupBy("group_id")
        .agg(most_frequent)
        .select("group_id", "crowd.*")
    )
    top_tokens = materialize(top_tokens, "crowds")

    hot_probes = skew_join(probes, top_tokens.select("token").distinct(), "token")
    anchors = hot_probes.groupBy("token", "smallest").agg(
        F.min("group_id").alias("other_id")
    )
    group_pairs = skew_join(top_tokens, anchors, ["token", "smallest"]).select(
        "group_id", "other_id"
    )
    anchor_pairs = anchors.select(
        lag("other_id").over(Window.partitionBy("token").orderBy("smallest")),
        "other_id",
    )
    return _deduplicate_pairs(group_pairs.union(anchor_pairs))


def _members_by_component(prefixes: DataFrame, known_links: DataFrame) -> DataFrame:
    """Collect ``set_id`` and ``proxy`` per group and large ``component``. Other members get a null component."""
    members = prefixes.select(
        "group_id", size("set_id").alias("total"), inline(arrays_zip("set_id", "proxy"))
    )
    edges = known_links.selectExpr("set_id AS src", "root AS dst")
    components = connected_components(
        members.selectExpr("set_id AS node"), edges
    ).withColumnRenamed("node", "set_id")

    by_proxy = Window.partitionBy("group_id", "proxy")
    by_component = Window.partitionBy("group_id", "component")
    # A link to a proxy connects every set it represents, so it is still needed if those sets span components.
    same_component = F.min("component").over(by_proxy) == F.max("component").over(
        by_proxy
    )
    is_large = _MAX_PARTS * count("*").over(by_component) >= col("total")
    labeled = members.join(components, "set_id").repartition("group_id")
    parts = labeled.withColumn(
        "component", when(same_component & is_large, col("component"))
    ).groupBy("group_id", "component")
    part_members = parts.agg(collect_list(struct("set_id", "proxy")).alias("members"))
    part_id = col("group_id") + row_number().over(
        Window.partitionBy("group_id").orderBy("component")
    )
    return part_members.select(
        "group_id",
        part_id.alias("part_id"),
        "component",
        "members.set_id",
        "members.proxy",
    )


def _split_by_component(
    prefixes: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Materialize a prefix row for each ``part_id`` in ``members``, dropping parts with no probe tokens."""
    schema = arrow_schema(_PARTS_SCHEMA)

    def build_row(
        group: Group, part_id: pa.Scalar, component: pa.Scalar, *arrays: pa.ListScalar
    ) -> dict[str, object]:
        set_ids, proxies, frequencies = (array.values.to_numpy() for array in arrays)
        part, token_idx = group.part(proxies)
        base_fields = {
            "group_id": part_id.as_py(),
            "component": component.as_py(),
            "group": part.as_struct(),
        }
        return (
            base_fields
            | {"set_id": set_ids, "proxy": proxies}
            | part.probes(frequencies[token_idx], similarity)
        )

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = map(build_row, Group.each_of(batch["group"]), *batch.columns[1:])
            yield pa.RecordBatch.from_pylist(
                [row for row in rows if len(row["token"])], schema
            )

    joined = prefixes.select("group_id", "group", "frequencies").join(
        members.hint("merge"), "group_id"
    )
    joined = joined.select(
        "group", "part_id", "component", "set_id", "proxy", "frequencies"
    )
    return materialize(
        joined.mapInArrow(process_batches, _PARTS_SCHEMA),
        "front-parts",
        matrix.SMALL_ROW_GROUP_OPTIONS,
    )


def _cross_component_pairs(parts: DataFrame) -> DataFrame:
    """Return candidate pairs of parts that are not known to be in the same component.

    For each token, only parts outside its most frequent component are on the probe side of the join, so pairs
    within that component are never generated.
    """
    probes = matrix.explode_probes(parts, "component")
    counts = (
        probes.filter("component IS NOT NULL").groupBy("token", "component").count()
    )
    top_components = counts.groupBy("token").agg(
        F.max(struct("count", "component"))["component"].alias("leading")
    )
    left_probes = skew_join(
        probes, top_components, "token", "left_anti", col("component") == col("leading")
    )
    right_probes = probes.toDF(
        "other_id", "other_component", "token", "other_smallest", "other_reach"
    )
    join_condition = expr(
        f"coalesce(component != other_component, true) AND {matrix.SIZE_FILTER}"
    )
    return _deduplicate_pairs(
        grid_join(
            materialize(left_probes, "seekers"), right_probes, ["token"], join_condition
        )
    )


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    ordered_ids = (
        "least(group_id, other_id) AS group_id",
        "greatest(group_id, other_id) AS other_id",
    )
    return pairs.filter("group_id != other_id").selectExpr(*ordered_ids).distinct()
