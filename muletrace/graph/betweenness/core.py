"""Reduce a graph to its core: the non-leaf nodes that shortest paths can pass through."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from muletrace.functions.hashing import uniform
from muletrace.operators.buckets import (
    choose_bucket_count,
    bucketed_join,
    apply_per_key,
    replace_keys,
)
from muletrace.sources.scratch import materialize, materialize_with_count, release


@dataclass(frozen=True)
class CoreGraph:
    """Subgraph of the ``nodes`` with multiple neighbours and the ``links`` (``node`` to ``next``) between them.

    Each node has a numeric ID (``node``), its original ID (``name``), an out-degree (``onward``) and a
    deterministic random value (``draw``). ``senders`` and ``receivers`` count the path sources and targets it
    represents: itself and its leaves. ``both_ways`` counts the leaves that are both. ``merges`` is true if
    the node has multiple incoming edges within the core.
    """

    nodes: DataFrame
    links: DataFrame
    node_count: int
    link_count: int


def collapse_leaves(edges: DataFrame) -> CoreGraph:
    """Collapse each leaf node into its only neighbour.

    This avoids pairing every customer who only pays a hub with every customer who is only paid by it.
    """
    bidirectional = edges.filter("src != dst").selectExpr(
        "stack(2, src, dst, true, dst, src, false) AS (name, partner, outgoing)"
    )
    directions = (
        expr("bool_or(outgoing) AS pays"),
        expr("bool_or(NOT outgoing) AS is_paid"),
    )
    buckets = choose_bucket_count(bidirectional)
    adjacency = apply_per_key(
        bidirectional,
        "name",
        lambda df: df.groupBy("name", "partner").agg(*directions),
        buckets,
    )
    adjacency = materialize(adjacency, "bridge-partners")
    # Each pair appears in both directions, and rows are already clustered by name.
    leaf_flags = adjacency.groupBy(col("name").alias("partner")).agg(
        (count("*") == 1).alias("is_leaf")
    )
    nodes, node_count = materialize_with_count(
        bucketed_join(adjacency, leaf_flags, "partner", buckets=buckets)
        .groupBy("name")
        .agg(
            count("*").alias("partners"),
            expr("1 + count_if(is_leaf AND is_paid) AS senders"),
            expr("1 + count_if(is_leaf AND pays) AS receivers"),
            expr("count_if(is_leaf AND pays AND is_paid) AS both_ways"),
            expr("count_if(NOT is_leaf AND pays) AS onward"),
            expr("count_if(NOT is_leaf AND is_paid) > 1 AS merges"),
        )
        .filter("partners > 1")
        # Sort so that a retried task assigns the same IDs.
        .sortWithinPartitions("name").withColumns(
            {"node": monotonically_increasing_id(), "draw": uniform("name", seed=0)}
        ),
        "bridge-nodes",
    )
    out_edges = adjacency.filter("pays").select("name", "partner")
    node_ids = nodes.select("name", "node")
    indexed_edges = replace_keys(
        out_edges, node_ids, ("name", "node"), ("partner", "next"), buckets=buckets
    )
    links, link_count = materialize_with_count(
        indexed_edges.select("node", "next"), "bridge-links"
    )
    release(adjacency)
    return CoreGraph(nodes, links, node_count, link_count)
