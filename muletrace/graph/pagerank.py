"""PageRank, used to find accounts where payment flows concentrate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from muletrace.operators.relational import bloom_filter, skew_join
from muletrace.sources.scratch import materialize, release

_ITERATIONS_PER_TABLE = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``pagerank`` of each ``node`` after exactly ``iterations`` synchronous updates.

    Every node starts at 1 - damping. Parallel edges and self-loops each count, the rank of dangling nodes is
    not redistributed, and scores are not normalized.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    base_rank = 1 - damping
    edge_counts = edges.groupBy("src", "dst").agg(count("*").alias("edges"))
    out_degrees = edge_counts.groupBy("src").agg(F.sum("edges").alias("total"))
    weight = (col("edges") / col("total") * damping).alias("share")
    weighted_edges = materialize(
        skew_join(edge_counts, out_degrees, "src").select("src", "dst", weight),
        "rank-shares",
    )

    # Each rank is the base rank plus a gain. Base rank contributions are constant, and gains only propagate through
    # transit nodes (those with both incoming and outgoing edges), so other nodes are skipped until the last iteration.
    base_gains = weighted_edges.select(
        col("dst").alias("node"), (col("share") * base_rank).alias("gain")
    )
    src_nodes = weighted_edges.selectExpr("src AS node").distinct()
    transit_nodes = materialize(
        _sum_gains(base_gains).join(src_nodes, "node", "left_semi"), "rank-relays"
    )
    internal_edges = bloom_filter(
        weighted_edges, transit_nodes.select("node"), "src", "dst"
    )
    for endpoint in ("src", "dst"):
        internal_edges = skew_join(
            internal_edges,
            transit_nodes.selectExpr(f"node AS {endpoint}"),
            endpoint,
            "left_semi",
        )
    internal_edges = materialize(internal_edges, "rank-inner-shares")

    gains, checkpoints = transit_nodes, []
    for iteration in range(2, iterations):
        gains = _sum_gains(
            transit_nodes.unionByName(_propagate_gains(gains, internal_edges))
        )
        if iteration % _ITERATIONS_PER_TABLE == 0:
            gains = materialize(gains, "rank-gains")
            release(*checkpoints)
            checkpoints = [gains]
    transit_out_edges = bloom_filter(
        weighted_edges, transit_nodes.select("node"), "src"
    )
    final_gains = (
        base_gains.unionByName(_propagate_gains(gains, transit_out_edges))
        if iterations > 1
        else base_gains
    )
    base_ranks = nodes.select("node", lit(base_rank).alias("gain"))
    return _sum_gains(final_gains.unionByName(base_ranks)).withColumnRenamed(
        "gain", "pagerank"
    )


def _propagate_gains(gains: DataFrame, weighted_edges: DataFrame) -> DataFrame:
    joined = skew_join(weighted_edges, gains.withColumnRenamed("node", "src"), "src")
    return joined.selectExpr("dst AS node", "gain * share AS gain")


def _sum_gains(gains: DataFrame) -> DataFrame:
    return gains.groupBy("node").agg(F.sum("gain").alias("gain"))
