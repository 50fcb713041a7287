"""Betweenness centrality, used to find accounts that bridge otherwise separate groups.

Implements Brandes, "A faster algorithm for betweenness centrality" (2001): a breadth-first search from every
node counts shortest paths, then dependencies are accumulated backward along those paths. The searches run
on the graph's ``core`` and advance together, one level at a time, as DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from muletrace.graph.betweenness.core import collapse_leaves
from muletrace.graph.betweenness.search import paths_through

STEPS_PER_PASS = 5_000_000_000


def betweenness(
    nodes: DataFrame,
    edges: DataFrame,
    edge_budget: float = float("inf"),
    steps_per_pass: int = STEPS_PER_PASS,
) -> DataFrame:
    """Compute the unnormalized ``betweenness`` of each ``node`` in a directed, unweighted graph.

    The result is exact unless ``edge_budget`` is set. Searches about to expand more than that many edges in one
    level are then randomly sampled and reweighted to keep the estimate unbiased.
    ``steps_per_pass`` limits the number of rows materialized at a time and does not affect the result.
    """
    core = collapse_leaves(edges)
    # Subtract the path to itself that was counted for each leaf with edges in both directions.
    scores = core.nodes.join(
        paths_through(core, edge_budget, steps_per_pass), "node"
    ).selectExpr(
        "name AS node", "greatest(paths_through - both_ways, 0) AS betweenness"
    )
    return nodes.select("node").join(scores, "node", "left").fillna(0, ["betweenness"])
