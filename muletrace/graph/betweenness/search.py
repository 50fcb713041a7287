"""Multi-source breadth-first search (BFS) for shortest paths.

A *step* is an edge on a shortest path from a source. Each BFS level is one table of steps, built by a join on the
previous level. Backward dependency accumulation reuses these tables without rereading the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least

from muletrace.graph.betweenness.core import CoreGraph
from muletrace.operators.relational import (
    bloom_filter,
    hint_join_by_size,
    skew_join,
    union_all,
)
from muletrace.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

_SEARCH_COLUMNS = ["source", "senders", "draw", "chance"]
_ENDPOINT_KEYS = ["source", "next"]
_PASS_GROWTH = 32
_MAX_VISITED_TABLES = 5
# Below this step count, joining directly is faster than applying a Bloom filter first.
_WORTH_SIEVING = 20_000


def paths_through(
    core: CoreGraph, edge_budget: float, steps_per_pass: int
) -> DataFrame:
    """Compute ``paths_through`` for each core ``node``: the summed fractions of shortest paths through it.

    Sources are processed in batches. The first is sized to fit ``steps_per_pass`` even if every search traverses
    every edge. Later batches are sized from the previous batch's actual step count.
    """
    targets = core.nodes.selectExpr("node AS next", "receivers", "onward", "merges")
    links = materialize(skew_join(core.links, targets, "next"), "bridge-targets")
    # A source lies on the paths between its own leaves.
    totals = core.nodes.selectExpr(
        "node", "double(senders - 1) * (receivers - 1) AS paths_through"
    )
    start = 0.0
    fraction = steps_per_pass / max(core.node_count * core.link_count, 1)
    while start < 1:
        sources = core.nodes.filter(
            (col("draw") >= start) & (col("draw") < start + fraction)
        )
        levels, step_count = _run_bfs(sources, links, edge_budget)
        flows = _accumulate_dependencies(levels, step_count)
        summed = (
            union_all([totals, *map(_compute_contributions, flows)])
            .groupBy("node")
            .agg(F.sum("paths_through"))
        )
        totals, previous_totals = (
            materialize(summed.toDF(*totals.columns), "bridge-totals"),
            totals,
        )
        release(previous_totals, *levels, *flows)
        start = start + fraction
        fraction = fraction * min(steps_per_pass / max(step_count, 1), _PASS_GROWTH)
    release(links)
    return totals


def _run_bfs(
    sources: DataFrame, links: DataFrame, edge_budget: float
) -> tuple[list[DataFrame], int]:
    """Return the steps per BFS level and their total count. ``chance`` is a search's sampling probability so far."""
    frontier = sources.selectExpr(
        "node AS source", "senders", "draw", "1D AS chance", "node", "1D AS paths"
    )
    levels, visited, step_count = [], [], 0
    while True:
        candidate_links = links
        visited_pairs = union_all(visited) if visited else None
        if step_count > _WORTH_SIEVING:
            # Prefilter so that a few deep searches don't shuffle all edges and finished searches at every level.
            active_steps = levels[-1].filter("onward > 0")
            candidate_links = bloom_filter(
                candidate_links, active_steps.select("next"), "node"
            )
            visited_pairs = bloom_filter(
                visited_pairs, active_steps.select("source"), "source"
            )
        steps = skew_join(frontier, candidate_links, "node").filter("next != source")
        if visited:
            steps = skew_join(
                steps,
                hint_join_by_size(visited_pairs.distinct(), step_count),
                _ENDPOINT_KEYS,
                "left_anti",
            )
        steps, metrics = materialize_with_metrics(
            steps, "bridge-steps", steps=F.count("*"), work=F.sum("onward")
        )
        levels.append(steps)
        step_count += metrics["steps"]
        if not metrics["work"]:
            release(*visited)
            return levels, step_count
        next_frontier = (
            _build_frontier(steps)
            if metrics["work"] <= edge_budget
            else _sample_frontier(steps, edge_budget)
        )
        frontier = next_frontier.drop("onward")
        # Only nodes with multiple incoming edges can be revisited.
        visited.append(steps.filter("merges").select("source", "next"))
        if len(visited) > _MAX_VISITED_TABLES:
            visited = [_compact_visited(visited, frontier)]


def _compact_visited(visited: list[DataFrame], frontier: DataFrame) -> DataFrame:
    """Compact the visited tables into one, dropping rows from finished searches."""
    active_visited = skew_join(
        union_all(visited), frontier.select("source").distinct(), "source", "left_semi"
    )
    compacted = materialize(active_visited, "bridge-visited")
    release(*visited)
    return compacted


def _build_frontier(steps: DataFrame) -> DataFrame:
    """Return the target nodes of ``steps`` that have outgoing edges, with the number of ``paths`` to each."""
    by_target = steps.filter("onward > 0").groupBy(
        *_SEARCH_COLUMNS, col("next").alias("node"), "onward"
    )
    return by_target.agg(F.sum("paths").alias("paths"))


def _sample_frontier(steps: DataFrame, edge_budget: float) -> DataFrame:
    """Sample the searches, then apply ``_build_frontier``. Only searches over budget get a lower ``chance``."""
    targets = steps.filter("onward > 0").select(*_ENDPOINT_KEYS, "onward").distinct()
    edge_counts = targets.groupBy("source").agg(F.sum("onward").alias("work"))
    over_budget, count = materialize_with_count(
        edge_counts.filter(col("work") > edge_budget), "bridge-costly"
    )
    if not count:
        release(over_budget)
        return _build_frontier(steps)
    sample_rate = least("chance", col("senders") * edge_budget / col("work"))
    weighted = skew_join(
        steps, hint_join_by_size(over_budget, count), "source", "left"
    ).withColumn("chance", sample_rate)
    return _build_frontier(weighted.filter("draw < chance"))


def _accumulate_dependencies(
    levels: list[DataFrame], step_count: int
) -> list[DataFrame]:
    """Accumulate Brandes dependencies backward from the deepest BFS level.

    Each step gains ``all_paths``, the number of shortest paths to its target, and ``beyond``, the number of
    downstream endpoints per path.
    """
    flows: list[DataFrame] = []
    for steps in reversed(levels):
        terms = steps.selectExpr("source", "next", "paths", "0D AS beyond")
        if flows:
            terms = terms.union(
                flows[-1].selectExpr(
                    "source", "node", "0D", "receivers / chance / all_paths + beyond"
                )
            )
        totals = terms.groupBy("source", "next").agg(
            F.sum("paths").alias("all_paths"), F.sum("beyond").alias("beyond")
        )
        flow = skew_join(
            steps.drop("draw", "onward", "merges"),
            hint_join_by_size(totals, step_count),
            _ENDPOINT_KEYS,
        )
        flows.append(materialize(flow, "bridge-flow"))
    return flows


def _compute_contributions(flow: DataFrame) -> DataFrame:
    """Compute betweenness contributions: paths through each step's target and, for a source, paths from its leaves."""
    return flow.selectExpr(
        "stack(2, next, senders * paths * ((receivers - 1) / chance / all_paths + beyond),"
        " source, IF(node = source, (senders - 1) * (receivers / chance + beyond), 0)) AS (node, paths_through)"
    ).filter("paths_through > 0")
