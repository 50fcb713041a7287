"""Seeded label propagation: a node adopts the label once a majority of its neighbours have it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from muletrace.operators.relational import skew_join, union_all
from muletrace.sources.scratch import materialize, materialize_with_count, release


def propagate_label(
    seeds: DataFrame, edges: DataFrame, max_iterations: int = 10
) -> DataFrame:
    """Return each labelled ``node`` and the ``iteration`` in which it was labelled (0 for seeds).

    Edge direction, parallel edges and self-loops are ignored. Updates are synchronous: in each iteration, every
    unlabelled node adopts the label if strictly more than half of its neighbours have it. Labels are never removed.
    """
    adjacency = edges.filter("src != dst").selectExpr(
        "stack(2, src, dst, dst, src) AS (node, partner)"
    )
    non_seed_links = skew_join(
        adjacency, seeds.select("node"), "node", "left_anti"
    ).distinct()
    degrees = non_seed_links.groupBy("node").agg(count("*").alias("partners"))
    links = materialize(skew_join(non_seed_links, degrees, "node"), "label-links")

    # Join only the latest frontier. Frontiers shrink, so the join soon stops requiring a shuffle of the edges.
    frontiers, previous_totals = [seeds.selectExpr("node", "0 AS iteration")], []
    for iteration in range(1, max_iterations + 1):
        frontier_links = skew_join(
            links, frontiers[-1].selectExpr("node AS partner"), "partner", "left_semi"
        )
        new_votes = frontier_links.selectExpr(
            "node", "partners", "1L AS votes", "0L AS earlier"
        )
        old_votes = (
            totals.selectExpr("node", "partners", "votes", "votes AS earlier")
            for totals in previous_totals
        )
        by_node = union_all([new_votes, *old_votes]).groupBy("node", "partners")
        totals = materialize(
            by_node.agg(*(F.sum(name).alias(name) for name in ("votes", "earlier"))),
            "label-votes",
        )
        release(*previous_totals)
        previous_totals = [totals]
        newly_labelled = totals.filter(
            "2 * earlier <= partners AND partners < 2 * votes"
        )
        frontier, size = materialize_with_count(
            newly_labelled.selectExpr("node", f"{iteration} AS iteration"), "labelled"
        )
        if not size:
            break
        frontiers.append(frontier)
    release(links, *previous_totals)
    return union_all(frontiers)
