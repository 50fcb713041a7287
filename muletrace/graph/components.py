"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected components in MapReduce and beyond" (2014). The iteration count is roughly
logarithmic in the length of the longest chain, whereas it would be linear with label propagation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least

from muletrace.operators.relational import skew_join
from muletrace.sources.scratch import materialize, materialize_with_metrics, release


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with ``component``, the smallest node ID in its weakly connected component."""
    canonical_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS parent"
    )
    links = materialize(canonical_edges.distinct(), "component-links")
    while True:
        adjacency = links.selectExpr(
            "stack(2, node, parent, parent, node) AS (node, neighbour)"
        )
        min_neighbours, metrics = materialize_with_metrics(
            adjacency.groupBy("node").agg(
                least("node", F.min("neighbour")).alias("component"),
                count("*").alias("links"),
            ),
            "component-lowest",
            # The algorithm has converged when each component is a star centred on its smallest node.
            unsettled=expr("count_if(component < node AND links > 1)"),
        )
        if not metrics["unsettled"]:
            release(links)
            labelled = nodes.join(min_neighbours, "node", "left")
            return labelled.selectExpr("node", "coalesce(component, node) AS component")
        next_links = materialize(
            _small_star(_large_star(links, min_neighbours)), "component-links"
        )
        release(links, min_neighbours)
        links = next_links


def with_component_size(components: DataFrame) -> DataFrame:
    """Add ``size``, the number of nodes in each node's component."""
    return skew_join(
        components,
        components.groupBy("component").agg(count("*").alias("size")),
        "component",
    )


def _large_star(links: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = skew_join(
        links, min_neighbours.selectExpr("node AS parent", "component"), "parent"
    )
    return joined.selectExpr("node", "component AS parent")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its parents to the smallest of those parents."""
    min_parents = links.groupBy("node").agg(F.min("parent").alias("smallest"))
    reparented = skew_join(links, min_parents, "node").selectExpr(
        "IF(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
    return reparented.distinct()
