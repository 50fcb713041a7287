"""Tests for the graph algorithms against brute-force reference implementations."""

import random
from itertools import pairwise

import pytest

from muletrace.graph.betweenness import STEPS_PER_PASS, betweenness
from muletrace.graph.components import connected_components
from muletrace.graph.pagerank import pagerank
from muletrace.graph.propagation import propagate_label
from tests import brute_force
from tests.support import NODE_SCHEMA, collect_as_dict, create_df, create_graph_dfs


def generate_mixed_edges():
    """Generate a few small components and a dense one with self-loops, parallel edges and leaves in each direction."""
    rng = random.Random(5)
    dense_edges = [
        (f"N{rng.randrange(14)}", f"N{rng.randrange(14)}") for _ in range(70)
    ]
    leaf_edges = [
        ("payer", "N1"),
        ("N1", "payee"),
        ("N1", "both"),
        ("both", "N1"),
        ("N2", "other payee"),
    ]
    return [
        *dense_edges,
        *leaf_edges,
        ("A", "B"),
        ("B", "A"),
        ("X", "Y"),
        ("Y", "Z"),
        ("loop", "loop"),
    ]


@pytest.mark.parametrize("steps_per_pass", [STEPS_PER_PASS, 150])
def test_betweenness_matches_brute_force_in_single_or_multiple_passes(
    spark, steps_per_pass
):
    edges = generate_mixed_edges()
    result_df = betweenness(
        *create_graph_dfs(spark, edges, ["alone"]), steps_per_pass=steps_per_pass
    )
    expected = brute_force.betweenness({"alone"}.union(*edges), edges)
    assert collect_as_dict(result_df, "node", "betweenness") == pytest.approx(expected)
    assert brute_force.brandes_betweenness(expected, edges) == pytest.approx(expected)


def test_path_graph_betweenness_is_product_of_upstream_and_downstream_counts(spark):
    nodes = [f"N{i:02}" for i in range(60)]
    actual = collect_as_dict(
        betweenness(*create_graph_dfs(spark, list(pairwise(nodes)))),
        "node",
        "betweenness",
    )
    assert actual == {node: i * (len(nodes) - 1 - i) for i, node in enumerate(nodes)}


def test_connected_components_converge_on_long_shuffled_path(spark):
    path_nodes = random.Random(6).sample([f"K{i}" for i in range(150)], 150)
    edges = [*generate_mixed_edges(), *pairwise(path_nodes)]
    components_df = connected_components(*create_graph_dfs(spark, edges, ["alone"]))
    assert collect_as_dict(
        components_df, "node", "component"
    ) == brute_force.components({"alone"}.union(*edges), edges)


@pytest.mark.parametrize("iterations", [1, 2, 7])
def test_pagerank_matches_synchronous_power_iteration(spark, iterations):
    edges = generate_mixed_edges()
    actual = collect_as_dict(
        pagerank(*create_graph_dfs(spark, edges, ["alone"]), iterations),
        "node",
        "pagerank",
    )
    assert actual == pytest.approx(
        brute_force.pagerank({"alone"}.union(*edges), edges, iterations)
    )


def test_label_propagation_requires_strict_majority_and_stops_at_max_iterations(spark):
    path_nodes = ["seed 1", "first", "second", "third", "fourth"]
    edges = [
        *pairwise(path_nodes),
        *((node, "seed 2") for node in path_nodes[1:]),
        ("tied", "seed 1"),
        ("tied", "clean"),
    ]
    seeds_df = create_df(spark, [("seed 1",), ("seed 2",)], NODE_SCHEMA)
    labelled_df = propagate_label(
        seeds_df, create_graph_dfs(spark, edges * 2)[1], max_iterations=3
    )
    assert collect_as_dict(labelled_df, "node", "iteration") == {
        "seed 1": 0,
        "seed 2": 0,
        "first": 1,
        "second": 2,
        "third": 3,
    }
