"""Queries for second-pass signals, risk scores and centrality of flagged accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.graph.propagation import propagate_label
from muletrace.operators import rings, scoring, similarity
from muletrace.operators.accounts import directed_edges
from muletrace.plans import centrality
from muletrace.plans.detection import Detection, Network
from muletrace.plans.findings import (
    store_as_run_findings,
    store_communities,
    store_findings,
)
from muletrace.queries.runs import as_run, get_output_dir, read_network, specified_run
from muletrace.sources.inputs import read_transactions
from muletrace.sources.scratch import scratch_scope
from muletrace.sources.tables import publish


@scratch_scope()
def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all eight signals, write the findings, and return every account's flags and score."""
    run = Detection(read_network(spark, data_dir))
    return store_findings(run, get_output_dir(spark, "findings"))["account_scores"]


@scratch_scope()
def detect_asrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the as-run rules, write the findings, and return every account's degrees, statistics and flags."""
    return store_as_run_findings(
        as_run(spark, data_dir), get_output_dir(spark, "findings_as_run")
    )["accounts"]


@scratch_scope()
def louvain_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``risk_score`` using recomputed Louvain communities instead of the stored assignments."""
    tx = read_transactions(spark, data_dir)
    output_dir = get_output_dir(spark, "findings_louvain")
    nodes = store_communities(tx, output_dir)
    return nodes.join(
        store_findings(Detection(Network(tx, nodes)), output_dir)["account_scores"],
        "account_id",
    )


def risk_score_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each account's score into one row per triggered signal, with its points."""
    return scoring.explain_scores(specified_run(spark, data_dir).scores)


def first_pass_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that trigger any of the six first-pass signals, with one flag per signal."""
    return specified_run(spark, data_dir).first_pass


def guilt_by_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged accounts with two or more counterparties flagged in the first pass."""
    return specified_run(spark, data_dir).associates


def guilt_by_association_asrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged accounts with two or more counterparties flagged in the as-run first pass."""
    return as_run(spark, data_dir).associates


def flagged_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-pass accounts and their associates, the seed set for similarity and centrality."""
    return specified_run(spark, data_dir).flagged


@scratch_scope()
def node_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each sender's ten nearest neighbors by receiver set similarity."""
    receiver_sets = similarity.receiver_sets(read_transactions(spark, data_dir))
    return publish(
        similarity.find_top_k_similar(receiver_sets, receiver_sets),
        get_output_dir(spark, "similar_pairs"),
    )


def node_similarity_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbors, with exact similarity scores, at near-constant cost per sender."""
    receiver_sets = similarity.receiver_sets(read_transactions(spark, data_dir))
    return similarity.find_top_k_similar_approx(receiver_sets).select(
        "account_id", "similar_id", "score"
    )


def similar_to_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that rank among the ten unflagged accounts most similar to a flagged account."""
    return specified_run(spark, data_dir).lookalikes


def similar_to_flagged_asrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unflagged accounts whose ten most similar accounts include one flagged by the as-run rules."""
    return as_run(spark, data_dir).lookalikes


def label_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run label propagation for up to ten hops, seeded with the accounts flagged in the first pass."""
    run = specified_run(spark, data_dir)
    labelled = propagate_label(
        run.first_pass.selectExpr("account_id AS node"), directed_edges(run.tx)
    )
    return labelled.selectExpr("node AS account_id", "iteration AS labelled_round")


def flagged_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose sender and receiver are both flagged."""
    flagged_tx = specified_run(spark, data_dir).flagged_transactions
    return flagged_tx.select(
        "tx_id", "name_orig", "name_dest", "step", "tx_type", "amount"
    )


def flagged_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group flagged accounts into connected components."""
    return centrality.clusters(specified_run(spark, data_dir))


def pagerank_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank on the flagged subgraph; high scores suggest ringleaders or collection hubs."""
    return centrality.pageranks(specified_run(spark, data_dir))


def betweenness_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact betweenness centrality on the flagged subgraph; high scores indicate bridges between groups."""
    return centrality.bridges(specified_run(spark, data_dir))


def betweenness_top_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 accounts by approximate betweenness, with a compute budget linear in graph size."""
    return centrality.strongest_bridges(specified_run(spark, data_dir))


def centrality_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every account's community, ring, score, PageRank and betweenness from one run, and read them back."""
    return centrality.store_centrality(
        read_network(spark, data_dir), get_output_dir(spark, "findings")
    )


def ring_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member of each ring with the highest PageRank in the flagged subgraph."""
    run = specified_run(spark, data_dir)
    pageranks = centrality.pageranks(run)
    return rings.find_ring_leaders(run.ring_members, pageranks)


def extended_risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add up to 20 points to the risk score for high PageRank, betweenness and payments between rings."""
    return centrality.extended_scores(specified_run(spark, data_dir))
