"""Queries for dashboard reports, case studies and signal comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import cases, reports, rings, star
from muletrace.operators.accounts import distinct_accounts
from muletrace.operators.relational import bloom_filter
from muletrace.plans.dashboard import publish_threshold, refresh_dashboard
from muletrace.plans.detection import AsRunDetection, Detection
from muletrace.plans.live_dashboard import LiveDashboard
from muletrace.plans.star_schema import export_star
from muletrace.queries.runs import (
    get_output_dir,
    read_network,
    specified_run,
    materialize_cashout_legs,
)
from muletrace.session import run_concurrently
from muletrace.sources.inputs import (
    read_account_nodes,
    read_feed,
    read_labels,
    read_transactions,
)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a star schema, publish all six reports from it, and return their metrics."""
    output_dir = get_output_dir(spark, "dashboard")
    exported = export_star(
        read_transactions(spark, data_dir),
        read_account_nodes(spark, data_dir),
        f"{output_dir}/star",
    )
    return reports.unpivot_reports(
        refresh_dashboard(spark, exported, f"{output_dir}/reports")
    )


def feed_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the dashboard tables, apply the feed, and return every metric before and after."""
    dashboard = LiveDashboard(get_output_dir(spark, "live_dashboard"))
    dashboard.start(
        read_transactions(spark, data_dir), read_account_nodes(spark, data_dir)
    )
    return dashboard.apply(read_feed(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary KPIs: transactions, accounts, high-risk accounts, rings and flagged volume."""
    run = specified_run(spark, data_dir)
    threshold = reports.find_valley_threshold(reports.build_score_histogram(run.scores))
    return reports.compute_kpis(
        star.build_flagged_facts(run.tx, run.cashout_legs), threshold, run.rings
    )


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts in each ten-point risk score bin."""
    return reports.build_score_histogram(specified_run(spark, data_dir).scores)


def risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the score histogram and the high-risk threshold at its first valley, and return the threshold."""
    scores = specified_run(spark, data_dir).scores
    return publish_threshold(scores, get_output_dir(spark, "threshold"))[
        "risk_threshold"
    ]


def high_risk_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts at or above the high-risk threshold, with their signals, for investigation."""
    return reports.filter_high_risk_accounts(specified_run(spark, data_dir).scores)


def flagged_volume_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and amount of flagged transactions by date."""
    return reports.flagged_volume(_build_facts(spark, data_dir), "date")


def flagged_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count and amount of flagged transactions by hourly step."""
    return reports.flagged_volume(_build_facts(spark, data_dir), "step")


def fraud_rate_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of flagged transactions for each transaction type."""
    return reports.compute_fraud_rate_by_type(_build_facts(spark, data_dir))


def top_risky_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts by risk score."""
    return reports.get_top_risk_accounts(
        specified_run(spark, data_dir).scores.select("account_id", "risk_score")
    )


def rings_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rings with their size, ranked by internal transaction volume."""
    return rings.rank_rings_by_volume(
        specified_run(spark, data_dir).rings.drop("outgoing_amount")
    )


def case_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions and triggered signals for the three highest-risk accounts."""
    run = specified_run(spark, data_dir)
    return cases.account_cases(run.tx, run.scores, run.cashout_legs)


def ring_case_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions involving the three largest rings, with cycle hops and cash-outs marked."""
    run = specified_run(spark, data_dir)
    members, legs = run.together(lambda: run.ring_members, lambda: run.cashout_legs)
    return cases.ring_cases(run.tx, run.rings, members, legs)


def case_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transactions for accounts flagged by the source system (``is_flagged_fraud``) and their rings."""
    run = specified_run(spark, data_dir)
    alerts = read_labels(spark, data_dir).filter("is_flagged_fraud = 1").select("tx_id")
    accounts = distinct_accounts(
        bloom_filter(run.tx, alerts, "tx_id").join(alerts, "tx_id", "left_semi")
    )
    scores = run.scores
    members = cases.case_members(
        accounts, run.network.nodes.join(accounts, "account_id"), run.ring_members
    )
    return cases.look_up_cases(run.tx, members, scores, run.cashout_legs)


def signal_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overlap in flagged accounts for each pair of signals."""
    return reports.compute_signal_overlap(specified_run(spark, data_dir).scores)


def signal_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accounts flagged by the specified and as-run rules for each signal."""
    network = read_network(spark, data_dir)
    results = run_concurrently(
        spark,
        lambda: Detection(network).scores,
        lambda: AsRunDetection(network).accounts,
    )
    return reports.compute_signal_parity(*results)


def _build_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    tx = read_transactions(spark, data_dir)
    return star.build_flagged_facts(tx, materialize_cashout_legs(tx))
