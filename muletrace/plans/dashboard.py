"""Publish the dashboard's report tables from an exported star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import reports
from muletrace.plans.findings import publish_all
from muletrace.plans.star_schema import StarSchema
from muletrace.sources.scratch import scratch_scope
from muletrace.sources.tables import publish


def publish_threshold(scores: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Write ``risk_histogram`` and the ``risk_threshold`` derived from it, and return both."""
    histogram = publish(
        reports.build_score_histogram(scores), f"{folder}/risk_histogram"
    )
    threshold = publish(
        reports.find_valley_threshold(histogram), f"{folder}/risk_threshold"
    )
    return {"risk_histogram": histogram, "risk_threshold": threshold}


@scratch_scope()
def refresh_dashboard(
    spark: SparkSession, star: StarSchema, folder: str
) -> dict[str, DataFrame]:
    """Overwrite each report's Parquet table in ``folder`` and return the tables keyed by name."""
    facts = star.facts.read(spark)
    rings = star.rings.read(spark)
    scores = star.accounts.read(spark).select("account_id", "risk_score")
    risk_tables = publish_threshold(scores, folder)
    report_builders = {
        "kpi_summary": lambda: reports.compute_kpis(
            facts, risk_tables["risk_threshold"], rings
        ),
        "flagged_volume_by_day": lambda: reports.flagged_volume(facts, "date"),
        "fraud_rate_by_type": lambda: reports.compute_fraud_rate_by_type(facts),
        "top_risky_accounts": lambda: reports.get_top_risk_accounts(scores),
        "rings_by_volume": lambda: rings.drop("outgoing_amount"),
    }
    return risk_tables | publish_all(spark, report_builders, folder)
