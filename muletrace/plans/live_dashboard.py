"""End-to-end dashboard refresh from a transaction feed, using tables that persist between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from muletrace.operators.reports import unpivot_reports
from muletrace.plans.dashboard import refresh_dashboard
from muletrace.plans.detection import Detection, Network
from muletrace.plans.findings import store_findings
from muletrace.plans.incremental import IncrementalStore
from muletrace.plans.star_schema import StarSchema
from muletrace.rules import SPECIFIED_RULES, Rules
from muletrace.session import run_concurrently
from muletrace.sources.schemas import DOUBLE, STRING, schema
from muletrace.sources.scratch import materialize, scratch_scope
from muletrace.sources.tables import Table

METRIC_SCHEMA = schema(report=STRING, item=STRING, value=DOUBLE)


class LiveDashboard:
    """Manages the transaction ``store`` and the derived ``findings``, ``star`` and ``reports`` in one directory."""

    def __init__(self, base_dir: str, rules: Rules = SPECIFIED_RULES) -> None:
        self.folder = base_dir
        self.rules = rules
        self.store = IncrementalStore(f"{base_dir}/store")
        self.star = StarSchema(f"{base_dir}/star")
        self.figures = Table(f"{base_dir}/figures", METRIC_SCHEMA)

    def start(self, tx: DataFrame, nodes: DataFrame) -> None:
        """Build all tables from ``tx`` and the community assignments in ``nodes``, overwriting existing data."""
        run_concurrently(
            tx.sparkSession,
            lambda: self.store.seed_transactions(tx),
            lambda: self.store.seed_accounts(nodes),
            lambda: self._publish(tx, nodes),
        )

    def apply(self, feed: DataFrame) -> DataFrame:
        """Merge ``feed``, rerun detection on all data and return each metric's ``old_value`` and ``new_value``.

        Every step is idempotent. The metrics are written last, so a run after an interruption still
        compares against the last complete dashboard.
        """
        metrics = self.figures.read(feed.sparkSession)
        old_metrics = materialize(
            metrics.withColumnRenamed("value", "old_value"), "old-figures"
        )
        tx = self.store.merge_transactions(feed)
        accounts = self.store.merge_accounts(feed)
        new_metrics = self._publish(tx.drop("batch_no"), accounts.drop("is_new"))
        return old_metrics.join(
            new_metrics.withColumnRenamed("value", "new_value"),
            ["report", "item"],
            "full",
        )

    @scratch_scope()
    def _publish(self, tx: DataFrame, nodes: DataFrame) -> DataFrame:
        detection = Detection(Network(tx, nodes), self.rules)
        detection.together(
            lambda: store_findings(detection, f"{self.folder}/findings"),
            lambda: self.star.write_all(detection),
        )
        return self.figures.replace(
            unpivot_reports(
                refresh_dashboard(tx.sparkSession, self.star, f"{self.folder}/reports")
            )
        )
