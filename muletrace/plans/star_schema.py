"""The Parquet star schema that the dashboard reads.

The grain of ``fact_transactions`` is one transaction. Its ``step`` refers to ``dim_date.date_key``, its
``type_key`` to ``dim_transaction_type``, and ``name_orig`` and ``name_dest`` to ``dim_account.account_id``.
The ``community_id`` of an account in a suspicious ring refers to ``dim_ring``.
"""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import star
from muletrace.operators.buckets import choose_bucket_count
from muletrace.operators.rings import rank_rings_by_volume, with_ring_activity
from muletrace.plans.detection import Detection, Network
from muletrace.plans.findings import store_communities, store_findings
from muletrace.plans.ingest import clean_delivery, load_clean_csv
from muletrace.rules import FLAGS, SPECIFIED_RULES, Rules
from muletrace.session import run_concurrently
from muletrace.sources.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    REJECTED_TRANSACTION_SCHEMA,
    STRING,
    TRANSACTION_SCHEMA,
    schema,
)
from muletrace.sources.scratch import scratch_scope
from muletrace.sources.tables import Table

log = logging.getLogger(__name__)

FACT_SCHEMA = schema(
    TRANSACTION_SCHEMA, type_key=INT, transfer_cashout_flag=INT, date=DATE
)
DIM_ACCOUNT_SCHEMA = schema(
    account_id=STRING,
    community_id=LONG,
    community_transaction_count=LONG,
    community_total_amount=DOUBLE,
    **dict.fromkeys(FLAGS, INT),
    risk_score=INT,
)
DIM_TRANSACTION_TYPE_SCHEMA = schema(type_key=INT, type_name=STRING)
DIM_DATE_SCHEMA = schema(
    date_key=INT, datetime=STRING, date=DATE, hour=INT, day_of_week=STRING
)
DIM_RING_SCHEMA = schema(
    community_id=LONG,
    member_count=LONG,
    internal_count=LONG,
    internal_amount=DOUBLE,
    outgoing_amount=DOUBLE,
    volume_rank=LONG,
)


class StarSchema:
    """The five star schema tables in one directory. Each table's ``write_`` method overwrites it and reads it back."""

    def __init__(self, folder: str) -> None:
        self.facts = Table(f"{folder}/fact_transactions", FACT_SCHEMA, partition="date")
        self.accounts = Table(f"{folder}/dim_account", DIM_ACCOUNT_SCHEMA)
        self.types = Table(
            f"{folder}/dim_transaction_type", DIM_TRANSACTION_TYPE_SCHEMA
        )
        self.dates = Table(f"{folder}/dim_date", DIM_DATE_SCHEMA)
        self.rings = Table(f"{folder}/dim_ring", DIM_RING_SCHEMA)
        self.quarantine = Table(f"{folder}/quarantine", REJECTED_TRANSACTION_SCHEMA)

    def write_all(self, detection: Detection) -> None:
        """Write all tables from the results and transactions of ``detection``."""
        detection.together(
            lambda: self.write_accounts(detection),
            lambda: self.write_rings(detection),
            lambda: self.write_dates(detection.tx),
            lambda: self.write_facts(detection.tx, detection.cashout_legs),
        )

    def write_accounts(self, detection: Detection) -> DataFrame:
        """Write the account dimension, with each file holding a sorted range of account IDs."""
        accounts = detection.network.with_community_statistics(detection.scores)
        return self.accounts.replace(accounts.orderBy("account_id"))

    def write_rings(self, detection: Detection) -> DataFrame:
        """Write the ring dimension, ranked by volume."""
        return self.rings.replace(rank_rings_by_volume(detection.rings))

    def write_types(self, tx: DataFrame) -> DataFrame:
        """Write the transaction type dimension as a single file."""
        return self.types.replace(star.build_type_dimension(tx).coalesce(1))

    def write_dates(self, tx: DataFrame) -> DataFrame:
        """Write the date dimension as a single file."""
        return self.dates.replace(
            star.build_date_dimension(tx.sparkSession, star.get_max_complete_step(tx))
        )

    def write_facts(self, tx: DataFrame, cashout_legs: DataFrame) -> DataFrame:
        """Write the fact table, partitioned by date, and the type dimension it references.

        Unchanged partitions are not rewritten. Transactions with a null field or without a date are
        quarantined, and their counts are logged. For a large table, the shuffle by date is skipped
        if each task has enough rows per date to avoid small files.
        """
        types, _ = run_concurrently(
            tx.sparkSession, lambda: self.write_types(tx), lambda: self._set_aside(tx)
        )
        num_tasks = choose_bucket_count(tx)
        skip_shuffle = num_tasks > 0 and star.has_enough_rows_per_date(
            tx.coalesce(num_tasks)
        )
        facts = star.build_flagged_facts(
            tx.coalesce(num_tasks) if skip_shuffle else tx, cashout_legs, skip_shuffle
        )
        return replace(self.facts, rebalance=not skip_shuffle).replace_changed(
            star.with_type_keys(facts, types)
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return totals by date and type, using only the stored tables."""
        tables = (self.facts, self.accounts, self.types, self.dates)
        return star.summarize_star(*(table.read(spark) for table in tables))

    def ring_summary(self, spark: SparkSession) -> DataFrame:
        """Return each ring with its highest member score and transaction activity, using only the stored tables."""
        return with_ring_activity(
            *(table.read(spark) for table in (self.rings, self.accounts, self.facts))
        )

    def _set_aside(self, tx: DataFrame) -> None:
        for reason, count in (
            self.quarantine.replace(star.unexportable(tx))
            .groupBy("reason")
            .count()
            .collect()
        ):
            log.warning(
                "%d transactions not exported (%s); see %s",
                count,
                reason,
                self.quarantine.path,
            )


@scratch_scope()
def export_star(
    tx: DataFrame, nodes: DataFrame, folder: str, rules: Rules = SPECIFIED_RULES
) -> StarSchema:
    """Run detection and scoring, write all five tables to ``folder`` and clean up intermediate tables."""
    star_schema = StarSchema(folder)
    star_schema.write_all(Detection(Network(tx, nodes), rules))
    return star_schema


@scratch_scope()
def build_from_csv(
    spark: SparkSession,
    source_folder: str,
    output_folder: str,
    nodes: DataFrame | None = None,
    rules: Rules = SPECIFIED_RULES,
) -> StarSchema:
    """Clean and load raw CSV files, run detection and scoring, and export the star schema.

    If ``nodes`` is omitted, communities are detected with Louvain. Every stage is idempotent, so
    repeating the call after an interruption completes the run without duplicating rows.
    """
    tx = load_clean_csv(
        spark, clean_delivery(spark, source_folder, output_folder), output_folder
    )
    findings_dir = f"{output_folder}/findings"
    detection = Detection(
        Network(tx, store_communities(tx, findings_dir) if nodes is None else nodes),
        rules,
    )
    star_schema = StarSchema(f"{output_folder}/star")
    run_concurrently(
        spark,
        lambda: store_findings(detection, findings_dir),
        lambda: star_schema.write_all(detection),
    )
    return star_schema
