"""Queries for the star schema and other exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from muletrace.functions.steps import HOURS_PER_DAY
from muletrace.operators import paging, star
from muletrace.plans.export import BatchedExport
from muletrace.plans.star_schema import StarSchema, build_from_csv, export_star
from muletrace.queries.runs import (
    get_output_dir,
    specified_run,
    materialize_cashout_legs,
)
from muletrace.sources.csv_files import unpack_delivery
from muletrace.sources.inputs import (
    read_account_nodes,
    read_csv_lines,
    read_transactions,
)
from muletrace.sources.scratch import scratch_scope


def fact_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date-partitioned fact table, with one row per exportable transaction, and read it back."""
    tx = read_transactions(spark, data_dir)
    return _create_star_schema(spark).write_facts(tx, materialize_cashout_legs(tx))


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the account dimension, with current flags and scores, and read it back."""
    return _create_star_schema(spark).write_accounts(specified_run(spark, data_dir))


def dim_transaction_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the type dimension from the distinct raw type values, and read it back."""
    return _create_star_schema(spark).write_types(read_transactions(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, which maps each step to a calendar time, and read it back."""
    return _create_star_schema(spark).write_dates(read_transactions(spark, data_dir))


def dim_ring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return each ring with its highest member score and transaction activity."""
    tx = read_transactions(spark, data_dir)
    nodes = read_account_nodes(spark, data_dir)
    return export_star(tx, nodes, get_output_dir(spark, "star")).ring_summary(spark)


def export_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five star schema tables and return totals by date and type, joining on the fact table's keys."""
    tx = read_transactions(spark, data_dir)
    nodes = read_account_nodes(spark, data_dir)
    return export_star(tx, nodes, get_output_dir(spark, "star")).summary(spark)


@scratch_scope()
def csv_to_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a star schema from the raw CSV files and aggregate its facts by account."""
    source_dir = unpack_delivery(read_csv_lines(spark, data_dir))
    star_schema = build_from_csv(
        spark,
        source_dir,
        get_output_dir(spark, "from_csv"),
        read_account_nodes(spark, data_dir),
    )
    return star.summarize_account_activity(
        star_schema.facts.read(spark), star_schema.accounts.read(spark)
    )


def export_transactions_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all complete transactions in resumable batches, and return the progress log."""
    return BatchedExport(get_output_dir(spark, "export")).start(
        read_transactions(spark, data_dir)
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts and amounts by outcome: exported to the fact table, or the rejection reason."""
    return star.reconcile_export(read_transactions(spark, data_dir))


def keyset_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next page of transactions, using the first day's highest ``tx_id`` as the cursor."""
    tx = read_transactions(spark, data_dir)
    cursor = (
        tx.filter(col("step").between(1, HOURS_PER_DAY)).agg(F.max("tx_id")).first()[0]
    )
    return paging.get_next_page(tx, cursor)


def _create_star_schema(spark: SparkSession) -> StarSchema:
    return StarSchema(get_output_dir(spark, "star"))
