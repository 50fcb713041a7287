"""Queries for ingesting CSV deliveries and merging the incremental feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import cleaning, communities, feed
from muletrace.operators.accounts import distinct_accounts
from muletrace.plans.detection import Detection, Network
from muletrace.plans.incremental import IncrementalStore
from muletrace.plans.ingest import clean_delivery, load_clean_csv
from muletrace.queries.runs import get_output_dir
from muletrace.session import run_concurrently
from muletrace.sources.csv_files import read_clean_csv, unpack_delivery
from muletrace.sources.inputs import (
    read_account_nodes,
    read_csv_lines,
    read_feed,
    read_transactions,
)
from muletrace.sources.scratch import materialize, scratch_scope
from muletrace.sources.tables import publish


@scratch_scope()
def clean_source_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the delivery, drop fraud labels and malformed lines, and read back the cleaned CSV."""
    source_dir = unpack_delivery(read_csv_lines(spark, data_dir))
    return read_clean_csv(
        spark, clean_delivery(spark, source_dir, get_output_dir(spark, "load"))
    )


@scratch_scope()
def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the delivery, write typed transaction and account tables, and return the transactions."""
    source_dir = unpack_delivery(read_csv_lines(spark, data_dir))
    output_dir = get_output_dir(spark, "load")
    return load_clean_csv(
        spark, clean_delivery(spark, source_dir, output_dir), output_dir
    )


def load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid source lines with their file name, line number and rejection reason."""
    rejected = cleaning.get_rejected_lines(
        cleaning.classify_lines(read_csv_lines(spark, data_dir))
    )
    return publish(rejected, get_output_dir(spark, "load_rejects"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the header, rejected and loaded line counts for each source file."""
    return cleaning.audit_files(
        cleaning.classify_lines(read_csv_lines(spark, data_dir))
    )


def accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct sender and receiver accounts with a merchant flag."""
    return distinct_accounts(read_transactions(spark, data_dir))


def merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new accounts from the feed and return the updated account table."""
    store = IncrementalStore(get_output_dir(spark, "store"))
    store.seed_accounts(read_account_nodes(spark, data_dir))
    return store.merge_accounts(read_feed(spark, data_dir))


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new, deduplicated transactions from the feed and return the updated transaction table."""
    store = IncrementalStore(get_output_dir(spark, "store"))
    store.seed_transactions(read_transactions(spark, data_dir))
    return store.merge_transactions(read_feed(spark, data_dir))


def feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed batch's rows by outcome, including how many new rows arrived late."""
    return feed.audit_batches(
        read_feed(spark, data_dir), read_transactions(spark, data_dir)
    )


def community_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert community statistics from the feed and mark each row as inserted, updated or unchanged."""
    tx = read_transactions(spark, data_dir)
    nodes = read_account_nodes(spark, data_dir)
    feed_tx = read_feed(spark, data_dir)
    store = IncrementalStore(get_output_dir(spark, "store"))
    store.community_stats.replace(
        communities.community_statistics(communities.community_flows(tx, nodes))
    )
    return store.refresh_community_stats(
        feed.merged_transactions(tx, feed_tx), nodes, feed_tx
    )


def fact_late_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the date-partitioned fact table from the feed and return row counts per date before and after."""
    tx = read_transactions(spark, data_dir)
    store = IncrementalStore(get_output_dir(spark, "store"))
    store.seed_facts(tx)
    return store.backfill_facts(read_feed(spark, data_dir), loaded=tx)


def rescore_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored scores from the feed and return the accounts with new or changed scores."""
    tx = read_transactions(spark, data_dir)
    nodes = read_account_nodes(spark, data_dir)
    new_tx = materialize(
        feed.get_new_transactions(read_feed(spark, data_dir), tx), "new-transactions"
    )
    before = Detection(Network(tx, nodes))
    after = Detection(Network(tx.unionByName(new_tx.select(*tx.columns)), nodes))
    store = IncrementalStore(get_output_dir(spark, "store"))
    run_concurrently(
        spark, lambda: store.scores.replace(before.scores), lambda: after.scores
    )
    return store.refresh_scores(after.scores)
