"""Process the incremental transaction feed, handling at-least-once delivery, replayed ids and missing accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from muletrace.operators.cleaning import has_both_accounts
from muletrace.operators.relational import with_membership_flag


def clean_feed(feed: DataFrame) -> DataFrame:
    """Drop transactions missing either account and deduplicate by ``tx_id``. Supports streaming input."""
    return feed.filter(has_both_accounts()).dropDuplicates(["tx_id"])


def get_new_transactions(feed: DataFrame, existing_tx: DataFrame) -> DataFrame:
    """Return the ``clean_feed`` rows whose id is not stored yet. Existing rows take precedence over replays."""
    return clean_feed(feed).join(existing_tx.select("tx_id"), "tx_id", "left_anti")


def merged_transactions(existing_tx: DataFrame, feed: DataFrame) -> DataFrame:
    """Append the feed's new transactions to ``existing_tx``, keeping only the existing columns."""
    return existing_tx.unionByName(
        get_new_transactions(feed, existing_tx).select(*existing_tx.columns)
    )


def audit_batches(feed: DataFrame, existing_tx: DataFrame) -> DataFrame:
    """Break down each batch into duplicate, rejected, already stored and new rows, and count late arrivals.

    A new transaction is late if an earlier batch already contained a later step.
    """
    delivery_counts = feed.groupBy(
        "tx_id", "batch_no", "step", has_both_accounts().alias("usable")
    ).agg(count("*").alias("deliveries"))
    hourly_counts = (
        with_membership_flag(delivery_counts, existing_tx, "tx_id", "known")
        .groupBy("batch_no", "step")
        .agg(
            F.sum("deliveries").alias("delivered_count"),
            expr("sum(deliveries - 1) AS repeat_count"),
            expr("count_if(NOT usable) AS rejected_count"),
            expr("count_if(usable AND known = 1) AS known_count"),
            expr("count_if(usable AND known = 0) AS new_count"),
        )
    )
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermarks = (
        feed.groupBy("batch_no")
        .agg(F.max("step").alias("last_step"))
        .select(
            "batch_no", F.max("last_step").over(prior_batches_window).alias("horizon")
        )
    )
    totals = (
        F.sum(name).alias(name)
        for name in hourly_counts.columns
        if name.endswith("_count")
    )
    late_count = expr("sum(IF(step < horizon, new_count, 0)) AS late_count")
    return (
        hourly_counts.join(watermarks, "batch_no")
        .groupBy("batch_no")
        .agg(*totals, late_count)
    )
