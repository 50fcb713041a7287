"""Streaming job definitions.

Each job takes the feed stream and a dedicated output directory, processes the data that has arrived since its
last run there, and returns its output table. Redelivered records are deduplicated and late records are fully
processed. Results do not depend on arrival order, batch sizes or restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from muletrace.functions.money import money_sum
from muletrace.operators import cashout, degrees, drain
from muletrace.operators.accounts import explode_by_account, distinct_accounts
from muletrace.operators.association import count_exposures, find_exposures
from muletrace.operators.cleaning import has_both_accounts
from muletrace.operators.feed import clean_feed
from muletrace.operators.relational import salted_filter, skew_join
from muletrace.plans.incremental import IncrementalStore
from muletrace.rules import AS_RUN_RULES, SPECIFIED_RULES, CashoutRule, DrainRule
from muletrace.sources import filesystem
from muletrace.sources.schemas import (
    CASH_OUT,
    DOUBLE,
    INT,
    LONG,
    STRING,
    TRANSFER,
    schema,
)
from muletrace.sources.scratch import materialize
from muletrace.sources.tables import KeyedTable, Table
from muletrace.streaming.ledger import Ledger, expand_hours
from muletrace.streaming.runtime import (
    run_available_now,
    run_foreach_batch,
    upsert_stream_aggregate,
)

EXPOSURE_SCHEMA = schema(account_id=STRING, counterparty=STRING)
DRAIN_ALERT_SCHEMA = schema(
    tx_id=LONG, account_id=STRING, step=INT, new_balance_orig=DOUBLE
)
FLAGGED_LEG_SCHEMA = schema(tx_id=LONG, step=INT, amount=DOUBLE)
HOURLY_VOLUME_SCHEMA = schema(
    step=INT,
    tx_count=LONG,
    total_amount=DOUBLE,
    flagged_count=LONG,
    flagged_volume=DOUBLE,
)


def export_facts(feed: DataFrame, folder: str) -> DataFrame:
    """Append exportable transactions to a date-partitioned fact table and quarantine the rest."""
    store = IncrementalStore(folder)
    run_foreach_batch(feed, store.add_facts, folder)
    return store.facts.read(feed.sparkSession)


def watch_fan_in(
    feed: DataFrame, folder: str, limit: int = AS_RUN_RULES.fan_in_limit
) -> DataFrame:
    """Upsert an alert for every account that has received more than ``limit`` transactions."""
    fan_in_df = (
        clean_feed(feed)
        .groupBy(col("name_dest").alias("account_id"))
        .agg(
            count("*").alias("in_degree"),
            money_sum("amount").alias("received_amount"),
            F.max("step").alias("last_step"),
        )
    )
    return upsert_stream_aggregate(
        fan_in_df.filter(col("in_degree") > limit), ("account_id",), folder
    )


def watch_bursts(feed: DataFrame, folder: str, history: DataFrame) -> DataFrame:
    """Upsert an alert for every sender and hour whose receiver count exceeds a threshold derived from ``history``."""
    threshold = degrees.burst_threshold(degrees.count_hourly_receivers(history))
    # With insufficient history no alerts are raised, but the hourly counts are still maintained.
    threshold = float("inf") if threshold is None else threshold
    hourly_counts_df = degrees.count_hourly_receivers(feed.filter(has_both_accounts()))
    return upsert_stream_aggregate(
        degrees.detect_bursts(hourly_counts_df, threshold),
        ("account_id", "step"),
        folder,
    )


def watch_associates(feed: DataFrame, folder: str, flagged: DataFrame) -> DataFrame:
    """Upsert an alert for every unflagged account that transacts with multiple ``flagged`` accounts.

    A stateful query can't split skewed join keys, so this runs in two stages: a stateless query looks up the
    accounts and appends the exposures, and a second query counts them. Duplicate appends don't affect the counts.
    """
    spark = feed.sparkSession
    exposures_table = Table(f"{folder}/lookup/exposures", EXPOSURE_SCHEMA)

    def append_exposures(batch_df: DataFrame) -> None:
        exposures_table.append(
            find_exposures(batch_df.filter(has_both_accounts()), flagged, salted_filter)
        )

    filesystem.make_dirs(spark, exposures_table.path)
    run_foreach_batch(feed, append_exposures, f"{folder}/lookup")
    return upsert_stream_aggregate(
        count_exposures(
            spark.readStream.schema(EXPOSURE_SCHEMA).parquet(exposures_table.path)
        ),
        ("account_id",),
        folder,
    )


def watch_cashouts(
    feed: DataFrame, folder: str, rule: CashoutRule = SPECIFIED_RULES.cashout
) -> DataFrame:
    """Append each matching transfer and cash-out pair once both legs have arrived, in either order."""
    legs_df = clean_feed(feed.filter(col("tx_type").isin(TRANSFER, CASH_OUT)))
    pairs_df = cashout.cashout_pairs(legs_df, rule)
    alerts_table = Table(f"{folder}/alerts", pairs_df.schema)
    writer = pairs_df.writeStream.format("parquet").options(
        path=alerts_table.path, compression="snappy"
    )
    run_available_now(feed.sparkSession, writer, folder)
    return alerts_table.read(feed.sparkSession)


def watch_drains(
    feed: DataFrame, folder: str, rule: DrainRule = SPECIFIED_RULES.drain
) -> DataFrame:
    """Append one alert per draining payment, even if the matching incoming transaction arrives after it."""
    ledger = Ledger(folder)
    alerts_table = Table(f"{folder}/alerts", DRAIN_ALERT_SCHEMA)

    def raise_alerts(batch_df: DataFrame) -> None:
        window_df = ledger.during(
            batch_df.sparkSession, expand_hours(ledger.record(batch_df), rule.max_gap)
        )
        accounts_df = materialize(
            distinct_accounts(batch_df).select("account_id"), "batch-accounts"
        )
        candidates_df = (
            skew_join(
                explode_by_account(window_df), accounts_df, "account_id", "left_semi"
            )
            .select(*window_df.columns)
            .distinct()
        )
        alerts_table.insert_missing(
            drain.draining_payments(candidates_df, rule), "tx_id"
        )

    run_foreach_batch(feed, raise_alerts, folder)
    return alerts_table.read(feed.sparkSession)


def track_volume(
    feed: DataFrame, folder: str, rule: CashoutRule = SPECIFIED_RULES.cashout
) -> DataFrame:
    """Maintain total and flagged volume per hour, updating earlier hours when a matching leg arrives late.

    Legs are never unflagged, so flagged legs are persisted and pair matching covers only each batch's accounts.
    """
    if rule.min_gap is None:
        raise ValueError("hourly volume needs a rule with a min_gap")
    margin_hours = max(abs(rule.min_gap), abs(rule.max_gap))
    ledger = Ledger(folder)
    volume_table = KeyedTable(
        f"{folder}/hourly_volume", HOURLY_VOLUME_SCHEMA, ("step",), buckets=1
    )
    flagged_legs_table = Table(f"{folder}/flagged_legs", FLAGGED_LEG_SCHEMA)

    def update_hourly_volume(batch_df: DataFrame) -> None:
        hours = expand_hours(ledger.record(batch_df), margin_hours)
        window_df = ledger.during(batch_df.sparkSession, hours)
        legs_df = flagged_legs_table.insert_missing(
            cashout.matched_legs(
                cashout.filter_pair_candidates(window_df, batch_df), rule
            ),
            "tx_id",
        )
        volume_table.upsert(
            materialize(
                _aggregate_hourly_volume(
                    window_df, legs_df.filter(col("step").isin(hours))
                ),
                "hours",
            )
        )

    run_foreach_batch(feed, update_hourly_volume, folder)
    return volume_table.read(feed.sparkSession)


def _aggregate_hourly_volume(tx_df: DataFrame, legs_df: DataFrame) -> DataFrame:
    amounts_df = tx_df.selectExpr("step", "amount", "false AS is_leg").union(
        legs_df.selectExpr("step", "amount", "true")
    )
    is_leg = col("is_leg")
    return (
        amounts_df.filter("step >= 1")
        .groupBy("step")
        .agg(
            count_if(~is_leg).alias("tx_count"),
            money_sum("amount", ~is_leg).alias("total_amount"),
            count_if(is_leg).alias("flagged_count"),
            money_sum("amount", is_leg).alias("flagged_volume"),
        )
    )
