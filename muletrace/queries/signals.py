"""First-pass signals that do not depend on communities: fan-out, fan-in, drains, cash-outs and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from muletrace.operators import cashout, drain
from muletrace.operators import degrees as fan
from muletrace.operators.cycles import (
    count_cycles,
    cycle_links,
    cycles_per_account,
    list_cycles,
)
from muletrace.operators.relational import top_n_rows
from muletrace.queries.runs import get_output_dir, materialize_cashout_legs
from muletrace.rules import AS_RUN_RULES
from muletrace.sources.inputs import read_transactions
from muletrace.sources.scratch import materialize
from muletrace.sources.tables import publish

TOP_RECEIVERS_LIMIT = 500


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions each account sends (out-degree) and receives (in-degree)."""
    return fan.account_degrees(read_transactions(spark, data_dir))


def degree_p99(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the out-degree and in-degree distributions, including the p99 used by the fan signals."""
    return fan.degree_distribution(degrees(spark, data_dir)).selectExpr(
        "direction",
        "size AS account_count",
        "percentile AS p99",
        "maximum AS max_degree",
        "mean AS mean_degree",
        "stddev AS stddev_degree",
    )


def degree_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of both degree distributions, from p50 to p99.9."""
    return fan.approx_degree_percentiles(degrees(spark, data_dir))


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with an out-degree above the 99th percentile (possible mule hubs)."""
    return _get_p99_outliers(spark, data_dir, "out")


def fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with an in-degree above the 99th percentile (possible collection points)."""
    return _get_p99_outliers(spark, data_dir, "in")


def fan_in_asrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fixed-threshold fan-in flag for all accounts and return the top receivers by in-degree."""
    flags = publish(
        fan.flag_fan_in(degrees(spark, data_dir)), get_output_dir(spark, "fan_in_flags")
    )
    return top_n_rows(
        flags, [desc("in_degree"), "account_id"], TOP_RECEIVERS_LIMIT, "degree_rank"
    )


def fan_in_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose distinct sender count exceeds the fan-in limit; repeat senders count once."""
    receivers = fan.count_distinct_senders(read_transactions(spark, data_dir))
    return receivers.filter(col("source_count") > AS_RUN_RULES.fan_in_limit)


def fan_in_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct sender count for each receiver."""
    return fan.approx_distinct_senders(read_transactions(spark, data_dir))


def fan_sigma_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose in-degree or out-degree is more than three standard deviations above the mean."""
    return fan.sigma_outliers(degrees(spark, data_dir))


def fan_out_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a sender's distinct receiver count exceeds the burst threshold."""
    hourly_counts = materialize(
        fan.count_hourly_receivers(read_transactions(spark, data_dir)),
        "hourly-receivers",
    )
    return fan.detect_bursts(hourly_counts, fan.burst_threshold(hourly_counts))


def drain_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose balance falls below 10% of an inflow within three hours of receiving it."""
    return drain.drained_accounts(
        drain.draining_payments(read_transactions(spark, data_dir))
    )


def drain_asrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose balance falls below 50 at any time up to three hours after an inflow."""
    return drain.drained_accounts(
        drain.low_balance_payments(read_transactions(spark, data_dir))
    )


def transfer_cashout_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers to cash-outs of a similar amount made by the receiver within two hours."""
    return cashout.cashout_pairs(read_transactions(spark, data_dir))


def transfer_cashout_pairs_asrun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transfers to cash-outs using the as-run rule, which allows the cash-out to precede the transfer."""
    return cashout.cashout_pairs(
        read_transactions(spark, data_dir), AS_RUN_RULES.cashout
    )


def transfer_cashout_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every transaction in a transfer/cash-out pair, with its pair count."""
    return _get_legs_with_pair_counts(spark, data_dir).select(
        "tx_id", "tx_type", "step", "amount", "pair_count"
    )


def transfer_cashout_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intermediary accounts in transfer/cash-out pairs, with the amount they cashed out."""
    return cashout.middle_accounts(_get_legs_with_pair_counts(spark, data_dir))


def cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all cycles of three to five transactions in strictly increasing time order."""
    tx = read_transactions(spark, data_dir)
    return list_cycles(tx, cycle_links(tx, fan.account_degrees(tx)))


def in_cycle_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts in transaction cycles, with their cycle count and shortest cycle length."""
    tx = read_transactions(spark, data_dir)
    return cycles_per_account(
        count_cycles(tx, cycle_links(tx, fan.account_degrees(tx)))
    )


def _get_p99_outliers(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    outliers = fan.percentile_outliers(degrees(spark, data_dir)).filter(
        col("direction") == direction
    )
    return outliers.selectExpr(
        "account_id", f"degree AS {direction}_degree", "threshold AS p99"
    )


def _get_legs_with_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cashout.with_pair_counts(
        materialize_cashout_legs(read_transactions(spark, data_dir))
    )
