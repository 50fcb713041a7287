"""Fan-out and fan-in: accounts that send or receive unusually often, as mule hubs and collectors do."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from muletrace.functions.flags import as_flag
from muletrace.operators.accounts import explode_by_account
from muletrace.operators.buckets import apply_per_key
from muletrace.rules import AS_RUN_RULES, SPECIFIED_RULES

PER_MILLES = (500, 750, 900, 950, 990, 999)


def account_degrees(tx: DataFrame, buckets: int = 0) -> DataFrame:
    """Compute ``out_degree`` and ``in_degree`` per account, counting transactions rather than counterparties."""
    endpoints = explode_by_account(tx.select("name_orig", "name_dest")).select(
        "account_id", "sent"
    )
    degree_aggs = count_if("sent").alias("out_degree"), count_if(~col("sent")).alias(
        "in_degree"
    )
    return apply_per_key(
        endpoints,
        "account_id",
        lambda df: df.groupBy("account_id").agg(*degree_aggs),
        buckets,
    )


def relays(degrees: DataFrame) -> DataFrame:
    """Filter the output of ``account_degrees`` to accounts that both send and receive."""
    return degrees.filter("out_degree > 0 AND in_degree > 0")


def describe_counts(
    df: DataFrame, count_column: str, group_keys: Sequence[str], percentile: int = 99
) -> DataFrame:
    """Compute the exact ``size``, ``percentile``, ``maximum``, ``mean`` and sample ``stddev`` of a count column.

    The statistics are derived from a histogram. Counts that sum to n have at most sqrt(2n) + 1 distinct values,
    so the window stays small for any table, and the integer sums don't depend on row order.
    """
    histogram = df.groupBy(*group_keys, col(count_column).alias("value")).agg(
        count("*").alias("frequency")
    )
    window = Window.partitionBy(*group_keys)
    cumulative_frequency = F.sum("frequency").over(window.orderBy("value"))
    reaches_percentile = (
        cumulative_frequency * 100 >= F.sum("frequency").over(window) * percentile
    )
    weighted_value = col("value").cast("decimal(38,0)") * col("frequency")
    moments = (
        histogram.withColumn("reached", reaches_percentile)
        .groupBy(*group_keys)
        .agg(
            F.sum("frequency").alias("size"),
            F.min(when(col("reached"), col("value"))).alias("percentile"),
            F.max("value").alias("maximum"),
            F.sum(weighted_value).alias("total"),
            F.sum(weighted_value * col("value")).alias("squares"),
        )
    )
    return moments.selectExpr(
        *group_keys,
        "size",
        "percentile",
        "maximum",
        "double(total) / size AS mean",
        "sqrt(try_divide(double(size * squares - total * total), double(size) * (size - 1))) AS stddev",
    )


def degree_distribution(
    degrees: DataFrame, percentile: int = SPECIFIED_RULES.fan_percentile
) -> DataFrame:
    """Return one ``describe_counts`` row per direction (``out`` and ``in``), or no rows for empty input."""
    return describe_counts(
        _unpivot_degrees(degrees), "degree", ["direction"], percentile
    )


def percentile_outliers(
    degrees: DataFrame, percentile: int = SPECIFIED_RULES.fan_percentile
) -> DataFrame:
    """Return ``account_id``, ``direction``, ``degree`` and ``threshold`` for degrees strictly above a percentile."""
    return _filter_above_threshold(
        degrees, degree_distribution(degrees, percentile), col("percentile")
    )


def sigma_outliers(
    degrees: DataFrame, sigmas: float = SPECIFIED_RULES.outlier_sigmas
) -> DataFrame:
    """Like ``percentile_outliers``, with the threshold ``sigmas`` standard deviations above the mean."""
    return _filter_above_threshold(
        degrees, degree_distribution(degrees), _sigma_threshold(sigmas)
    )


def flag_fan_in(
    degrees: DataFrame, threshold: int = AS_RUN_RULES.fan_in_limit
) -> DataFrame:
    """Return each account's ``in_degree``, with ``fan_in_flag`` set if it exceeds ``threshold``."""
    return degrees.select(
        "account_id",
        "in_degree",
        as_flag(col("in_degree") > threshold).alias("fan_in_flag"),
    )


def count_distinct_senders(tx: DataFrame) -> DataFrame:
    """Count distinct senders (``source_count``) and transactions (``tx_count``) per receiver."""
    per_sender = tx.groupBy(col("name_dest").alias("account_id"), "name_orig").count()
    return per_sender.groupBy("account_id").agg(
        count("*").alias("source_count"), F.sum("count").alias("tx_count")
    )


def approx_distinct_senders(tx: DataFrame, register_bits: int = 14) -> DataFrame:
    """Approximate ``count_distinct_senders`` with HyperLogLog, using one shuffle and a few kilobytes per receiver.

    The standard error is about 1.04 / sqrt(2 ** register_bits); small counts are nearly exact.
    """
    # Hash the senders first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("name_orig"), register_bits)
    receivers = tx.groupBy(col("name_dest").alias("account_id")).agg(
        count("*").alias("tx_count"), hll_sketch_estimate(sketch).alias("estimate")
    )
    return receivers.selectExpr(
        "account_id", "tx_count", "least(estimate, tx_count) AS source_estimate"
    )


def approx_degree_percentiles(
    degrees: DataFrame, per_milles: Sequence[int] = PER_MILLES, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the ``degree`` quantile per ``direction`` and ``per_mille``, with relative rank error 1 / accuracy."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    quantiles = (
        _unpivot_degrees(degrees)
        .groupBy("direction")
        .agg(percentile_approx("degree", probabilities, accuracy).alias("degree"))
    )
    return quantiles.withColumn("per_mille", lit(list(per_milles))).select(
        "direction", inline(arrays_zip("per_mille", "degree"))
    )


def count_hourly_receivers(tx: DataFrame) -> DataFrame:
    """Count distinct receivers (``dest_count``) per sender and step. Supports streaming input."""
    payments = tx.filter("step IS NOT NULL").selectExpr(
        "name_orig AS account_id", "step", "name_dest"
    )
    return (
        payments.dropDuplicates()
        .groupBy("account_id", "step")
        .agg(count("*").alias("dest_count"))
    )


def burst_threshold(
    hourly_counts: DataFrame, sigmas: float = SPECIFIED_RULES.outlier_sigmas
) -> float | None:
    """Return the ``dest_count`` above which an hour is a burst, or None if there are too few observations."""
    return (
        describe_counts(hourly_counts, "dest_count", [])
        .select(_sigma_threshold(sigmas))
        .first()[0]
    )


def detect_bursts(hourly_counts: DataFrame, threshold: float | None) -> DataFrame:
    """Return the ``count_hourly_receivers`` rows strictly above ``threshold``, which is added as a column."""
    return hourly_counts.withColumn("threshold", lit(threshold).cast("double")).filter(
        "dest_count > threshold"
    )


def _unpivot_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.selectExpr(
        "account_id",
        "stack(2, 'out', out_degree, 'in', in_degree) AS (direction, degree)",
    )


def _sigma_threshold(sigmas: float) -> Column:
    return col("mean") + sigmas * col("stddev")


def _filter_above_threshold(
    degrees: DataFrame, distribution: DataFrame, threshold: Column
) -> DataFrame:
    direction_thresholds = distribution.select(
        "direction", threshold.alias("threshold")
    )
    return (
        _unpivot_degrees(degrees)
        .join(broadcast(direction_thresholds), "direction")
        .filter("degree > threshold")
        .select("account_id", "direction", "degree", "threshold")
    )
