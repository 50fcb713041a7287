"""Guilt-by-association signal: unflagged accounts that transact with multiple flagged accounts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from muletrace.operators.accounts import undirected_edges
from muletrace.operators.buckets import bucketed_join, apply_per_key
from muletrace.operators.relational import bloom_filter, skew_join
from muletrace.rules import SPECIFIED_RULES


def find_associated_accounts(
    tx: DataFrame,
    flagged: DataFrame,
    min_bad_neighbors: int = SPECIFIED_RULES.min_bad_neighbors,
    buckets: int = 0,
) -> DataFrame:
    """Find unflagged accounts with at least ``min_bad_neighbors`` distinct flagged counterparties.

    The count is returned as ``bad_neighbors``. Edge direction is ignored, and flags propagate only one hop.
    """
    flagged_ids = flagged.select("account_id")
    candidates = bloom_filter(undirected_edges(tx), flagged_ids, "counterparty")
    exposures = bucketed_join(
        candidates,
        flagged_ids.toDF("counterparty"),
        "counterparty",
        "left_semi",
        buckets,
    )
    exposure_counts = apply_per_key(
        exposures,
        "account_id",
        lambda df: count_exposures(df, min_bad_neighbors),
        buckets,
    )
    return _exclude_flagged(exposure_counts, flagged_ids)


def find_exposures(
    tx: DataFrame, flagged: DataFrame, join: Callable[..., DataFrame] = skew_join
) -> DataFrame:
    """Return one row per transaction between an unflagged ``account_id`` and a flagged ``counterparty``."""
    exposures = join(
        undirected_edges(tx),
        flagged.selectExpr("account_id AS counterparty"),
        "counterparty",
        "left_semi",
    )
    return join(exposures, flagged.select("account_id"), "account_id", "left_anti")


def count_exposures(
    exposures: DataFrame, min_bad_neighbors: int = SPECIFIED_RULES.min_bad_neighbors
) -> DataFrame:
    """Count distinct exposures as ``bad_neighbors`` and keep the accounts with at least ``min_bad_neighbors``.

    ``exposures`` has the schema returned by ``find_exposures`` and may be a streaming DataFrame.
    """
    return (
        exposures.dropDuplicates()
        .groupBy("account_id")
        .agg(count("*").alias("bad_neighbors"))
        .filter(col("bad_neighbors") >= min_bad_neighbors)
    )


def _exclude_flagged(exposure_counts: DataFrame, flagged: DataFrame) -> DataFrame:
    """Remove flagged accounts using a left join and a null filter.

    Avoids an anti join, which Spark may push down below the aggregation, where there are many more rows.
    """
    joined = exposure_counts.join(
        flagged.withColumn("flagged", lit(True)), "account_id", "left"
    )
    return joined.filter("flagged IS NULL").drop("flagged")
