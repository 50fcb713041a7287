"""Build the reporting star schema's transaction fact table and its type and hourly date dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from muletrace.functions.flags import all_not_null
from muletrace.functions.money import money_sum
from muletrace.functions.steps import step_date, step_datetime, step_hour, step_weekday
from muletrace.operators.accounts import explode_by_account
from muletrace.operators.buckets import choose_bucket_count, replace_keys
from muletrace.operators.relational import (
    bloom_filter,
    bloom_filter_rejects,
    skew_join,
    with_membership_flag,
)
from muletrace.sources.schemas import TRANSACTION_SCHEMA

EXPORT_OUTCOMES = ("null_field", "no_date", "exported")
_MIN_ROWS_PER_FILE = 10_000


def is_complete() -> Column:
    """Check whether every transaction column is non-null, as the export schema requires."""
    return all_not_null(TRANSACTION_SCHEMA.names)


def is_exportable() -> Column:
    """Check whether a transaction is complete and its step maps to a calendar date."""
    return is_complete() & (col("step") >= 1)


def export_outcome() -> Column:
    """Return the first of ``EXPORT_OUTCOMES`` that applies to a transaction."""
    null_field, no_date, exported = EXPORT_OUTCOMES
    return (
        when(is_exportable(), exported)
        .when(is_complete(), no_date)
        .otherwise(null_field)
    )


def unexportable(tx: DataFrame) -> DataFrame:
    """Return the transactions rejected from the fact table, with the ``reason``."""
    return tx.filter(~is_exportable()).withColumn("reason", export_outcome())


def get_exportable_transactions(tx: DataFrame) -> DataFrame:
    """Return the exportable transactions with a ``date`` derived from their step."""
    return tx.filter(is_exportable()).select(
        *TRANSACTION_SCHEMA.names, step_date("step").alias("date")
    )


def has_enough_rows_per_date(tx: DataFrame) -> bool:
    """Check whether the partitions of ``tx`` average enough rows per date to be written without repartitioning."""
    partition_dates = get_exportable_transactions(tx).select(
        spark_partition_id().alias("task"), "date"
    )
    return (
        partition_dates.groupBy("task", "date").count().agg(avg("count")).first()[0]
        or 0
    ) >= _MIN_ROWS_PER_FILE


def build_flagged_facts(
    tx: DataFrame, cashout_legs: DataFrame, minimize_shuffle: bool = False
) -> DataFrame:
    """``dated_transactions`` with a ``transfer_cashout_flag`` on those among ``cashout_legs``.

    ``in_place`` moves only the few rows that may be flagged, and gathers them by date.
    """
    facts = get_exportable_transactions(tx)
    flag_column = "transfer_cashout_flag"
    if not minimize_shuffle:
        return with_membership_flag(facts, cashout_legs, "tx_id", flag_column)
    ids = cashout_legs.select("tx_id")
    candidates = with_membership_flag(
        bloom_filter(facts, ids, "tx_id"), ids, "tx_id", flag_column
    ).hint("rebalance", "date")
    return (
        bloom_filter_rejects(facts, ids, "tx_id")
        .withColumn(flag_column, lit(0))
        .unionByName(candidates)
    )


def with_type_keys(facts: DataFrame, types: DataFrame) -> DataFrame:
    """Add the surrogate ``type_key`` that ``build_type_dimension`` assigned to each row's type."""
    return skew_join(facts, types.withColumnRenamed("type_name", "tx_type"), "tx_type")


def build_type_dimension(tx: DataFrame) -> DataFrame:
    """Return the distinct, unnormalized type names of complete transactions, keyed from 1 in sorted order."""
    type_names = tx.filter(is_complete()).selectExpr("tx_type AS type_name").distinct()
    return type_names.select(
        row_number().over(Window.orderBy("type_name")).alias("type_key"), "type_name"
    )


def get_max_complete_step(tx: DataFrame) -> int:
    """Return the maximum step among complete transactions, or 0 if none is positive."""
    return max(tx.filter(is_complete()).agg(F.max("step")).first()[0] or 0, 0)


def build_date_dimension(spark: SparkSession, last_step: int) -> DataFrame:
    """Build a single-partition date dimension for steps 1 to ``last_step``, including hours with no transactions."""
    return (
        spark.range(1, last_step + 1, numPartitions=1)
        .selectExpr("int(id) AS date_key")
        .withColumns(
            {
                "datetime": step_datetime("date_key"),
                "date": step_date("date_key"),
                "hour": step_hour("date_key"),
                "day_of_week": step_weekday("date_key"),
            }
        )
    )


def reconcile_export(tx: DataFrame) -> DataFrame:
    """Compute ``tx_count`` and ``total_amount`` for each of the ``EXPORT_OUTCOMES``, filling missing ones with 0."""
    totals = tx.groupBy(export_outcome().alias("outcome")).agg(
        count("*").alias("tx_count"), money_sum("amount").alias("total_amount")
    )
    outcomes = tx.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(EXPORT_OUTCOMES)))
    )
    return outcomes.toDF("outcome").join(totals, "outcome", "left").fillna(0)


def summarize_star(
    facts: DataFrame, accounts: DataFrame, types: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute totals per date and type, joining the facts to their dimensions on every foreign key."""
    projected = facts.select(
        "name_orig", "name_dest", "step", "type_key", "amount", "transfer_cashout_flag"
    )
    key_mappings = ("name_orig", "sender_risk"), ("name_dest", "receiver_risk")
    enriched = replace_keys(
        projected,
        accounts.select("account_id", "risk_score"),
        *key_mappings,
        buckets=choose_bucket_count(facts),
    )
    enriched = skew_join(enriched, dates.withColumnRenamed("date_key", "step"), "step")
    return (
        skew_join(enriched, types, "type_key")
        .groupBy("date", "type_name", "day_of_week", "type_key")
        .agg(
            count("*").alias("tx_count"),
            money_sum("amount").alias("total_amount"),
            F.sum("transfer_cashout_flag").alias("flagged_count"),
            F.sum("sender_risk").alias("sender_risk_sum"),
            F.sum("receiver_risk").alias("receiver_risk_sum"),
        )
    )


def summarize_account_activity(facts: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's risk score and its sent and received totals, with zeros for inactive accounts."""
    is_sent = col("sent")
    totals = (
        explode_by_account(facts)
        .groupBy("account_id")
        .agg(
            count_if(is_sent).alias("sent_count"),
            money_sum("amount", is_sent).alias("sent_amount"),
            count_if(~is_sent).alias("received_count"),
            count_if(is_sent & (col("transfer_cashout_flag") == 1)).alias(
                "flagged_sent_count"
            ),
        )
    )
    return (
        accounts.select("account_id", "risk_score")
        .join(totals, "account_id", "left")
        .fillna(0)
    )
