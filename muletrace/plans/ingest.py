"""Ingest raw CSV files into the transaction and account tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators import cleaning
from muletrace.operators.accounts import distinct_accounts
from muletrace.session import run_concurrently
from muletrace.sources import csv_files
from muletrace.sources.schemas import INT, STRING, TRANSACTION_SCHEMA, schema
from muletrace.sources.scratch import scratch_scope
from muletrace.sources.tables import Table, publish

ACCOUNT_SCHEMA = schema(account_id=STRING, is_merchant=INT)


@scratch_scope()
def clean_delivery(spark: SparkSession, source_folder: str, output_folder: str) -> str:
    """Write the well-formed records, without their fraud labels, to ``clean_csv``; return its path.

    Rejected lines are written to ``quarantine/source_lines`` with their file, line number and reason.
    Both outputs are overwritten. Raises an error if ``source_folder`` contains no CSV files.
    """
    classified_lines = cleaning.classify_lines(
        csv_files.read_lines(spark, source_folder)
    )
    clean_folder = f"{output_folder}/clean_csv"
    run_concurrently(
        spark,
        lambda: csv_files.write_clean_csv(
            cleaning.extract_text_records(classified_lines), clean_folder
        ),
        lambda: publish(
            cleaning.get_rejected_lines(classified_lines),
            f"{output_folder}/quarantine/source_lines",
        ),
    )
    return clean_folder


@scratch_scope()
def load_clean_csv(
    spark: SparkSession, clean_folder: str, output_folder: str
) -> DataFrame:
    """Write ``transactions``, add their accounts to ``accounts``, and return the stored transactions.

    A transaction's ``tx_id`` is its position in the clean CSV. Records without a sender or a receiver go
    to ``quarantine/records``. Transactions are overwritten and accounts are inserted only if missing, so the
    load is idempotent, even after an interruption.
    """
    records = csv_files.read_clean_csv(spark, clean_folder)
    valid_records = cleaning.cast_numeric_fields(
        records.filter(cleaning.has_both_accounts())
    )
    transactions = Table(f"{output_folder}/transactions", TRANSACTION_SCHEMA)
    stored_tx, _ = run_concurrently(
        spark,
        lambda: transactions.replace(
            csv_files.with_read_position(valid_records, "tx_id", per_file=False)
        ),
        lambda: publish(
            cleaning.reject_missing_accounts(records),
            f"{output_folder}/quarantine/records",
        ),
    )
    Table(f"{output_folder}/accounts", ACCOUNT_SCHEMA).insert_missing(
        distinct_accounts(stored_tx), "account_id"
    )
    return stored_tx
