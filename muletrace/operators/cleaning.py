"""Parse raw CSV lines into typed transactions, recording a reason for every rejected line.

Source files have no quoting: commas separate fields, and quote marks are ordinary characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    split,
    trim,
    when,
)

from muletrace.functions.flags import all_not_null, as_flag
from muletrace.functions.money import money_sum
from muletrace.functions.parsing import parse_double, parse_int
from muletrace.operators.relational import with_membership_flag
from muletrace.sources.csv_files import SOURCE_FIELDS, SOURCE_HEADER
from muletrace.sources.schemas import DOUBLE, INT, RECORD_SCHEMA
from muletrace.sources.scratch import materialize

MISSING_ACCOUNT = "missing_account"


def has_both_accounts() -> Column:
    """Check that a record has both a sender and a receiver, which are required to form a graph edge."""
    return all_not_null(["name_orig", "name_dest"])


def reject_missing_accounts(records: DataFrame) -> DataFrame:
    """Return the records missing a sender or a receiver, tagged with the rejection ``reason``."""
    return records.filter(~has_both_accounts()).withColumn(
        "reason", lit(MISSING_ACCOUNT)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line by ``kind`` and extract its nine string fields, converting empty strings to null.

    The kind is ``header``, ``record``, or the first applicable rejection reason: ``bad_header`` (for all
    lines of a file that doesn't start with the expected header), ``blank``, ``repeated_header`` or
    ``field_count``.
    """
    is_header = col("line_text") == SOURCE_HEADER
    valid_files = materialize(
        lines.filter((col("line_no") == 1) & is_header).select("file_name"), "files"
    )
    kind = (
        when(col("header_ok") == 0, "bad_header")
        .when(col("line_no") == 1, "header")
        .when(trim("line_text") == "", "blank")
        .when(is_header, "repeated_header")
        .when(size("fields") != len(SOURCE_FIELDS), "field_count")
        .otherwise("record")
    )
    fields = (
        expr(f"nullif(get(fields, {i}), '') AS {name}")
        for i, name in enumerate(RECORD_SCHEMA.names)
    )
    return (
        with_membership_flag(lines, valid_files, "file_name", "header_ok")
        .withColumn("fields", split("line_text", ","))
        .select("file_name", "line_no", "line_text", kind.alias("kind"), *fields)
    )


def extract_text_records(classified_lines: DataFrame) -> DataFrame:
    """Select the nine data fields of every well-formed line, excluding the fraud labels."""
    return classified_lines.filter("kind = 'record'").select(*RECORD_SCHEMA.names)


def get_rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return every line that is neither a valid transaction nor a valid header, with its rejection ``reason``."""
    is_missing_account = (col("kind") == "record") & ~has_both_accounts()
    reason = when(is_missing_account, MISSING_ACCOUNT).otherwise(col("kind"))
    lines_with_reason = classified_lines.select(
        "file_name", "line_no", reason.alias("reason"), "line_text"
    )
    return lines_with_reason.filter(~col("reason").isin("header", "record"))


def cast_numeric_fields(records: DataFrame) -> DataFrame:
    """Cast the numeric fields. Unparseable values become null and their records are kept."""
    parsers = {INT: parse_int, DOUBLE: parse_double}
    return records.withColumns(
        {
            field.name: parsers[field.dataType](field.name)
            for field in RECORD_SCHEMA
            if field.dataType in parsers
        }
    )


def audit_files(classified_lines: DataFrame) -> DataFrame:
    """Reconcile each file's line count with its header, rejected lines and loaded transactions."""
    is_header = col("kind") == "header"
    is_loaded = (col("kind") == "record") & has_both_accounts()
    return (
        cast_numeric_fields(classified_lines)
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.max(as_flag(is_header)).alias("header_ok"),
            count_if(~is_header & ~is_loaded).alias("rejected_count"),
            count_if(is_loaded).alias("loaded_count"),
            count_if(is_loaded & ~all_not_null(RECORD_SCHEMA.names)).alias(
                "incomplete_count"
            ),
            money_sum("amount", is_loaded).alias("total_amount"),
        )
    )
