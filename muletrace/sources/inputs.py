"""Readers for the input tables in a data directory. Each table is a Parquet file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.sources import schemas


def read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded transactions as directed edges; ``tx_id`` is unique, and sender and receiver are non-null."""
    return spark.read.schema(schemas.TRANSACTION_SCHEMA).parquet(
        f"{data_dir}/tx_edges.parquet"
    )


def read_account_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per account, with its upstream community assignment or null if unassigned."""
    return spark.read.schema(schemas.ACCOUNT_NODE_SCHEMA).parquet(
        f"{data_dir}/account_nodes.parquet"
    )


def get_feed_path(data_dir: str) -> str:
    """Return the path of the incremental transaction feed."""
    return f"{data_dir}/tx_feed.parquet"


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed. Delivery is at-least-once; rows with the same ``tx_id`` are duplicates."""
    return spark.read.schema(schemas.FEED_SCHEMA).parquet(get_feed_path(data_dir))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read fraud labels keyed by ``tx_id``. They are used for training and evaluation, never for detection."""
    return spark.read.schema(schemas.LABEL_SCHEMA).parquet(
        f"{data_dir}/tx_labels.parquet"
    )


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived delivery of source CSV files, one row per line."""
    return spark.read.schema(schemas.CSV_LINE_SCHEMA).parquet(
        f"{data_dir}/csv_lines.parquet"
    )
