"""Queries that run the streaming jobs until all available feed data is processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.queries.runs import get_output_dir, specified_run
from muletrace.sources.inputs import get_feed_path, read_transactions
from muletrace.streaming import jobs
from muletrace.streaming.runtime import read_feed_stream


def stream_fact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append deduplicated feed transactions to the date-partitioned fact table and return the table."""
    return jobs.export_facts(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "stream_facts")
    )


def stream_fan_in_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for accounts whose running count of incoming transactions exceeds the fan-in limit."""
    return jobs.watch_fan_in(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "stream_fan_in")
    )


def stream_fan_out_burst(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for hours in which a sender's receiver count exceeds the historical burst threshold."""
    history = read_transactions(spark, data_dir)
    return jobs.watch_bursts(
        _read_feed_stream(spark, data_dir),
        get_output_dir(spark, "stream_bursts"),
        history,
    )


def stream_transfer_cashout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for transfer/cash-out pairs once both legs have arrived."""
    return jobs.watch_cashouts(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "stream_cashouts")
    )


def stream_drain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for payments that nearly empty an account within three hours of an inflow."""
    return jobs.watch_drains(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "stream_drains")
    )


def stream_guilt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts for unflagged accounts that start transacting with two or more previously flagged accounts."""
    flagged = specified_run(spark, data_dir).first_pass
    return jobs.watch_associates(
        _read_feed_stream(spark, data_dir),
        get_output_dir(spark, "stream_associates"),
        flagged,
    )


def stream_flagged_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate total and flagged volume per hour, updating the results as late transactions arrive."""
    return jobs.track_volume(
        _read_feed_stream(spark, data_dir), get_output_dir(spark, "stream_volume")
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_stream(spark, get_feed_path(data_dir))
