"""Helpers for reading the feed as a stream and running queries with the ``availableNow`` trigger.

No job sets a watermark: transactions are processed however late they arrive, so state is never evicted. Offsets
and state are checkpointed in the job's output directory, and the next run resumes from that checkpoint.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from muletrace.sources import filesystem
from muletrace.sources.schemas import FEED_SCHEMA
from muletrace.sources.scratch import materialize, scratch_scope
from muletrace.sources.tables import KeyedTable

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# State is unbounded, so keep it off the JVM heap and checkpoint only each micro-batch's changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_feed_stream(
    spark: SparkSession, path: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet directory or single file at ``path`` as a stream of size-limited micro-batches.

    Some jobs rescan the day partitions that a batch touches, so the default batch size is large: 1 GiB per core.
    """
    bytes_per_batch = bytes_per_batch or 2**30 * spark.sparkContext.defaultParallelism
    if filesystem.is_file(spark, path):
        # The file source requires a directory or a glob, so turn the file name into a glob that matches only itself.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, folder: str
) -> None:
    """Process all data that has arrived since the last checkpoint in ``folder``, then stop.

    The query starts with this module's defaults for any state store settings that the session leaves unset.
    """
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    missing_conf = {
        key: value
        for key, value in _STATE_STORE_CONF.items()
        if spark.conf.get(key, None) is None
    }
    try:
        for key, value in missing_conf.items():
            spark.conf.set(key, value)
        query = writer.start()
    finally:
        for key in missing_conf:
            spark.conf.unset(key)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame], object], folder: str
) -> None:
    """Call ``handler`` on each micro-batch via ``run_available_now``. A batch may be replayed after a restart."""

    def handle_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df)

    run_available_now(
        stream_df.sparkSession,
        stream_df.writeStream.outputMode("update").foreachBatch(handle_batch),
        folder,
    )


def upsert_stream_aggregate(
    aggregate_df: DataFrame, key_cols: tuple[str, ...], folder: str
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into the ``alerts`` table and return the table."""
    alerts_table = KeyedTable(f"{folder}/alerts", aggregate_df.schema, key_cols)

    def upsert_batch(batch_df: DataFrame) -> None:
        # Materialize first, since every additional action on the micro-batch would update the state again.
        alerts_table.upsert(materialize(batch_df, "alert-changes"))

    run_foreach_batch(aggregate_df, upsert_batch, folder)
    return alerts_table.read(aggregate_df.sparkSession)
