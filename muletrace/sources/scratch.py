"""Intermediate results, written as Parquet under the cluster's shared ``spark.checkpoint.dir``.

A written table cuts the lineage and outlives any executor. Unlike ``DataFrame.checkpoint`` it can be
read column by column, and it tells the planner its real size, which is what Spark checks before it
broadcasts a join side.

Each Spark application makes a folder with a random name, which goes when the application ends. Nothing
outside that folder is ever removed.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from muletrace.sources.filesystem import get_fs_and_path

# Parquet options for ids and numbers. Columns that overflow the small dictionary page fall back to delta encoding.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.dictionary.page.size": 1 << 15,
}

_lock = threading.Lock()
_run_folders: dict[str, str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[Callable[[], None]]] = ContextVar("scratch_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. Only local mode falls back to the warehouse directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.startswith("local"):
        return spark.conf.get("spark.sql.warehouse.dir")
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that all executors can read and write"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _run_folders:
            _run_folders[app_id] = _create_run_dir(spark)
        return f"{_run_folders[app_id]}/{label}-{uuid.uuid4().hex}"


def new_scoped_path(spark: SparkSession, label: str) -> str:
    """Return a new scratch path that is deleted when the current ``scratch_scope``, if any, exits."""
    path = new_scratch_path(spark, label)
    _scope.get([]).append(partial(_delete_path, spark, path))
    return path


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table with the given Parquet ``options`` and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.options(**(options or {})).parquet(path)
    return _register_materialized(spark.read.schema(rows.schema).parquet(path), path)


def materialize_bucketed(
    rows: DataFrame,
    label: str,
    bucket_cols: Sequence[str],
    buckets: int,
    first: str | None = None,
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``bucket_cols``, with files sorted by ``first`` and then by those columns.

    Spark reads bucketing metadata only from the catalog, so an external table is registered and immediately
    dropped, which leaves its files in place.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    table_name = f"spark_catalog.default.muletrace_{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, path)
    sort_cols = dict.fromkeys([first or bucket_cols[0], *bucket_cols, *rows.columns])
    writer = (
        rows.coalesce(2 * buckets)
        .write.bucketBy(buckets, *bucket_cols)
        .sortBy(*sort_cols)
    )
    writer.saveAsTable(
        table_name,
        "parquet",
        path=fs.makeQualified(hadoop_path).toString(),
        **COMPACT_PARQUET_OPTIONS,
    )
    try:
        return _register_materialized(spark.table(table_name), path)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def materialize_with_metrics(
    rows: DataFrame,
    label: str,
    options: Mapping[str, object] | None = None,
    **metrics: Column,
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label, options), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, label, rows_written=count("*")
    )
    return materialized_df, metrics["rows_written"]


def release(*tables: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by ``materialize``; ignore any other DataFrame."""
    for df in tables:
        with _lock:
            path = _materialized_paths.pop(df, None)
        if path:
            _delete_path(df.sparkSession, path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, ``release`` everything materialized by a block or decorated job, which must write its output first."""
    cleanup_callbacks: list[Callable[[], None]] = []
    token = _scope.set(cleanup_callbacks)
    try:
        yield
    finally:
        _scope.reset(token)
        for cleanup in cleanup_callbacks:
            cleanup()


@contextmanager
def interim_scope() -> Iterator[Callable[..., Any]]:
    """Open a ``scratch_scope`` and yield a callable, ``run(func, *args)``, that runs in the enclosing context.

    Anything materialized through that callable outlives this scope.
    """
    outer_context = copy_context()
    with scratch_scope():
        yield outer_context.run


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directory. Call only when no DataFrame backed by it is still needed."""
    with _lock:
        run_dir = _run_folders.pop(spark.sparkContext.applicationId, None)
    if run_dir:
        _delete_path(spark, run_dir)


def _register_materialized(df: DataFrame, own_path: str) -> DataFrame:
    with _lock:
        _materialized_paths[df] = own_path
    _scope.get([]).append(partial(release, df))
    return df


def _create_run_dir(spark: SparkSession) -> str:
    run_dir = f"{get_shared_dir(spark)}/muletrace-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, run_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return run_dir


def _delete_path(spark: SparkSession, own_path: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, own_path)
    fs.delete(hadoop_path, True)
