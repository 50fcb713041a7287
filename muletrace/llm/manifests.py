"""Publish a set of files through a manifest: a Parquet table that appears at its final path only once fully written."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from muletrace.sources.filesystem import exists, move


def ensure_not_published(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` already has a manifest. Published output is never overwritten."""
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(
            f"{folder} already holds a manifest; choose another folder"
        )


def publish_manifest(entries: DataFrame, folder: str) -> None:
    """Write ``entries`` to a staging path, then rename it to the manifest path in ``folder``."""
    spark = entries.sparkSession
    staging_path = f"{folder}/_manifest-{uuid.uuid4().hex}"
    entries.write.parquet(staging_path)
    ensure_not_published(spark, folder)
    move(spark, staging_path, f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest entries published in ``folder``."""
    return spark.read.parquet(f"{folder}/manifest")
