"""Output tables stored as Snappy-compressed Parquet, with explicit schemas and idempotent writes.

Each table supports a single writer at a time. An interrupted write is recovered by rerunning it.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from muletrace.sources import filesystem
from muletrace.sources.schemas import INT, schema
from muletrace.sources.scratch import materialize_with_metrics, release


def create_empty_df(spark: SparkSession, target_schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in target_schema)
    )


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select only the columns in ``target_schema``, in schema order and cast to the declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in target_schema))


def parquet_writer(df: DataFrame, mode: str) -> DataFrameWriter:
    """Return a writer whose compression codec and partition overwrite mode don't depend on the session config."""
    return df.write.mode(mode).options(
        compression="snappy", partitionOverwriteMode="static"
    )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return Table(path, df.schema).replace(df)


@dataclass(frozen=True)
class Table:
    """A Parquet table that supports overwrite and append, optionally partitioned by one column.

    With ``rebalance`` disabled, writes skip the shuffle and each task writes its own file per partition value.
    """

    path: str
    columns: StructType
    partition: str | None = None
    rebalance: bool = True

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist yet."""
        if not filesystem.exists(spark, self.path):
            return create_empty_df(spark, self.columns)
        return (
            spark.read.schema(self.columns)
            .parquet(self.path)
            .select(*self.columns.names)
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df``, dropping stale partitions and columns, and read it back."""
        spark = df.sparkSession
        self._writer(df, "overwrite").parquet(self.path)
        if self.partition and not filesystem.glob(
            spark, f"{self.path}/{self.partition}=*"
        ):
            # An empty partitioned write produces no data files, so readers could not infer the schema.
            parquet_writer(create_empty_df(spark, self.columns), "overwrite").parquet(
                self.path
            )
        return self.read(spark)

    def replace_changed(self, df: DataFrame) -> DataFrame:
        """Overwrite a partitioned table, skipping partitions whose row count and checksum are unchanged."""
        spark = df.sparkSession
        data_files = filesystem.glob(spark, f"{self.path}/{self.partition}=*/*.parquet")
        if not data_files or set(spark.read.parquet(self.path).dtypes) != set(
            conform_to_schema(df, self.columns).dtypes
        ):
            return self.replace(df)
        old_checksums = self._checksums(self.read(spark))
        new_checksums = self._checksums(df)
        if old_checksums.keys() - new_checksums.keys():
            return self.replace(df)
        if changed_partitions := [
            value
            for value in new_checksums
            if new_checksums[value] != old_checksums.get(value)
        ]:
            writer = self._writer(
                df.filter(col(self.partition).isin(changed_partitions)), "overwrite"
            )
            writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        return self.read(spark)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files without modifying existing ones."""
        # With the default attempt id, the job commit would also publish task output that a killed
        # job left in the table's staging directory, duplicating those rows.
        attempt_id = 1 + secrets.randbelow(2**31 - 1)
        writer = self._writer(df, "append").option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.parquet(self.path)

    def insert_missing(self, df: DataFrame, key: str) -> DataFrame:
        """Deduplicate ``df`` by ``key``, append the rows with new keys, and return the updated table.

        The lookup is pruned to the partitions and key range of the incoming rows, so in a partitioned table a
        key must always map to the same partition. A small set of incoming keys is broadcast, in which case
        only the existing keys that match are shuffled.
        """
        spark = df.sparkSession
        if not filesystem.exists(spark, self.path):
            self.append(df.dropDuplicates([key]))
            return self.read(spark)
        partition_metrics = (
            {"partitions": collect_set(self.partition)} if self.partition else {}
        )
        incoming_df, stats = materialize_with_metrics(
            df, "offered", lowest=F.min(key), highest=F.max(key), **partition_metrics
        )
        if stats["lowest"] is not None:
            existing_df = self.read(spark).filter(
                col(key).between(stats["lowest"], stats["highest"])
            )
            if self.partition:
                existing_df = existing_df.filter(
                    col(self.partition).isin(*stats["partitions"])
                )
            matched_keys_df = existing_df.select(key).join(
                incoming_df.select(key), key, "left_semi"
            )
            self.append(
                incoming_df.dropDuplicates([key]).join(
                    matched_keys_df, key, "left_anti"
                )
            )
        release(incoming_df)
        return self.read(spark)

    def _checksums(self, df: DataFrame) -> dict[object, tuple]:
        checksum = F.sum(xxhash64(*self.columns.names).cast("decimal(19,0)"))
        checksums_df = (
            conform_to_schema(df, self.columns)
            .groupBy(self.partition)
            .agg(struct(count("*"), checksum))
        )
        return dict(checksums_df.collect())

    def _writer(self, df: DataFrame, mode: str) -> DataFrameWriter:
        df = conform_to_schema(df, self.columns)
        if not self.partition:
            return parquet_writer(df, mode)
        if self.rebalance:
            # Rebalancing writes a small partition as one file and splits a skewed one across many tasks.
            df = df.hint("rebalance", self.partition)
        return parquet_writer(df, mode).partitionBy(self.partition)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where the cost of an upsert is proportional to the size of the update.

    Rows are hash-partitioned into buckets, and the bucket count must stay fixed for the life of the table. Once
    the buckets exceed ``rewrite_bytes``, an upsert only appends a versioned change set, which is merged on read.
    Change sets are compacted when they exceed 10% of the buckets' size or their count exceeds ``max_change_sets``.

    Rewritten buckets are written to a staging directory and then copied into the table. If the copy is
    interrupted, reads use the staged buckets instead of the partially written ones until the next write retries it.
    """

    path: str
    columns: StructType
    key: tuple[str, ...]
    buckets: int = 16
    rewrite_bytes: int = 1 << 20
    max_change_sets: int = 500

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame if the table does not exist yet."""
        df = self._live.read(spark)
        if self._interrupted(spark):
            staged_df = self._staged.read(spark)
            df = df.filter(
                ~col("bucket").isin(self._buckets_of(staged_df))
            ).unionByName(staged_df)
        if self._open_versions(spark):
            df = self._overlaid(df, self._latest_changes(spark))
        return df.drop("bucket")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the whole table with ``df`` and read it back."""
        return self._live.replace(self._with_bucket(df)).drop("bucket")

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df`` by key and return the updated table.

        ``df`` may be evaluated more than once and must not be derived lazily from this table.
        """
        spark = df.sparkSession
        if not filesystem.exists(spark, self.path):
            return self.replace(df)
        base_bytes = filesystem.get_total_size(
            spark, filesystem.glob(spark, f"{self.path}/bucket=*")
        )
        versions = self._open_versions(spark)
        if not versions and base_bytes <= self.rewrite_bytes:
            self._rewrite_buckets(self._with_bucket(df))
            return self.read(spark)
        write_changes = self._changes.append if versions else self._changes.replace
        write_changes(df.withColumn("version", lit(versions.stop)))
        if (
            len(versions) >= self.max_change_sets
            or 10 * filesystem.get_total_size(spark, [self._changes.path]) > base_bytes
        ):
            self.compact(spark)
        return self.read(spark)

    def compact(self, spark: SparkSession) -> None:
        """Merge all pending change sets into the buckets, making them visible to plain Parquet readers."""
        if versions := self._open_versions(spark):
            self._rewrite_buckets(self._latest_changes(spark))
            filesystem.touch(spark, f"{self.path}/_upsert/folded={versions[-1]}")

    @property
    def _changes(self) -> Table:
        return Table(
            f"{self.path}/_upsert/changes", schema(self.columns, version=INT), "version"
        )

    def _open_versions(self, spark: SparkSession) -> range:
        """Return the versions of the change sets that have not been compacted yet."""

        def get_max_version(prefix: str) -> int:
            return max(
                (
                    int(path.rpartition("=")[2])
                    for path in filesystem.glob(spark, f"{prefix}=*")
                ),
                default=0,
            )

        last_compacted = get_max_version(f"{self.path}/_upsert/folded")
        return range(
            last_compacted + 1,
            max(last_compacted, get_max_version(f"{self._changes.path}/version")) + 1,
        )

    def _latest_changes(self, spark: SparkSession) -> DataFrame:
        latest_row = max_by(struct(*self.columns.names), "version").alias("newest")
        return self._with_bucket(
            self._changes.read(spark)
            .groupBy(*self.key)
            .agg(latest_row)
            .select("newest.*")
        )

    def _overlaid(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            base_df.join(updates_df, list(self.key), "left_anti")
            .unionByName(updates_df)
            .select(*base_df.columns)
        )

    def _rewrite_buckets(self, updates_df: DataFrame) -> None:
        spark = updates_df.sparkSession
        if self._interrupted(spark):
            self._copy_staged(spark)
        if affected_buckets := self._buckets_of(updates_df):
            self._staged.replace(
                self._overlaid(
                    self._live.read(spark).filter(col("bucket").isin(affected_buckets)),
                    updates_df,
                )
            )
            filesystem.touch(spark, self._pending_marker)
            self._copy_staged(spark)

    @property
    def _live(self) -> Table:
        return Table(self.path, schema(self.columns, bucket=INT), "bucket")

    @property
    def _staged(self) -> Table:
        # Readers of the table skip directories whose names start with an underscore.
        return Table(f"{self.path}/_upsert/staged", self._live.columns, "bucket")

    @property
    def _pending_marker(self) -> str:
        return f"{self._staged.path}/_PENDING"

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        bucket = pmod(F.hash(*self.key), lit(self.buckets))
        return conform_to_schema(df, self.columns).withColumn("bucket", bucket)

    @staticmethod
    def _buckets_of(df: DataFrame) -> list[int]:
        return df.agg(collect_set("bucket")).first()[0]

    def _interrupted(self, spark: SparkSession) -> bool:
        return filesystem.exists(spark, self._pending_marker)

    def _copy_staged(self, spark: SparkSession) -> None:
        writer = parquet_writer(self._staged.read(spark), "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            "bucket"
        ).parquet(self.path)
        filesystem.move(spark, self._pending_marker, f"{self._staged.path}/_COPIED")
