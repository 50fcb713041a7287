"""A table of plain Parquet files, with a manifest that maps each file to its shard."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import StructType

from muletrace.llm.frames import create_local_df, hint_lookup_join
from muletrace.llm.manifests import publish_manifest, read_manifest


class ShardFile(NamedTuple):
    uri: str
    shard: int
    rows: int


@dataclass(frozen=True)
class ShardedTable:
    """A sharded Parquet table. Each shard is the concatenation of its ``files``, in the order listed."""

    spark: SparkSession
    schema: StructType
    files: Sequence[ShardFile]

    @classmethod
    def of_files(cls, spark: SparkSession, path: str) -> ShardedTable:
        """Load an unpartitioned Parquet table as one shard per non-empty file, numbered in filename order."""
        df = spark.read.parquet(path)
        row_counts = (
            df.groupBy(df.metadataColumn("_metadata")["file_path"]).count().collect()
        )
        return cls(
            spark,
            df.schema,
            [
                ShardFile(uri, shard, row_count)
                for shard, (uri, row_count) in enumerate(sorted(row_counts))
            ],
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> ShardedTable:
        """Load a table from the manifest published in ``folder``."""
        manifest_df = read_manifest(spark, folder)
        schema = StructType.fromJson(
            json.loads(manifest_df.schema["uri"].metadata["file_schema"])
        )
        return cls(
            spark,
            schema,
            [ShardFile(*file) for _, *file in sorted(manifest_df.collect())],
        )

    def publish(self, folder: str) -> None:
        """Write the manifest. Data files are referenced in place, even if they are outside ``folder``."""
        entries = ((file_number, *file) for file_number, file in enumerate(self.files))
        manifest_df = create_local_df(
            self.spark, entries, "number int, uri string, shard int, rows long"
        )
        publish_manifest(
            manifest_df.withMetadata(
                "uri", {"file_schema": self.schema.json()}
            ).coalesce(1),
            folder,
        )

    def rows(self) -> DataFrame:
        """Return all rows with ``shard`` and ``slot`` (zero-based index in the shard), replacing same-named columns."""
        shard_row_counts, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, shard_row_counts[file.shard]))
            shard_row_counts[file.shard] += file.rows
        lookup_df = hint_lookup_join(
            create_local_df(
                self.spark, file_offsets, "uri string, shard int, first_slot long"
            ),
            len(file_offsets),
        )
        data_cols = (
            col("record")[name].alias(name)
            for name in self.schema.names
            if name.lower() not in ("shard", "slot")
        )
        return (
            self.scan(self.files)
            .join(lookup_df, "uri")
            .select(*data_cols, "shard", expr("first_slot + row AS slot"))
        )

    def scan(self, files: Iterable[ShardFile]) -> DataFrame:
        """Read ``files`` as a ``record`` struct plus the metadata columns ``uri``, ``split_start`` and ``row``."""
        escaped_paths = (
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file.uri)) for file in files
        )
        df = self.spark.read.schema(self.schema).parquet(*escaped_paths)
        metadata = df.metadataColumn("_metadata")
        return df.select(
            struct("*").alias("record"),
            metadata["file_path"].alias("uri"),
            metadata["file_block_start"].alias("split_start"),
            metadata["row_index"].alias("row"),
        )
