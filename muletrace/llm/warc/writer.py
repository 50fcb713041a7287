"""Sharded WARC writer.

A first pass indexes every page's size and digest. The index is used to find duplicate payloads and to place
shard boundaries at equal intervals of cumulative size in URL order. The pages are then shuffled once, into
one partition per shard. The output does not depend on sampling, wall-clock time or input partitioning, so
task retries and reruns write byte-identical files with the same names.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    length,
    lit,
    lpad,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from muletrace.llm.frames import arrow_schema, with_running_total
from muletrace.llm.manifests import (
    publish_manifest,
    read_manifest,
    ensure_not_published,
)
from muletrace.llm.warc.records import Capture, build_warcinfo_record, build_page_record
from muletrace.llm.warc.storage import (
    committed_file,
    resolve_folder_uri,
    resolve_filesystem,
)
from muletrace.operators.relational import skew_join
from muletrace.sources.filesystem import make_dirs
from muletrace.sources.scratch import materialize_with_metrics, scratch_scope

_MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string, first_url string, last_url string"
_HEADER_BYTES = 512
_GZIP_WBITS = 16 + zlib.MAX_WBITS


@dataclass(frozen=True)
class ArchiveSettings:
    """Configuration for ``write_warc``.

    ``shard_bytes`` is the target uncompressed size per task, and ``file_bytes`` the compressed size limit per file.
    The shard size is adjusted to keep the shard count between ``min_shards`` and ``max_shards``. Payloads smaller
    than ``revisit_min_bytes`` are never deduplicated. Pages have no timestamp, so all records use ``date``.
    """

    prefix: str = "pages"
    date: str = "1970-01-01T00:00:00Z"
    shard_bytes: int = 1 << 30
    min_shards: int = 32
    max_shards: int = 200_000
    file_bytes: int = 128 << 20
    revisit_min_bytes: int = 0
    compression_level: int = 6


@scratch_scope()
def write_warc(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``folder`` and return the manifest.

    Records are globally sorted by URL, then ``page_id``, and each is a separate gzip member. Identical payloads
    are deduplicated: the page with the largest ``page_id`` gets the response record and the others get revisit
    records. Each file is renamed from ``*.open`` once complete, and the manifest is published after all files are
    committed. An interrupted run can be retried in the same folder; a folder with a manifest is rejected.

    A null ``html`` is written as an empty payload, and a record larger than ``file_bytes`` gets its own file.
    A null or empty URL sorts first and is written as ``about:blank``. A null ``page_id`` ranks lowest, and ties
    on id are broken by the larger URL. Duplicate rows each get a record in the same shard; only the first can be
    the response. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = pages.sparkSession
    ensure_not_published(spark, folder)
    payload = (
        coalesce(col("html").cast("string"), lit("")).cast("binary").alias("payload")
    )
    keyed = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    ).withColumn("key", _sort_key())
    index_cols = unhex(sha2("payload", 256)).alias("digest"), length("payload").cast(
        "long"
    ).alias("size")
    record_size = col("size") + _HEADER_BYTES
    index, metrics = materialize_with_metrics(
        keyed.select("key", "page_id", "url", *index_cols),
        "warc-index",
        total=coalesce(F.sum(record_size), lit(0)),
    )
    boundaries = _compute_shard_boundaries(
        index, record_size, metrics["total"], settings
    )
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    @arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_left(broadcast_boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    # Union in duplicate markers that sort immediately before their pages, to avoid a join against the payloads.
    combined = keyed.unionByName(
        _find_duplicate_payloads(index, settings.revisit_min_bytes),
        allowMissingColumns=True,
    )
    sharded = combined.withColumn("shard", assign_shard("key")).repartitionById(
        len(boundaries) + 1, "shard"
    )
    ordered = sharded.sortWithinPartitions("key", col("original").isNull())
    make_dirs(spark, folder)
    write_partition = partial(
        _write_shards,
        resolve_folder_uri(spark, folder),
        settings,
        arrow_schema(_MANIFEST_SCHEMA),
    )
    publish_manifest(ordered.mapInArrow(write_partition, _MANIFEST_SCHEMA), folder)
    broadcast_boundaries.destroy()
    return read_manifest(spark, folder)


def _sort_key() -> Column:
    """Build a binary key that sorts by URL, then page id, with a payload hash as the tiebreaker."""
    sortable_id = unhex(lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0"))
    return concat(
        coalesce("url", lit("")).cast("binary"),
        coalesce(concat(lit(b"\x00\x01"), sortable_id), lit(b"\x00\x00")),
        F.hex(xxhash64("payload", col("url").isNull())).cast("binary"),
    )


def _compute_shard_boundaries(
    index: DataFrame, record_size: Column, total_bytes: int, settings: ArchiveSettings
) -> list[bytes]:
    """Return the inclusive upper bound of every shard but the last. Collects fewer than ``max_shards`` keys."""
    num_shards = min(
        max(total_bytes // settings.shard_bytes + 1, settings.min_shards),
        settings.max_shards,
    )
    shard_size = total_bytes // num_shards + 1
    offsets = with_running_total(
        index.select("key", record_size.alias("weight")),
        ["key"],
        col("weight"),
        "before",
    )
    boundary_rows = offsets.filter(
        f"before div {shard_size} < (before + weight) div {shard_size}"
    )
    return sorted({bytes(row.key) for row in boundary_rows.select("key").collect()})


def _find_duplicate_payloads(index: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of every page with a duplicated payload and the ``original`` page that stores it."""
    eligible = index.filter(col("size") >= min_bytes)
    original = F.max(struct("page_id", "url")).alias("original")
    digest_groups = eligible.groupBy("digest").agg(
        original, F.count("*").alias("pages")
    )
    return skew_join(eligible, digest_groups.filter("pages > 1"), "digest").select(
        "key", "original"
    )


def _write_shards(
    uri: str,
    settings: ArchiveSettings,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        entries = _write_files(
            uri, settings, shard, _iter_gzip_members(shard_rows, settings)
        )
        yield pa.RecordBatch.from_pylist(list(entries), schema)


def _iter_gzip_members(
    rows: Iterable[dict], settings: ArchiveSettings
) -> Iterator[tuple[str | None, bytes]]:
    """Yield the URL and gzip-compressed record of each page."""
    for _, key_rows in groupby(rows, itemgetter("key")):
        original, copy_counter = None, count()
        for row in key_rows:
            if row["original"]:
                original = Capture(**row["original"])
                continue
            capture = Capture(row["page_id"], row["url"], next(copy_counter))
            record = build_page_record(
                capture,
                row["payload"],
                settings.date,
                None if original == capture else original,
            )
            yield row["url"], zlib.compress(
                record, settings.compression_level, _GZIP_WBITS
            )


def _write_files(
    uri: str,
    settings: ArchiveSettings,
    shard: int,
    members: Iterator[tuple[str | None, bytes]],
) -> Iterator[dict]:
    """Write a shard's records, rolling over to a new file at ``file_bytes``, and yield a manifest entry per file."""
    filesystem, folder = resolve_filesystem(uri)
    url, member = next(members)
    file_counter = count()
    while member:
        name = f"{settings.prefix}-{shard:06d}-{next(file_counter):05d}.warc.gz"
        warcinfo = zlib.compress(
            build_warcinfo_record(name, settings.date),
            settings.compression_level,
            _GZIP_WBITS,
        )
        entry = {
            "file": name,
            "shard": shard,
            "records": 0,
            "bytes": len(warcinfo),
            "first_url": url,
        }
        checksum = hashlib.sha256(warcinfo)
        with committed_file(filesystem, f"{folder}/{name}") as stream:
            stream.write(warcinfo)
            while member and (
                not entry["records"]
                or entry["bytes"] + len(member) <= settings.file_bytes
            ):
                stream.write(member)
                checksum.update(member)
                entry.update(
                    records=entry["records"] + 1,
                    bytes=entry["bytes"] + len(member),
                    last_url=url,
                )
                url, member = next(members, (None, None))
        yield entry | {"sha256": checksum.hexdigest()}
