"""Streaming reader for the files in an archive's manifest, with checksum verification."""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from muletrace.llm.frames import arrow_schema
from muletrace.llm.manifests import read_manifest
from muletrace.llm.warc.records import digest, parse_records, split_response
from muletrace.llm.warc.storage import resolve_folder_uri, resolve_filesystem

_PAGES_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "record_id string, file string, position long"
)
_BATCH_BYTES = 4 << 20


def read_warc(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read one row per page record published to ``folder`` by ``write_warc``, with its ``file`` and ``position``.

    ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe the full payload. A revisit record has a null
    ``payload`` and the original page's id in ``refers_to``. Files not listed in the manifest are ignored.
    A digest mismatch in any record or file fails the job, even when ``with_payloads`` is false.
    """
    manifest = read_manifest(spark, folder).select("file", "sha256")
    ddl = _PAGES_SCHEMA + (", payload binary" if with_payloads else "")
    read_partition = partial(
        _read_files, resolve_folder_uri(spark, folder), arrow_schema(ddl)
    )
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, ddl
    )


class _HashingReader:
    """A stream wrapper that computes the SHA-256 checksum of the bytes read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self.checksum = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._stream.read(size)
        self.checksum.update(data)
        return data


def _read_files(
    uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = resolve_filesystem(uri)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        pages, buffered_bytes = [], 0
        with filesystem.open_input_stream(
            f"{folder}/{entry['file']}", compression=None
        ) as stream:
            reader = _HashingReader(stream)
            records = (
                record
                for record in parse_records(gzip.open(reader))
                if record[0]["WARC-Type"] != "warcinfo"
            )
            for position, (headers, block) in enumerate(records):
                pages.append(
                    _parse_page(headers, block)
                    | {"file": entry["file"], "position": position}
                )
                buffered_bytes += len(block)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_bytes = [], 0
        if reader.checksum.hexdigest() != entry["sha256"]:
            raise ValueError(
                f"{entry['file']} does not match its digest in the manifest"
            )
        yield pa.RecordBatch.from_pylist(pages, schema)


def _parse_page(headers: dict[str, str], block: bytes) -> dict[str, object]:
    size, payload = split_response(block)
    is_response = headers["WARC-Type"] == "response"
    if is_response and (len(payload), digest(payload)) != (
        size,
        headers["WARC-Payload-Digest"],
    ):
        raise ValueError(
            f"the payload of {headers['WARC-Record-ID']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_bytes": size,
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_id": headers["WARC-Record-ID"],
        "payload": payload if is_response else None,
    }
