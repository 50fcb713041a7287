"""Build and parse WARC 1.1 records (ISO 28500). All headers are derived from the page, so they are deterministic."""

from __future__ import annotations

import base64
import hashlib
import string
import uuid
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_VERSION = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Standard WARC profile for revisit records that omit an already archived payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)


class Capture(NamedTuple):
    """Identifies a page's record. ``copy`` distinguishes duplicate rows."""

    page_id: int | None
    url: str | None
    copy: int = 0

    @property
    def target_uri(self) -> str:
        """The URL with all but printable ASCII percent-encoded, so that it is safe to use in a header."""
        return quote(self.url, safe=string.punctuation) if self.url else "about:blank"


def digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest with the ``sha1:`` prefix used in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_warcinfo_record(file_name: str, date: str) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    headers = {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}
    block = b"software: muletrace\r\nformat: WARC File Format 1.1\r\n"
    return _serialize_record(
        "warcinfo", _record_id(file_name, date), date, headers, block
    )


def build_page_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None
) -> bytes:
    """Build a response record containing ``payload``, or a revisit record referring to ``original`` if given."""
    payload_digest = digest(payload)
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    record_id = _record_id(*capture, payload_digest, date)
    headers = {
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": payload_digest,
        "Page-ID": capture.page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None:
        return _serialize_record(
            "response", record_id, date, headers, http_header + payload
        )
    headers |= {
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _record_id(*original, payload_digest, date),
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original.page_id,
    }
    return _serialize_record("revisit", record_id, date, headers, http_header)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers and content block from an uncompressed stream. Raise ``ValueError`` if corrupt."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError(f"a WARC record starts with {version[:20]!r}")
        lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
        headers = dict(line.decode().split(": ", 1) for line in lines)
        block = stream.read(int(headers["Content-Length"]))
        if (
            stream.read(len(_BLANK_LINE)) != _BLANK_LINE
            or digest(block) != headers["WARC-Block-Digest"]
        ):
            raise ValueError(
                f"record {headers['WARC-Record-ID']} does not match its digest"
            )
        yield headers, block


def split_response(block: bytes) -> tuple[int, bytes]:
    """Return the ``Content-Length`` declared in a block's HTTP header and the payload that follows it."""
    http_header, _, payload = block.partition(_BLANK_LINE)
    return int(http_header.rpartition(b"Content-Length: ")[2]), payload


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii(key_parts)).urn}>"


def _serialize_record(
    warc_type: str,
    record_id: str,
    date: str,
    headers: Mapping[str, object],
    block: bytes,
) -> bytes:
    fields = {
        "WARC-Type": warc_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        **headers,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    warc_header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((_VERSION, warc_header.encode(), b"\r\n", block, _BLANK_LINE))
