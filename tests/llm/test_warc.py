import base64
import gzip
import hashlib
import random
import zlib

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from muletrace.llm import manifests, queries, sql
from muletrace.llm.warc import ArchiveSettings, read_warc, write_warc
from muletrace.llm.warc.storage import committed_file, resolve_filesystem
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    random_words,
    run_sql,
    table,
    write_corpus,
)
from tests.support import SimulatedCrash, collect_as_dict, stopped_at

SMALL_ARCHIVE_SETTINGS = ArchiveSettings(min_shards=4, file_bytes=6000)


def generate_pages(count=150):
    """Generate synthetic pages, a third of which share the same payload."""
    rng = random.Random(1)
    htmls = [
        " ".join(random_words(rng, 80)) if i % 3 else "<p>not found</p>"
        for i in range(count)
    ]
    return [
        (i - 20, f"https://site{rng.randrange(9)}.example/", html)
        for i, html in enumerate(htmls)
    ]


def read_archive_bytes(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz*"))
    }


def members(data):
    """Yield the WARC headers and content block of each gzip member, without using the reader under test."""
    while data:
        decompressor = zlib.decompressobj(31)
        header_bytes, _, body = decompressor.decompress(data).partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        assert (version, body[-4:]) == ("WARC/1.1", b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in lines), body[:-4]
        data = decompressor.unused_data


def test_round_trip_returns_sorted_pages_with_resolvable_revisits(spark, tmp_path):
    pages = generate_pages()
    write_warc(
        table(spark, "pages", pages), str(tmp_path / "a b"), SMALL_ARCHIVE_SETTINGS
    )
    rows = sorted(
        read_warc(spark, str(tmp_path / "a b")).collect(),
        key=lambda row: (row.file, row.position),
    )
    payloads = {row.page_id: row.payload for row in rows}
    restored = [
        (row.page_id, row.url, (row.payload or payloads[row.refers_to]).decode())
        for row in rows
    ]
    assert restored == sorted(pages, key=lambda page: (page[1], page[0]))
    assert [row.refers_to for row in rows if row.record_type == "revisit"] == [127] * 49


def test_files_follow_warc_spec_roll_over_by_size_and_match_manifest(spark, tmp_path):
    manifest = write_warc(
        table(spark, "pages", generate_pages()), str(tmp_path), SMALL_ARCHIVE_SETTINGS
    ).collect()
    files = read_archive_bytes(tmp_path)
    manifest_entries = {
        (row.file, row.bytes, row.sha256, row.records + 1) for row in manifest
    }
    assert manifest_entries == {
        (n, len(d), hashlib.sha256(d).hexdigest(), len(list(members(d))))
        for n, d in files.items()
    }
    assert len(files) > len({row.shard for row in manifest}) == 4
    assert max(map(len, files.values())) <= SMALL_ARCHIVE_SETTINGS.file_bytes

    records = [record for data in files.values() for record in members(data)]
    headers_by_id = {headers["WARC-Record-ID"]: headers for headers, _ in records}
    assert len(headers_by_id) == len(records)
    for headers, block in records:
        assert headers["Content-Length"] == str(len(block))
        assert (
            headers["WARC-Block-Digest"]
            == "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
        )
        if headers["WARC-Type"] == "revisit":
            original = headers_by_id[headers["WARC-Refers-To"]]
            assert original["WARC-Type"] == "response"
            assert original["WARC-Payload-Digest"] == headers["WARC-Payload-Digest"]


def test_rerun_after_crash_is_byte_identical_regardless_of_partitioning(
    spark, tmp_path, monkeypatch
):
    write_warc(
        table(spark, "pages", generate_pages()).coalesce(1),
        str(tmp_path / "first"),
        SMALL_ARCHIVE_SETTINGS,
    )
    shuffled_df = table(spark, "pages", generate_pages()[::-1]).repartition(7)
    rerun_dir = tmp_path / "again"
    with stopped_at(monkeypatch, manifests, "move"), pytest.raises(SimulatedCrash):
        write_warc(shuffled_df, str(rerun_dir), SMALL_ARCHIVE_SETTINGS)
    assert not (rerun_dir / "manifest").exists()
    write_warc(shuffled_df, str(rerun_dir), SMALL_ARCHIVE_SETTINGS)
    assert read_archive_bytes(rerun_dir) == read_archive_bytes(tmp_path / "first")
    with pytest.raises(FileExistsError):
        write_warc(shuffled_df, str(rerun_dir), SMALL_ARCHIVE_SETTINGS)


def test_failed_attempt_removes_its_temp_file_and_preserves_committed_file(tmp_path):
    filesystem, output_dir = resolve_filesystem(tmp_path.as_uri())
    with pytest.raises(SimulatedCrash), committed_file(
        filesystem, f"{output_dir}/a.warc.gz"
    ) as failed_stream:
        failed_stream.write(b"half")
        with committed_file(filesystem, f"{output_dir}/a.warc.gz") as committed_stream:
            committed_stream.write(b"whole")
        raise SimulatedCrash
    assert read_archive_bytes(tmp_path) == {"a.warc.gz": b"whole"}


def test_corrupted_payload_fails_digest_check_on_read(spark, tmp_path):
    write_warc(
        table(spark, "pages", [(1, "https://site.example/", "honest")]), str(tmp_path)
    )
    ((name, data),) = read_archive_bytes(tmp_path).items()
    # Simulate payload corruption.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"honest", b"forged"))
    )
    with pytest.raises(PythonException, match="does not match its digest"):
        read_warc(spark, str(tmp_path), with_payloads=False).collect()


def test_payloads_below_revisit_min_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = table(
        spark,
        "pages",
        [(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")],
    )
    write_warc(pages_df, str(tmp_path), ArchiveSettings(revisit_min_bytes=3))
    assert collect_as_dict(read_warc(spark, str(tmp_path)), "page_id", "refers_to") == {
        1: None,
        2: None,
        3: 4,
        4: None,
    }


def test_handles_nulls_ties_duplicates_header_injection_and_column_name_collisions(
    spark, tmp_path
):
    # A synthetic URL and payload that attempt to inject extra headers and records.
    injection_page = (
        50,
        "x\r\nWARC-Type: é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    )
    pages = [(i, None, text) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        injection_page,
        (51, "long", "ab " * 2_000_000),
    ]
    pages += [
        (None, None, "same"),
        (60, "a", "same"),
        (60, "b", "same"),
        (60, "b", "same"),
        (60, "b", "other"),
    ]
    extra_columns = {name: lit(0) for name in ("key", "shard", "payload", "original")}
    write_warc(
        table(spark, "pages", pages).withColumns(extra_columns),
        str(tmp_path),
        SMALL_ARCHIVE_SETTINGS,
    )
    rows = read_warc(spark, str(tmp_path)).collect()
    expected_sizes = (
        (page_id, len((html or "").encode())) for page_id, _, html in pages
    )
    assert as_multiset((row.page_id, row.payload_bytes) for row in rows) == as_multiset(
        expected_sizes
    )
    revisits = (
        (row.page_id, row.url, row.refers_to)
        for row in rows
        if row.record_type == "revisit"
    )
    expected_revisits = [
        (0, "about:blank", 1),
        (None, "about:blank", 60),
        (60, "a", 60),
        (60, "b", 60),
    ]
    assert as_multiset(revisits) == as_multiset(expected_revisits)
    assert len({row.record_id for row in rows}) == len(pages)


def test_query_matches_reference_sql_on_sample_duplicate_and_empty_inputs(
    spark, sample_data, tmp_path
):
    for data_dir in (
        sample_data,
        write_corpus(tmp_path / "copies", pages=generate_pages()),
        write_corpus(tmp_path / "empty"),
    ):
        assert as_multiset(queries.warc_archive(spark, data_dir).collect()) == run_sql(
            data_dir, sql.ARCHIVED_PAGES_SQL
        )
