"""Tests for ingesting a directory of source CSV files. All lines are synthetic, including the malformed ones."""

import pytest

from muletrace.plans.ingest import clean_delivery, load_clean_csv
from muletrace.sources.csv_files import (
    DATA_FIELDS,
    SOURCE_HEADER,
    read_lines,
    unpack_delivery,
)
from muletrace.sources.schemas import CSV_LINE_SCHEMA
from muletrace.sources.tables import Table
from tests.support import (
    SimulatedCrash,
    collect_as_dict,
    collect_column,
    configured,
    create_df,
    stopped_at,
)

SAMPLE_CSV_LINE = "1,TRANSFER,5.5,C1,9,3.5,M2,0,0,1,0"


def write_source_files(source_dir, **files):
    source_dir.mkdir(exist_ok=True)
    for name, lines in files.items():
        (source_dir / f"{name}.csv").write_text("\n".join(lines) + "\n")
    return str(source_dir)


def test_source_without_csv_files_raises_file_not_found(spark, tmp_path):
    (tmp_path / "notes.txt").write_text(SOURCE_HEADER)
    for source_dir in (tmp_path, tmp_path / "missing"):
        with pytest.raises(FileNotFoundError):
            clean_delivery(spark, str(source_dir), str(tmp_path / "out"))


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    lines = [f"line {line_no}" * (line_no % 5) for line_no in range(1, 2001)]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = read_lines(spark, write_source_files(tmp_path, long=lines))
    assert collect_as_dict(lines_df, "line_no", "line_text") == dict(
        enumerate(lines, 1)
    )


def test_unpack_splits_long_file_and_repeats_header_in_each_part(spark):
    archive_df = create_df(
        spark,
        [("a.csv", line_no, text) for line_no, text in enumerate("Hvwxyz", 1)],
        CSV_LINE_SCHEMA,
    )
    lines_df = read_lines(spark, unpack_delivery(archive_df, lines_per_file=2)).orderBy(
        "file_name", "line_no"
    )
    assert "".join(row.line_text for row in lines_df.collect()) == "HvwHxyHz"


def test_cleaning_drops_labels_records_quarantine_reasons_and_overwrites_output(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    clean_delivery(
        spark,
        write_source_files(
            tmp_path / "earlier",
            old=[SOURCE_HEADER, SAMPLE_CSV_LINE, SAMPLE_CSV_LINE, "?"],
        ),
        str(output_dir),
    )
    missing_sender_line = SAMPLE_CSV_LINE.replace("C1", "")
    source_dir = write_source_files(
        tmp_path / "source",
        good=[
            SOURCE_HEADER,
            SAMPLE_CSV_LINE,
            " ",
            SOURCE_HEADER,
            SAMPLE_CSV_LINE.replace(",", ";"),
            missing_sender_line,
        ],
        unlabelled=[",".join(DATA_FIELDS)],
    )
    clean_delivery(spark, source_dir, str(output_dir))

    files = [
        path.read_text().splitlines()
        for path in (output_dir / "clean_csv").glob("*.csv")
    ]
    assert {lines[0] for lines in files} == {",".join(DATA_FIELDS)}
    assert sorted(f"{line},1,0" for lines in files for line in lines[1:]) == [
        missing_sender_line,
        SAMPLE_CSV_LINE,
    ]
    quarantined_df = spark.read.parquet(
        str(output_dir / "quarantine" / "source_lines")
    ).drop("line_text")
    assert sorted(map(tuple, quarantined_df.collect())) == [
        ("good.csv", 3, "blank"),
        ("good.csv", 4, "repeated_header"),
        ("good.csv", 5, "field_count"),
        ("good.csv", 6, "missing_account"),
        ("unlabelled.csv", 1, "bad_header"),
    ]


def test_load_is_idempotent_when_retried_after_crash(spark, tmp_path, monkeypatch):
    output_dir = str(tmp_path / "out")
    lines = [
        SOURCE_HEADER,
        SAMPLE_CSV_LINE,
        SAMPLE_CSV_LINE,
        SAMPLE_CSV_LINE.replace("M2", ""),
    ]
    clean_csv = clean_delivery(
        spark, write_source_files(tmp_path / "source", ledger=lines), output_dir
    )
    with stopped_at(monkeypatch, Table, "append"), pytest.raises(SimulatedCrash):
        load_clean_csv(spark, clean_csv, output_dir)
    for _ in range(2):
        assert collect_column(
            load_clean_csv(spark, clean_csv, output_dir), "tx_id"
        ) == [1, 2]
    assert collect_as_dict(
        spark.read.parquet(f"{output_dir}/accounts"), "account_id", "is_merchant"
    ) == {"C1": 0, "M2": 1}
    assert collect_column(
        spark.read.parquet(f"{output_dir}/quarantine/records"), "reason"
    ) == ["missing_account"]
