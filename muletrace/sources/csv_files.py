"""CSV I/O for raw source files, read as numbered lines, and the cleaned files used as input to the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    format_string,
    greatest,
    lit,
    md5,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
)

from muletrace.sources import filesystem
from muletrace.sources.schemas import STRING, TEXT_RECORD_SCHEMA, schema
from muletrace.sources.scratch import materialize, new_scoped_path

# Source file columns: the nine data fields, followed by the two fraud labels.
DATA_FIELDS = (
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
)
LABEL_FIELDS = ("isFraud", "isFlaggedFraud")
SOURCE_FIELDS = DATA_FIELDS + LABEL_FIELDS
SOURCE_HEADER = ",".join(SOURCE_FIELDS)

# Use standard quoting and disable trimming so that text round-trips unchanged.
_CLEAN_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def read_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all ``*.csv`` files in ``source_dir`` as rows of ``file_name``, ``line_no`` and ``line_text``."""
    if not filesystem.exists(spark, source_dir):
        raise FileNotFoundError(f"source folder {source_dir} does not exist")
    lines = spark.read.option("pathGlobFilter", "*.csv").text(source_dir)
    if not lines.inputFiles():
        raise FileNotFoundError(f"no CSV files in {source_dir}")
    return with_read_position(lines, "line_no", per_file=True).select(
        url_decode(replace("file", lit("+"), lit("%2B"))).alias("file_name"),
        "line_no",
        col("value").alias("line_text"),
    )


def with_read_position(df: DataFrame, position_col: str, per_file: bool) -> DataFrame:
    """Add the source ``file`` and a 1-based row number, ``position_col``, to a scan of one directory.

    Numbering restarts in each file if ``per_file`` is true, and otherwise continues across files in name order.
    To avoid sorting the rows, each task assigns sequential IDs within its own file blocks, and offsets derived
    from per-block row counts convert those IDs to row numbers.
    """
    block_keys = {
        "file": col("_metadata.file_name"),
        "block": col("_metadata.file_block_start"),
    }
    rows = materialize(
        df.withColumns({**block_keys, "serial": monotonically_increasing_id()}),
        "scanned",
    )
    cumulative_window = (
        Window.partitionBy("file").orderBy("block")
        if per_file
        else Window.orderBy(*block_keys)
    )
    block_offsets = (
        rows.groupBy(*block_keys)
        .agg(count("*").alias("size"), F.max("serial").alias("last_serial"))
        .select(
            *block_keys,
            (F.sum("size").over(cumulative_window) - col("last_serial")).alias("shift"),
        )
    )
    rows_with_offsets = rows.join(
        materialize(block_offsets, "scanned-blocks"), list(block_keys)
    )
    return rows_with_offsets.select(
        *df.columns, "file", (col("serial") + col("shift")).alias(position_col)
    )


def unpack_delivery(lines: DataFrame, lines_per_file: int = 2_000_000) -> str:
    """Write an archived delivery as CSV files in a new scratch directory and return its path.

    Each file is written by a single task, so files longer than ``lines_per_file`` are split into parts that
    each repeat the header (line 1). A missing header is written as a blank line, and an empty archive
    produces a single empty file.
    """
    spark = lines.sparkSession
    parts = lines.withColumn(
        "part", floor((greatest("line_no", lit(2)) - 2) / lines_per_file)
    )
    # The text reader strips one byte order mark, so double it to preserve the archived line.
    header_text = regexp_replace(
        "line_text", f"^{_BYTE_ORDER_MARK}", _BYTE_ORDER_MARK * 2
    )
    file_headers = lines.filter("line_no = 1").select(
        "file_name", header_text.alias("line_text")
    )
    part_headers = (
        parts.select("file_name", "part")
        .distinct()
        .join(file_headers, "file_name", "left")
    )
    output_lines = parts.filter("line_no != 1").unionByName(
        part_headers.fillna(""), allowMissingColumns=True
    )

    # Archived file names are untrusted, so use only a sanitized stem in the path; the hash prevents collisions.
    stem = regexp_extract("file_name", "[A-Za-z0-9][A-Za-z0-9_-]{0,79}", 0)
    target_name = format_string("%s-%s-%05d.csv", stem, md5("file_name"), "part")
    staging_dir = new_scoped_path(spark, "delivery-parts")
    (
        output_lines.withColumn("target", target_name)
        .repartition("target")
        .sortWithinPartitions("target", col("line_no").asc_nulls_first())
        .select("target", "line_text")
        .write.partitionBy("target")
        .text(staging_dir)
    )
    output_dir = new_scoped_path(spark, "delivery")
    filesystem.make_dirs(spark, output_dir)
    part_files = filesystem.glob(spark, f"{staging_dir}/target=*/part-*")
    for part_file in part_files:
        filesystem.move(
            spark,
            part_file,
            f"{output_dir}/{part_file.split('/')[-2].removeprefix('target=')}",
        )
    if not part_files:
        filesystem.touch(spark, f"{output_dir}/empty.csv")
    return output_dir


def write_clean_csv(records: DataFrame, path: str) -> None:
    """Write the nine string fields of ``records`` as CSV with a header, overwriting ``path``."""
    renamed = records.select(*TEXT_RECORD_SCHEMA.names).toDF(*DATA_FIELDS)
    renamed.write.mode("overwrite").options(**_CLEAN_CSV_OPTIONS).csv(path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the cleaned CSV as strings, with empty fields as null. A header mismatch fails the read."""
    csv_schema = schema(**dict.fromkeys(DATA_FIELDS, STRING))
    reader = spark.read.schema(csv_schema).options(
        **_CLEAN_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path).toDF(*TEXT_RECORD_SCHEMA.names)
