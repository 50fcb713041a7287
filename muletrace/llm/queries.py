"""Queries that apply the corpus operators to the tables in a data directory. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from muletrace.llm import recipe
from muletrace.llm.decontamination import mark_contamination
from muletrace.llm.jaccard import Similarity, near_duplicate_classes
from muletrace.llm.main_text import extract_main_text
from muletrace.llm.mixing import SourceMixer
from muletrace.llm.quality import GOOD_SCORE
from muletrace.llm.recipe import read_table, table_path
from muletrace.llm.repetition import COUNT_COLUMNS, evaluate_repetition
from muletrace.llm.resharding import ShardedTable, record_size, reshard
from muletrace.llm.warc import read_warc, write_warc
from muletrace.queries.runs import get_output_dir


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by benchmark 10-grams, and summarize the matching items."""
    marked_df = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def min_cost_resharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the documents into shards of equal byte size, and read back each document's shard and slot."""
    source_table = ShardedTable.of_files(spark, table_path(data_dir, "documents"))
    resharded, _ = reshard(
        source_table, recipe.NUM_SHARDS, get_output_dir(spark, "document_shards")
    )
    return resharded.rows().select(
        "doc_id",
        record_size(col("text")).alias("size"),
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def warc_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files and read back each page's record metadata."""
    output_dir = get_output_dir(spark, "page_archive")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    records_df = read_warc(spark, output_dir, with_payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    extracted_df = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, along with the target for its source."""
    mixer = SourceMixer(read_table(spark, data_dir, "documents"))
    allocation_df = mixer.allocation(recipe.build_mix_plan(mixer))
    return allocation_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the held-out labels."""
    scored_df = recipe.train_quality_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (col("score") >= GOOD_SCORE).cast("int")
    return scored_df.select(
        "doc_id",
        recipe.held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 90% Jaccard similarity threshold on three-word shingles."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), Similarity(words=3, percent=90)
    )


def repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, whether it passes the filter, and which rules it violates."""
    evaluated_df = evaluate_repetition(read_table(spark, data_dir, "documents"))
    violated_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated_df.select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", violated_rules
    )
