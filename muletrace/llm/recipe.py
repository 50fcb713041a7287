"""Table readers and settings shared by the built-in queries and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from muletrace.llm.mixing import SourceMixer, assign_round_robin_weights
from muletrace.llm.quality import QualityModel, fit_quality_model

NUM_SHARDS = 40
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return a predicate selecting the 25% of ``doc_id`` values whose labels are held out for evaluation."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the classifier on the labelled documents in ``data_dir``, excluding the held-out set."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels_df)


def build_mix_plan(mixer: SourceMixer) -> DataFrame:
    """Build the training mix plan."""
    return mixer.plan(
        assign_round_robin_weights(mixer.sources, SOURCE_WEIGHTS),
        [MIX_SHARE],
        MAX_EPOCHS,
    )
