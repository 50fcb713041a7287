"""Shared query helpers for creating detection runs and resolving output directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from muletrace.operators.cashout import matched_legs
from muletrace.plans.detection import AsRunDetection, Detection, Network
from muletrace.sources.inputs import read_account_nodes, read_transactions
from muletrace.sources.scratch import materialize, new_scratch_path

OUTPUT_DIR_KEY = "spark.muletrace.outputDir"


def get_output_dir(spark: SparkSession, name: str) -> str:
    """Return the ``name`` directory under the root set by ``OUTPUT_DIR_KEY``, or a new scratch path if unset."""
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    return f"{root}/{name}" if root else new_scratch_path(spark, name)


def materialize_cashout_legs(tx: DataFrame) -> DataFrame:
    """Materialize the matched legs so the planner knows their size before shuffling the other side of a join."""
    return materialize(matched_legs(tx), "cashout-legs")


def read_network(spark: SparkSession, data_dir: str) -> Network:
    """Build a network from the stored transactions and community assignments."""
    return Network(
        read_transactions(spark, data_dir), read_account_nodes(spark, data_dir)
    )


def specified_run(spark: SparkSession, data_dir: str) -> Detection:
    """Create a detection run that uses the specified rule set."""
    return Detection(read_network(spark, data_dir))


def as_run(spark: SparkSession, data_dir: str) -> AsRunDetection:
    """Create a detection run that uses the as-run rule set."""
    return AsRunDetection(read_network(spark, data_dir))
