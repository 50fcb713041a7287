"""Tests for relational operators that distribute skewed keys and global sorts across tasks."""

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from muletrace.operators.association import find_exposures
from muletrace.operators.relational import (
    grid_join,
    salted_filter,
    skew_join,
    top_n_per_group,
    with_global_row_number,
)
from tests.support import configured

NUM_ROWS = 90_000
# Scale the thresholds down so Spark plans this small dataset as it would a large table under the defaults.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(NUM_ROWS, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(spark, skewed, how):
    with configured(spark, LARGE_TABLE_CONF):
        joined_df = skew_join(skewed, skewed.groupBy("key").count(), "key", how)
        partition_ids = joined_df.select(
            "*", spark_partition_id().alias("task")
        ).toPandas()["task"]
    assert len(partition_ids) == NUM_ROWS
    assert partition_ids.value_counts().max() < NUM_ROWS / 10


def test_grid_join_distributes_hot_key_pairs_across_partitions(spark):
    keys = spark.range(3000, numPartitions=1).selectExpr(
        "IF(id < 2000, 0, id) AS key", "id"
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "32"}):
        pairs = grid_join(
            keys, keys.toDF("key", "other"), ["key"], expr("id <= other"), cell_rows=100
        )
        partition_sizes = (
            pairs.select(spark_partition_id().alias("task"))
            .toPandas()["task"]
            .value_counts()
        )
    assert partition_sizes.sum() == 2000 * 2001 // 2 + 1000
    assert len(partition_sizes) >= 32
    assert partition_sizes.max() < partition_sizes.sum() / 10


@pytest.mark.parametrize("flagged", ["account_id = 0", "account_id != 0"])
def test_streaming_lookups_distribute_hot_key_without_aqe(spark, skewed, flagged):
    feed = skewed.selectExpr("value AS name_orig", "key AS name_dest")
    accounts = (
        feed.selectExpr("explode(array(name_orig, name_dest)) AS account_id")
        .distinct()
        .where(flagged)
    )
    with configured(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        exposures = find_exposures(feed, accounts, salted_filter)
        partition_ids = exposures.select(spark_partition_id().alias("task")).toPandas()[
            "task"
        ]
    assert len(partition_ids) == NUM_ROWS / 3
    assert partition_ids.value_counts().max() < len(partition_ids) / 5


def test_global_row_numbers_are_consecutive_across_partitions(spark, skewed):
    with configured(spark, LARGE_TABLE_CONF):
        numbered_pdf = with_global_row_number(
            skewed, [desc("key"), "value"], "position"
        ).toPandas()
    sorted_pdf = numbered_pdf.sort_values(["key", "value"], ascending=[False, True])
    assert list(sorted_pdf["position"]) == list(range(1, NUM_ROWS + 1))


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_df = top_n_per_group(skewed, ["key"], ["value"], 2)
    top_n_df.explain()
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in capsys.readouterr().out.splitlines()
    )
    assert top_n_df.where("key = 0").collect() == skewed.where("key = 0").orderBy(
        "value"
    ).take(2)
