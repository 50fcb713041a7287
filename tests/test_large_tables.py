"""Large tables use bucketing or their existing partitioning to avoid shuffles, with identical results."""

from functools import partial
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id
from muletrace.graph.betweenness import betweenness
from muletrace.models.evaluation import with_involvement
from muletrace.operators import buckets, cases, communities, similarity, star
from muletrace.operators.cycles import search
from muletrace.operators.relational import skew_join
from muletrace.plans.detection import Detection, Network
from muletrace.plans.star_schema import StarSchema
from muletrace.queries.runs import read_network
from muletrace.rules import FLAGS
from muletrace.sources.scratch import interim_scope, materialize, new_scratch_path
from tests.support import (
    collect_as_dict,
    assert_same_rows,
    collect_column,
    create_graph_dfs,
    make_tx,
    collect_rows,
    shuffling_under,
    transactions,
)

NUM_ROWS = 60_000
NUM_ACCOUNTS = 20_000


@pytest.fixture
def as_if_large(monkeypatch):
    monkeypatch.setattr(buckets, "WORTH_BUCKETING", 1)


@pytest.fixture(scope="module")
def tx(spark):
    """Return three payments per account on the first day, with receivers assigned by hash."""
    payments_df = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "id AS tx_id",
        "int(1 + id % 24) AS step",
        "'PAYMENT' AS tx_type",
        "double(id) AS amount",
        f"concat('C', id % {NUM_ACCOUNTS}) AS name_orig",
        f"concat('C', pmod(xxhash64(id), {NUM_ACCOUNTS})) AS name_dest",
        *(
            f"0D AS {prefix}_balance_{side}"
            for prefix in ("old", "new")
            for side in ("orig", "dest")
        ),
    )
    return materialize(payments_df, "payments")


@pytest.fixture(scope="module")
def nodes(spark):
    return spark.range(NUM_ACCOUNTS, numPartitions=2).selectExpr(
        "concat('C', id) AS account_id", "id % 7 AS community_id"
    )


def checksum(df):
    return df.columns, df.agg(count("*"), F.sum(F.hash(*df.columns))).first()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_bucketed_join_splits_hot_keys_and_handles_nulls_and_duplicates(spark, how):
    left = spark.range(NUM_ROWS, numPartitions=2).selectExpr(
        "IF(id % 3 = 0, 0, IF(id % 3 = 1, id, NULL)) AS key", "id"
    )
    right = spark.range(100, numPartitions=1).selectExpr(
        "nullif(id div 2, 7) AS key", "id AS other"
    )
    joined_df = buckets.bucketed_join(left, right, "key", how, buckets=8)
    assert checksum(joined_df) == checksum(skew_join(left, right, "key", how))
    partition_sizes = (
        joined_df.select(spark_partition_id().alias("task"))
        .toPandas()["task"]
        .value_counts()
    )
    assert partition_sizes.max() < partition_sizes.sum() / 3


def test_interim_scope_cleans_up_files_and_catalog_entries(spark):
    scratch_dir = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    before = set(scratch_dir.iterdir()), spark.sql("SHOW TABLES").collect()
    with interim_scope() as retain:
        retained_df = retain(
            buckets.stored_by,
            buckets.partition_by_key(spark.range(5), "id", 2),
            "kept",
            "id",
            2,
        )
    assert [
        path.name.split("-")[0] for path in set(scratch_dir.iterdir()) - before[0]
    ] == ["kept"]
    assert spark.sql("SHOW TABLES").collect() == before[1]
    assert collect_column(retained_df, "id") == [0, 1, 2, 3, 4]


def test_large_network_summaries_do_not_shuffle_transactions(
    spark, tx, nodes, monkeypatch
):
    def compute_summary_checksums():
        network = Network(tx, nodes)
        packed_sets = network.receiver_sets(Detection(network).rules.similarity).packed
        return [
            checksum(df)
            for df in (network.degrees, network.community_flows, packed_sets)
        ]

    expected = compute_summary_checksums()
    monkeypatch.setattr(buckets, "WORTH_BUCKETING", 1)
    with shuffling_under(spark, 8 * NUM_ROWS):
        assert compute_summary_checksums() == expected


def test_inflows_and_outflows_weeks_apart_are_not_shuffled(spark, tx, nodes):
    out_of_window_df = tx.withColumns(
        {
            "tx_id": expr("tx_id + 10"),
            "step": expr("int(tx_id % 199 + tx_id % 2 * 500)"),
            "tx_type": expr("IF(tx_id % 2 = 0, 'TRANSFER', 'CASH_OUT')"),
            "name_orig": expr("IF(tx_id % 2 = 0, name_orig, concat('R', tx_id % 51))"),
            "name_dest": expr("IF(tx_id % 2 = 0, concat('R', tx_id % 51), 'agent')"),
        }
    )
    in_window_df = transactions(
        spark,
        [make_tx("A", "B", 47), make_tx("B", "agent", 49, kind="CASH_OUT", left=0.0)],
    )
    detection = Detection(
        Network(
            materialize(out_of_window_df.unionByName(in_window_df), "payments"), nodes
        )
    )
    assert detection.network.relays.count() == 52
    with shuffling_under(spark, 4 * NUM_ROWS):
        assert collect_column(detection.draining_payments, "tx_id") == [2]
        assert collect_column(detection.cashout_legs, "tx_id") == [1, 2]


def test_cycle_search_with_numeric_ids_finds_same_links(
    spark, awkward_data, monkeypatch
):
    network = read_network(spark, awkward_data)
    expected = collect_rows(Detection(network).cycle_links)
    monkeypatch.setattr(search, "_WORTH_NUMBERING", 0)
    assert expected
    assert_same_rows(Detection(network).cycle_links, expected)


def test_leaf_contraction_preserves_betweenness_in_bucketed_graph(spark, as_if_large):
    result_df = betweenness(
        *create_graph_dfs(spark, [*pairwise("ABCD"), ("E", "B"), ("A", "B")])
    )
    assert collect_as_dict(result_df, "node", "betweenness") == {
        "A": 0,
        "B": 4,
        "C": 3,
        "D": 0,
        "E": 0,
    }


def test_large_star_summary_respects_foreign_keys_without_shuffling_facts(
    spark, tx, nodes, monkeypatch
):
    facts = tx.selectExpr("*", "1 AS type_key", "0 AS transfer_cashout_flag")
    accounts = nodes.where("account_id != 'C0'").selectExpr(
        "account_id", "int(community_id) AS risk_score"
    )
    broadcast_dims = [
        broadcast(dim)
        for dim in (star.build_type_dimension(tx), star.build_date_dimension(spark, 24))
    ]
    expected = star.summarize_star(facts, accounts, *broadcast_dims).collect()
    assert (
        expected[0].tx_count == tx.where("'C0' NOT IN (name_orig, name_dest)").count()
    )
    monkeypatch.setattr(buckets, "WORTH_BUCKETING", 1)
    with shuffling_under(spark, 4 * NUM_ROWS):
        assert (
            star.summarize_star(facts, accounts, *broadcast_dims).collect() == expected
        )


def test_bucketed_sets_join_on_rare_receivers_without_shuffle(spark, tx):
    unbucketed, bucketed = (
        similarity.receiver_sets(tx, buckets=num_buckets) for num_buckets in (0, 2)
    )
    expected = checksum(similarity.find_top_k_similar(unbucketed, unbucketed))
    with shuffling_under(spark, NUM_ROWS):
        assert checksum(similarity.find_top_k_similar(bucketed, bucketed)) == expected


def test_write_facts_skips_repartition_with_enough_rows_per_date(
    spark, tx, tmp_path, as_if_large, monkeypatch
):
    original_with_type_keys = star.with_type_keys
    legs = tx.where("tx_id % 1000 = 0")
    monkeypatch.setattr(
        star,
        "with_type_keys",
        lambda facts, types: original_with_type_keys(facts, broadcast(types)),
    )
    with shuffling_under(spark, NUM_ROWS):
        written_df = StarSchema(str(tmp_path)).write_facts(tx, legs)
    expected_df = original_with_type_keys(
        star.build_flagged_facts(tx, legs), star.build_type_dimension(tx)
    )
    assert checksum(written_df) == checksum(expected_df.select(*written_df.columns))
    assert not star.has_enough_rows_per_date(
        tx.withColumn("step", expr("int(1 + tx_id % 744)"))
    )


def test_with_involvement_does_not_shuffle_bucketed_accounts(spark, tx, nodes):
    accounts = buckets.stored_by(nodes, "accounts", "account_id", 2)
    labels = spark.range(1).selectExpr("id AS tx_id", "1 AS is_fraud")
    fraud_tx = tx.where("tx_id = 0").first()
    with shuffling_under(spark, NUM_ACCOUNTS):
        involvement = collect_as_dict(
            with_involvement(accounts, tx, labels), "account_id", "involved"
        )
    assert involvement == {
        f"C{i}": int(f"C{i}" in (fraud_tx.name_orig, fraud_tx.name_dest))
        for i in range(NUM_ACCOUNTS)
    }


def test_community_statistics_join_does_not_shuffle_bucketed_accounts(spark, tx, nodes):
    accounts = buckets.stored_by(
        nodes.select("account_id"), "accounts", "account_id", 2
    )
    statistics = materialize(
        communities.community_statistics(communities.community_flows(tx, nodes)),
        "statistics",
    )
    enrich_accounts = partial(
        communities.with_community_statistics,
        accounts,
        nodes.where("community_id > 0"),
        statistics,
    )
    expected = checksum(enrich_accounts())
    with shuffling_under(spark, NUM_ACCOUNTS):
        assert checksum(enrich_accounts(buckets=2)) == expected


def test_case_study_shuffles_only_counterparty_scores(spark, tx, nodes):
    scores = nodes.selectExpr(
        "*",
        *(f"0 AS {flag}" for flag in FLAGS),
        "IF(account_id = 'C5', 50, 1) AS risk_score",
    )
    expected = dict.fromkeys(
        collect_column(tx.where("'C5' IN (name_orig, name_dest)"), "tx_id"), 1
    )
    with shuffling_under(spark, NUM_ACCOUNTS):
        case_study = cases.account_cases(tx, scores, tx.where("tx_id = 5"), count=1)
        assert collect_as_dict(case_study, "tx_id", "counterparty_score") == expected
