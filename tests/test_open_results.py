"""Quality guarantees for queries whose output cannot be specified exactly by reference SQL."""

import math

import pytest

from muletrace.models.forests import find_lookalike_accounts
from muletrace.queries import learning, risk, signals
from tests import brute_force
from tests.support import (
    collect_as_dict,
    assert_high_recall,
    assert_same_rows,
    collect_rows,
    run_sql,
    run_reference_query,
    write_tables,
)


def to_edges(rows):
    return [(row["name_orig"], row["name_dest"]) for row in rows]


def exact_betweenness(data_dir):
    flagged_ids = [
        row["account_id"] for row in run_reference_query(data_dir, "flagged_accounts")
    ]
    return brute_force.betweenness(
        flagged_ids, to_edges(run_reference_query(data_dir, "flagged_subgraph"))
    )


def test_approx_similarity_has_high_recall_and_no_false_positives(spark, data_dir):
    result_df = risk.node_similarity_approx(spark, data_dir)
    assert_high_recall(
        result_df,
        run_reference_query(data_dir, "node_similarity"),
        run_reference_query(data_dir, "similar_senders"),
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    accounts = run_reference_query(data_dir, "degrees")
    percentiles = signals.degree_percentiles_approx(spark, data_dir).collect()
    assert len(percentiles) == (12 if accounts else 0)
    for direction, per_mille, degree in percentiles:
        degrees = [row[f"{direction}_degree"] for row in accounts]
        assert degree in degrees
        assert (
            sum(value <= degree for value in degrees) / len(degrees)
            >= per_mille / 1000 - 0.0005
        )
        assert (
            sum(value < degree for value in degrees) / len(degrees)
            <= per_mille / 1000 + 0.0005
        )


def test_approx_distinct_sender_count_is_within_five_percent(spark, data_dir):
    exact_counts_sql = "SELECT name_dest, count(*) AS n, count(DISTINCT name_orig) AS senders FROM tx_edges GROUP BY ALL"
    exact_by_account = {
        row["name_dest"]: row for row in run_sql(data_dir, exact_counts_sql)
    }
    for account, tx_count, estimate in signals.fan_in_distinct_approx(
        spark, data_dir
    ).collect():
        exact = exact_by_account.pop(account)
        assert 1 <= estimate <= tx_count == exact["n"]
        assert abs(estimate - exact["senders"]) <= max(1, 0.05 * exact["senders"])
    assert not exact_by_account


def test_classifier_has_high_auc_on_holdout_period(spark, sample_data):
    predictions = collect_as_dict(
        learning.fraud_classifier(spark, sample_data), "tx_id", "fraud_probability"
    )
    holdout_rows = run_sql(
        sample_data, "FROM tx_edges LEFT JOIN tx_labels USING (tx_id) WHERE step > 552"
    )
    assert predictions.keys() == {row["tx_id"] for row in holdout_rows}
    assert all(0 <= probability <= 1 for probability in predictions.values())
    fraud_scores, non_fraud_scores = (
        [predictions[row["tx_id"]] for row in holdout_rows if row["is_fraud"] == label]
        for label in (1, 0)
    )
    assert brute_force.area_under_curve(fraud_scores, non_fraud_scores) >= 0.9


def test_classifier_ignores_holdout_labels_source_fraud_flag_and_row_order(
    spark, awkward_data, tmp_path
):
    train_labels_sql = "SELECT tx_id, is_fraud FROM tx_labels JOIN tx_edges USING (tx_id) WHERE step <= 552"
    reordered_rows = run_sql(awkward_data, "FROM tx_edges ORDER BY tx_id DESC")
    modified_dir = write_tables(
        tmp_path,
        tx_edges=reordered_rows,
        tx_labels=run_sql(awkward_data, train_labels_sql),
    )
    expected = collect_rows(learning.fraud_classifier(spark, awkward_data))
    assert len({row["fraud_probability"] for row in expected}) > 1
    assert_same_rows(learning.fraud_classifier(spark, modified_dir), expected)


@pytest.mark.parametrize(
    "query",
    [
        risk.louvain_risk_score,
        risk.extended_risk_score,
        learning.fraud_classifier,
        learning.behaviour_lookalikes,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []
