"""Validate the similarity search against a brute-force comparison of all sender pairs."""

import random
from collections import defaultdict

import numpy as np
import pytest

from muletrace.operators.similarity import (
    SearchTuning,
    find_top_k_similar,
    find_top_k_similar_approx,
    receiver_sets,
)
from muletrace.rules import SimilarityRule
from muletrace.sources.schemas import STRING, schema
from tests import brute_force
from tests.support import (
    assert_high_recall,
    assert_same_rows,
    collect_column,
    create_df,
    make_tx,
    transactions,
)

# Thresholds low enough for a small dataset to exercise every search strategy.
LOW_LIMIT_TUNING = SearchTuning(rare_senders=12, subset_receivers=3, packed_receivers=7)


def generate_receiver_sets():
    """Generate variable-size sets of popular, rare and unshared receivers, with many near or exact duplicates."""
    rng = random.Random(4)
    sets = []
    for i in range(45):
        base_set = {
            f"M{int(1.1 ** rng.uniform(0, 42))}" for _ in range(rng.randint(1, 14))
        }
        sets += [base_set] * (14 if i % 15 == 0 else 1)
        sets += [
            {receiver for receiver in sorted(base_set) if rng.random() < 0.8}
            | {f"own {i}"}
        ]
    return {f"C{rng.random()}": receiver_ids for receiver_ids in sets}


def create_payments_df(spark, receivers):
    return transactions(
        spark,
        [
            make_tx(sender, receiver)
            for sender, receiver_ids in receivers.items()
            for receiver in receiver_ids
        ]
        * 2,
    )


@pytest.mark.parametrize(
    ("rule", "tuning"),
    [
        (SimilarityRule(), SearchTuning()),
        (SimilarityRule(), LOW_LIMIT_TUNING),
        (SimilarityRule(top_k=3, cutoff=0.2, min_receivers=1), LOW_LIMIT_TUNING),
    ],
)
def test_all_search_strategies_match_brute_force(spark, rule, tuning):
    receivers = generate_receiver_sets()
    sets = receiver_sets(create_payments_df(spark, receivers), rule, tuning)
    assert sets.has_large_pairs == (tuning == LOW_LIMIT_TUNING)
    assert_same_rows(
        find_top_k_similar(sets, sets),
        brute_force.most_similar(receivers, receivers, receivers, rule),
    )


def test_top_k_ranks_only_candidate_accounts(spark):
    receivers = generate_receiver_sets()
    rule = SimilarityRule(top_k=2)
    query_ids = sorted(receivers)[::3]
    query_df = create_df(
        spark, [(account_id,) for account_id in query_ids], schema(account_id=STRING)
    )
    sets = receiver_sets(create_payments_df(spark, receivers), rule, LOW_LIMIT_TUNING)
    expected = brute_force.most_similar(
        receivers, query_ids, receivers.keys() - query_ids, rule
    )
    assert_same_rows(
        find_top_k_similar(sets.only(query_df), sets.without(query_df)), expected
    )


def test_approx_search_has_high_recall_when_all_receivers_are_popular(spark):
    receivers = generate_receiver_sets()
    rule = SimilarityRule()
    sets = receiver_sets(
        create_payments_df(spark, receivers), rule, SearchTuning(rare_senders=0)
    )
    all_matches = brute_force.most_similar(
        receivers, receivers, receivers, SimilarityRule(top_k=len(receivers))
    )
    exact_top_k = [row for row in all_matches if row["similar_rank"] <= rule.top_k]
    assert_high_recall(find_top_k_similar_approx(sets), exact_top_k, all_matches)


@pytest.mark.parametrize(
    ("sizes", "possible"),
    [((20, 7), False), ((20, 8), True), ((20, 20), True), ((7, 7), False)],
)
def test_large_sets_are_searched_only_if_their_sizes_allow_a_match(
    spark, sizes, possible
):
    receivers = {
        f"C{i}": {f"M{merchant}" for merchant in range(size)}
        for i, size in enumerate(sizes)
    }
    assert (
        receiver_sets(
            create_payments_df(spark, receivers), tuning=LOW_LIMIT_TUNING
        ).has_large_pairs
        == possible
    )


def test_identical_receiver_sets_avoid_pairwise_comparison(spark):
    senders = [f"C{i:05}" for i in range(20_000)]
    sets = receiver_sets(
        create_payments_df(spark, dict.fromkeys(senders, ["M1", "M2"]))
    )
    match_counts = find_top_k_similar(sets, sets).groupBy("similar_id").count()
    assert collect_column(match_counts, "count") == [10] + [len(senders) - 1] * 10


def generate_sender_merchant_matrix(
    num_senders, num_merchants, set_sizes, skewed=False
):
    """Generate a binary sender-by-merchant matrix. Merchant popularity is uniform, or decreases with rank if ``skewed``."""
    rng = np.random.default_rng(1)
    sampling_keys = rng.exponential(size=(num_senders, num_merchants)) * (
        np.arange(1, num_merchants + 1) if skewed else 1
    )
    return (
        sampling_keys.argsort().argsort() < rng.choice(set_sizes, (num_senders, 1))
    ).astype(np.float32)


def matrix_to_receiver_sets(spark, matrix):
    edges = [
        (f"{sender:06}", f"M{merchant}")
        for sender, merchant in np.argwhere(matrix).tolist()
    ]
    return receiver_sets(
        create_df(spark, edges, schema(name_orig=STRING, name_dest=STRING))
    )


def exact_top_matches(matrix, sender):
    """Return the sender's Jaccard scores against all senders and the indices of its top ten matches."""
    intersection_sizes = (matrix @ matrix[sender]).astype(float)
    scores = intersection_sizes / (matrix @ (1 - matrix[sender]) + matrix[sender].sum())
    scores[sender] = 0
    candidate_ids = np.flatnonzero(scores >= 0.4)
    return (
        scores,
        candidate_ids[np.argsort(-scores[candidate_ids], kind="stable")[:10]].tolist(),
    )


def collect_matches_by_account(result_df):
    matches = defaultdict(list)
    for row in result_df.orderBy("similar_rank").collect():
        matches[int(row.account_id)].append((int(row.similar_id), row.score))
    return matches


def test_top_k_is_exact_for_many_senders_with_ten_popular_receivers(spark):
    matrix = generate_sender_merchant_matrix(8000, 60, [10])
    sets = matrix_to_receiver_sets(spark, matrix)
    matches = collect_matches_by_account(find_top_k_similar(sets, sets))
    for sender in range(len(matrix)):
        scores, top_ids = exact_top_matches(matrix, sender)
        assert matches[sender] == [
            (similar_id, scores[similar_id]) for similar_id in top_ids
        ]


@pytest.mark.parametrize(
    "shape",
    [
        (3000, 30, [5]),
        (30_000, 30, [5]),
        (10_000, 50, range(2, 7), True),
        (100_000, 50, range(2, 7), True),
        (20_000, 60, [10]),
        (10_000, 50, range(4, 15), True),
    ],
)
def test_approx_search_reaches_90_percent_recall_at_scale(spark, shape):
    matrix = generate_sender_merchant_matrix(*shape)
    hits = []
    matches = collect_matches_by_account(
        find_top_k_similar_approx(matrix_to_receiver_sets(spark, matrix)).filter(
            "int(account_id) % 25 = 0"
        )
    )
    for sender in range(0, len(matrix), 25):
        scores, top_ids = exact_top_matches(matrix, sender)
        assert all(score == scores[similar_id] for similar_id, score in matches[sender])
        hits += [
            sum(score >= scores[similar_id] for _, score in matches[sender]) > rank
            for rank, similar_id in enumerate(top_ids)
        ]
    assert np.mean(hits) >= 0.9
