import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from muletrace.llm import frames, queries, sql
from muletrace.llm.jaccard import (
    Similarity,
    drop_near_duplicates,
    families,
    matrix,
    near_duplicate_classes,
)
from muletrace.llm.jaccard.groups import Group
from muletrace.llm.jaccard.shingles import ShingleSets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    create_documents_df,
    collect_sorted,
    lower_ascii,
    random_words,
    run_sql,
    table,
    split_words,
)


def brute_force_clusters(texts, similarity):
    shingle_sets = []
    for words in (split_words(lower_ascii(text)) for text in texts):
        starts = range(max(len(words) - similarity.words + 1, min(len(words), 1)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    neighbors = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    component_ids = {}
    for root_id in range(len(texts)):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, len(shingles), component_ids[doc_id], len(neighbors[doc_id]))
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def apply_random_edit(rng, words):
    position = rng.randrange(len(words) + 1)
    return (
        words[:position]
        + random_words(rng, rng.randrange(3))
        + words[position + rng.randrange(2) :]
    )


def generate_near_duplicates(seed):
    """Generate incrementally edited copies, texts sharing a passage, small-vocabulary texts and unrelated texts."""
    rng, texts = random.Random(seed), []
    for _ in range(25):
        variants = [random_words(rng, rng.choice([4, 12, 40, 70, 150]))]
        for _ in range(rng.randrange(15)):
            variants.append(apply_random_edit(rng, rng.choice(variants[-3:])))
        texts += variants
    passage = random_words(rng, 40)
    texts += [
        random_words(rng, rng.randrange(4))
        + passage
        + random_words(rng, rng.randrange(9))
        for _ in range(60)
    ]
    texts += [random_words(rng, rng.randrange(1, 50), 2) for _ in range(60)] + [
        random_words(rng, 60) for _ in range(30)
    ]
    return [
        *EDGE_CASE_TEXTS,
        "TWO\twords",
        "É",
        "é",
        *map(" ".join, rng.sample(texts, len(texts))),
    ]


@pytest.mark.parametrize(
    ("similarity", "group_members"),
    [
        (Similarity(3, 90), 1024),
        (Similarity(5, 80), 3),
        (Similarity(1, 50), 1),
        (Similarity(2, 100), 7),
    ],
)
def test_clusters_and_link_counts_match_brute_force_for_any_group_size(
    spark, similarity, group_members
):
    texts = generate_near_duplicates(group_members)
    result_df = near_duplicate_classes(
        create_documents_df(spark, texts), similarity, group_members
    )
    assert collect_sorted(result_df) == brute_force_clusters(texts, similarity)


def test_deduplication_matches_brute_force_with_broadcast_disabled(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    texts = generate_near_duplicates(5)
    representative_ids = sorted(
        {
            component_id
            for _, _, component_id, _ in brute_force_clusters(texts, Similarity())
        }
    )
    assert [
        row.doc_id
        for row in collect_sorted(
            drop_near_duplicates(create_documents_df(spark, texts))
        )
    ] == representative_ids


@pytest.mark.parametrize(
    ("similarity", "group_members"), [(Similarity(5, 80), 4), (Similarity(3, 90), 9)]
)
def test_deduplication_matches_brute_force_when_skipping_connected_groups(
    spark, monkeypatch, similarity, group_members
):
    monkeypatch.setattr(families, "CROWD", 1)
    texts = generate_near_duplicates(group_members)
    representative_ids = sorted(
        {
            component_id
            for _, _, component_id, _ in brute_force_clusters(texts, similarity)
        }
    )
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, texts), similarity, group_members
    )
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == representative_ids


def test_dense_cluster_needs_few_comparisons_and_includes_single_link_document(
    spark, monkeypatch
):
    rng = random.Random(2)
    pair_counts = []
    links_across = matrix.links_across

    def spy_links_across(groups_df, pairs_df, similarity):
        pair_counts.append(pairs_df.count())
        return links_across(groups_df, pairs_df, similarity)

    monkeypatch.setattr(matrix, "links_across", spy_links_across)
    shared_words = [f"s{i}" for i in range(90)]
    cluster = [
        shared_words + [f"w{word_id}" for word_id in rng.sample(range(3000), 10)]
        for _ in range(1600)
    ]
    single_link_doc = cluster[700][11:] + [f"own{i}" for i in range(11)]
    unmatched_doc = cluster[900][12:] + [f"other{i}" for i in range(12)]
    docs_df = create_documents_df(
        spark, [" ".join(words) for words in [*cluster, single_link_doc, unmatched_doc]]
    )
    deduplicated_df = drop_near_duplicates(docs_df, Similarity(1, 80), group_members=8)
    assert [row.doc_id for row in collect_sorted(deduplicated_df)] == [0, 1601]
    # An all-pairs comparison of the 200 groups would evaluate 19,900 pairs.
    assert sum(pair_counts) < 600


def test_query_matches_reference_sql(spark, sample_data):
    rows = queries.ngram_jaccard_join(spark, sample_data).collect()
    assert as_multiset(rows) == run_sql(sample_data, sql.SHINGLE_CLUSTERS_SQL)


def test_similarity_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{n}" for n in range(300_000)]
    texts = [" ".join(words), " ".join(words[:270_000]), " ".join(words[30_001:])]
    result_df = near_duplicate_classes(
        create_documents_df(spark, texts), Similarity(1, 90)
    )
    assert collect_sorted(result_df) == [
        (0, 300_000, 0, 1),
        (1, 270_000, 0, 1),
        (2, 269_999, 2, 0),
    ]


def test_large_exact_and_near_duplicate_groups_are_not_expanded_into_pairs(
    spark, monkeypatch
):
    rng = random.Random(1)
    captured_dfs = []
    meeting_groups = matrix.meeting_groups
    monkeypatch.setattr(
        matrix,
        "meeting_groups",
        lambda df: captured_dfs.append(df) or meeting_groups(df),
    )
    template = " ".join(random_words(rng, 100))
    duplicate_text = " ".join(random_words(rng, 100))
    texts = [f"{template} {i}" for i in range(5000)] + [duplicate_text] * 5000
    result_df = (
        near_duplicate_classes(create_documents_df(spark, texts))
        .groupBy("component_id", "n_links")
        .count()
    )
    assert as_multiset(result_df.collect()) == [(0, 4999, 5000), (5000, 4999, 5000)]
    assert meeting_groups(captured_dfs[0]).count() < 100
    assert {len(row.group.set_ids) for row in captured_dfs[0].collect()} == {1}


def test_group_is_shuffled_once_per_tile_instead_of_once_per_pair(spark):
    sets_df = spark.range(64).selectExpr(
        "id AS set_id", "10L AS size", "array(7L) AS anchors"
    )
    groups_df = matrix.assign_groups(sets_df, 1, 10).withColumnRenamed(
        "set_id", "group"
    )
    group_ids = sorted(row.group_id for row in groups_df.collect())
    pairs_df = frames.create_local_df(
        spark, combinations(group_ids, 2), "group_id long, other_id long"
    )
    tile_rows = (
        matrix._assign_tiles(groups_df, pairs_df)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(
        (partner, row.group_id) for row in tile_rows for partner in row.partners
    ) == list(combinations(group_ids, 2))
    assert len(tile_rows) == 64 * 8
    assert len({row.task for row in tile_rows}) > 4


def test_only_sets_passing_similarity_bound_are_candidates():
    def create_group(*texts):
        return Group.of_sets(np.arange(2), np.ones(2), ShingleSets(pa.array(texts), 1))

    left = create_group("1 2 3 4 5", "1 2 3 8 9")
    right = create_group("1 2 3 4", "2 3 4 5 6")
    shared_token_indices = np.flatnonzero(np.isin(left.tokens, right.tokens))
    assert left.qualifying(
        shared_token_indices, right, Similarity(percent=80)
    ).tolist() == [0]


def test_keeps_one_row_per_cluster_with_nulls_duplicates_and_column_collisions(spark):
    rows = [
        (None, "a b", "x"),
        (5, "A b", "x"),
        (5, "A b", "x"),
        (5, "other", None),
        (6, "a  b", "x"),
    ]
    rows += [(None, "alone", "x"), (7, None, "x"), (7, None, "x")]
    docs_df = table(spark, "documents", rows).withColumns(
        {name: lit(0) for name in ("row", "leads", "document")}
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert as_multiset(row[:3] for row in deduplicated_df.collect()) == as_multiset(
        [*rows[2:4], *rows[5:]]
    )
    expected_clusters = [
        (None, 1, 5, 3),
        (5, 1, 5, 3),
        (5, 1, 5, 3),
        (5, 1, 5, 0),
        (6, 1, 5, 3),
        (None, 1, None, 0),
    ]
    assert as_multiset(near_duplicate_classes(docs_df).collect()) == as_multiset(
        expected_clusters + [(7, 0, 7, 0)] * 2
    )


def test_handles_empty_input(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
