import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from muletrace.llm import queries, sql
from muletrace.llm.arrays import splitmix64
from muletrace.llm.decontamination import drop_contaminated, mark_contamination
from muletrace.llm.decontamination.wu_manber import WuManber
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    create_documents_df,
    collect_sorted,
    lower_ascii,
    get_physical_plan,
    random_words,
    run_sql,
    table,
)


def tokenize_normalized(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(text, items):
    words = tokenize_normalized(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_normalized(item_text)
        n = min(len(item_words), 10)
        ngrams = (
            {
                tuple(item_words[start : start + n])
                for start in range(len(item_words) - n + 1)
            }
            if item_words
            else set()
        )
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("part_bytes", [1 << 20, 700])
def test_hits_match_brute_force_with_one_or_multiple_benchmark_parts(spark, part_bytes):
    rng = random.Random(1)
    items = [
        (n, " ".join(random_words(rng, length, 60)))
        for n, length in enumerate((1, 2, 3, 5, 9, 10, 11, 25, 40, 40, 40))
    ]
    # A two-word vocabulary puts many n-grams in the same hash bucket.
    items += [(20, " ".join(random_words(rng, 150, 2)))]
    items += [(21, items[8][1]), (8, "Ünï 😀"), (None, "one"), (22, None), (23, "?!")]
    texts = EDGE_CASE_TEXTS + [" ".join(random_words(rng, 400, 2))]
    for _ in range(200):
        item_words = tokenize_normalized(rng.choice(items)[1])
        start = rng.randrange(len(item_words) // 2 + 1)
        excerpt = (
            rng.choice([" ", ", ", "-\n"])
            .join(item_words[start : start + rng.randrange(8, 30)])
            .upper()
        )
        texts.append(
            " ".join(
                [
                    *random_words(rng, rng.randrange(150), 900),
                    excerpt,
                    *random_words(rng, rng.randrange(3), 900),
                ]
            )
        )

    result_df = mark_contamination(
        create_documents_df(spark, texts),
        table(spark, "benchmark", items * 2),
        part_bytes=part_bytes,
    )
    for row, text in zip(collect_sorted(result_df), texts, strict=True):
        n_words, hit_positions, matched_ids = brute_force_contamination(text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            matched_ids,
        )
        assert [
            position
            for span in row.spans
            for position in range(span.first_word, span.end_word)
        ] == hit_positions
        for span in row.spans:
            assert (
                tokenize_normalized(text[span.start : span.end])
                == tokenize_normalized(text)[span.first_word : span.end_word]
            )


def test_query_matches_reference_sql_without_shuffle(spark, sample_data):
    result_df = queries.benchmark_decontamination(spark, sample_data)
    rows = result_df.collect()
    assert as_multiset(rows) == run_sql(sample_data, sql.BENCHMARK_HITS_SQL)
    assert any(row.contaminated for row in rows)
    assert "Exchange" not in get_physical_plan(result_df)


def test_shift_table_skips_nearly_all_positions_in_unrelated_text():
    patterns = np.arange(5000).reshape(500, 10)
    assert (
        len(
            WuManber(patterns, splitmix64(patterns)).stops(
                splitmix64(np.arange(10_000, 110_000))
            )
        )
        < 300
    )


def test_resolves_hash_collisions_by_direct_comparison():
    patterns = np.array([[1, 2, 3], [1, 5, 3]])
    text = np.array([1, 4, 3, 1, 5, 3, 1, 2, 3])
    matcher = WuManber(patterns, np.zeros(patterns.shape, np.uint64))
    starts, pattern_indices = matcher.search(np.zeros(len(text), np.uint64), text.take)
    assert (starts.tolist(), pattern_indices.tolist()) == ([3, 6], [1, 0])


def test_matches_ngram_at_end_of_long_document_but_not_across_documents(spark):
    benchmark_df = table(spark, "benchmark", [(1, "a b c d e f g h i j")])
    docs_df = create_documents_df(
        spark, ["a b c d e", "f g h i j", "x " * 900_000 + "a b c d e f g h i j"]
    ).coalesce(1)
    assert [
        row.n_hit
        for row in collect_sorted(
            mark_contamination(docs_df, benchmark_df).drop("text")
        )
    ] == [0, 0, 10]


def test_drop_contaminated_preserves_duplicates_nulls_and_colliding_columns(spark):
    rows = [
        (None, "clean", None),
        (None, "clean", None),
        (2, None, "web"),
        (3, "a leak", "web"),
    ]
    docs_df = table(spark, "documents", rows).withColumns(
        {"n_hit": lit("mine"), "document": lit(7)}
    )
    clean_df = drop_contaminated(docs_df, table(spark, "benchmark", [(1, "leak")]))
    assert clean_df.columns == docs_df.columns
    assert as_multiset(clean_df.collect()) == as_multiset(
        (*row, "mine", 7) for row in rows[:3]
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            create_documents_df(spark, ["text"]), table(spark, "benchmark", [])
        ).count()
        == 1
    )
    assert (
        mark_contamination(
            create_documents_df(spark, []), table(spark, "benchmark", [(1, "text")])
        ).collect()
        == []
    )
