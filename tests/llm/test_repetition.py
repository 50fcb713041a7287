import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from muletrace.llm import queries
from muletrace.llm.recipe import read_table
from muletrace.llm.repetition import COUNT_COLUMNS, RepetitionRules, evaluate_repetition
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    get_physical_plan,
    random_words,
    table,
    split_words,
)


def reference_repetition_metrics(text):
    words = split_words(text)
    word_chars = sum(map(len, words))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    duplicate_lines = [line for i, line in enumerate(lines) if line in lines[:i]]

    def get_covered_positions(starts, n):
        return {start + offset for start in starts for offset in range(n)}

    def compute_char_share(positions):
        return sum(len(words[position]) for position in positions) / max(word_chars, 1)

    metrics = {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_share": sum(
            len(word) for line in duplicate_lines for word in split_words(line)
        )
        / max(word_chars, 1),
    }
    for n in range(2, 11):
        ngrams = [
            tuple(words[start : start + n]) for start in range(len(words) - n + 1)
        ]
        counts, first_starts = Counter(ngrams), {
            ngram: start for start, ngram in reversed(list(enumerate(ngrams)))
        }
        repeat_starts = [
            start for start, ngram in enumerate(ngrams) if counts[ngram] > 1
        ]
        if n <= 4:
            top_ngram = max(ngrams, key=counts.get, default=None)
            metrics[f"top_{n}gram_share"] = compute_char_share(
                get_covered_positions(
                    [start for start in repeat_starts if ngrams[start] == top_ngram], n
                )
            )
        else:
            metrics[f"dup_{n}gram_share"] = compute_char_share(
                get_covered_positions(
                    [
                        start
                        for start in repeat_starts
                        if first_starts[ngrams[start]] < start
                    ],
                    n,
                )
            )
        if n == 5:
            metrics["n_repeat_words"] = len(get_covered_positions(repeat_starts, n))
    base_failed = len(words) < 10 or 100 * metrics["n_repeat_words"] > 20 * len(words)
    within_limits = all(
        metrics[name] <= limit for name, limit in RepetitionRules().share_limits.items()
    )
    return metrics | {
        "base_failed": base_failed,
        "kept": within_limits and not base_failed,
    }


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "é#",
        "<long-word-of-many-bytes-1>",
        "<long-word-of-many-bytes-2>",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(300))) for _ in range(150)
    ]
    texts += [
        " ".join(random_words(rng, 120, vocab_size))
        for vocab_size in (1, 2, 3, 5, 8, 20, 1000)
    ]
    for row, text in zip(
        collect_sorted(evaluate_repetition(create_documents_df(spark, texts))),
        texts,
        strict=True,
    ):
        expected = reference_repetition_metrics(text)
        assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_query_matches_reference_metrics_on_sample_data(spark, sample_data):
    docs = collect_sorted(read_table(spark, sample_data, "documents"))
    result_df = queries.repetition_rules(spark, sample_data)
    for row, document in zip(collect_sorted(result_df), docs, strict=True):
        expected = reference_repetition_metrics(document.text)
        assert all(
            row[name] == expected[name]
            for name in (*COUNT_COLUMNS, "base_failed", "kept")
        )
    assert "Exchange" not in get_physical_plan(result_df)


def test_keyword_stuffing_passes_base_rule_but_exceeds_share_limit(spark):
    stuffed_text = " ".join(
        f"cheap watches {word}" for word in random_words(random.Random(2), 40, 10**6)
    )
    (row,) = evaluate_repetition(create_documents_df(spark, [stuffed_text])).collect()
    assert (row.base_failed, row.kept, row.broken_rules) == (
        False,
        False,
        ["top_2gram_share"],
    )


def test_base_rule_passes_at_exactly_20_percent_repeated_words(spark):
    phrases = ["a b c d e", *(f"filler{n}" for n in range(40)), "a b c d e"]
    rows = collect_sorted(
        evaluate_repetition(
            create_documents_df(
                spark, [" ".join(phrases), " ".join(phrases[:1] + phrases[2:])]
            )
        )
    )
    assert [(row.n_words, row.n_repeat_words, row.base_failed) for row in rows] == [
        (50, 10, False),
        (49, 10, True),
    ]


def test_detects_repetition_at_end_of_very_long_text(spark):
    words = [f"w{n}" for n in range(400_000)]
    row = (
        evaluate_repetition(create_documents_df(spark, [" ".join(words + words[:7])]))
        .drop("text")
        .first()
    )
    assert (row.n_words, row.n_repeat_words, row.kept) == (400_007, 14, True)


def test_handles_duplicates_null_ids_column_collisions_and_empty_input(spark):
    text = " ".join(random_words(random.Random(3), 30))
    docs_df = table(spark, "documents", [(None, text, None)] * 2).withColumns(
        {"kept": lit("?"), "a.b": lit(1)}
    )
    rows = evaluate_repetition(docs_df).collect()
    assert [(row.kept, row.n_repeat_words, row["a.b"]) for row in rows] == [
        (True, 0, 1)
    ] * 2
    assert evaluate_repetition(create_documents_df(spark, [])).collect() == []
