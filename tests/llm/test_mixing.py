import random
import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql.functions import lit

from muletrace.llm import queries
from muletrace.llm.frames import create_local_df
from muletrace.llm.mixing import SourceMixer
from muletrace.llm.recipe import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_multiset,
    collect_sorted,
    get_physical_plan,
    table,
    split_words,
    write_corpus,
)


def create_weights_df(spark, source_weights):
    return create_local_df(spark, source_weights, "source string, weight double")


def reference_budget_allocation(sizes, weights, share, max_epochs):
    """Allocate the budget by weight, cap each source at `max_epochs`, and redistribute the remainder."""
    targets, remaining_budget, uncapped_sources = (
        {},
        share * sum(sizes.values()),
        set(sizes),
    )
    while True:
        allocations = {
            source: remaining_budget
            * weights[source]
            / sum(map(weights.get, uncapped_sources))
            for source in uncapped_sources
        }
        capped = {
            source: max_epochs * sizes[source]
            for source in allocations
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | allocations
        targets, remaining_budget, uncapped_sources = (
            targets | capped,
            remaining_budget - sum(capped.values()),
            uncapped_sources - set(capped),
        )


def test_threshold_sampling_matches_sort_based_sampling_and_is_monotonic_in_budget(
    spark,
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [60, 20, 3, 1], k=30_000)
    docs_df = table(
        spark,
        "documents",
        [(n, "w " * rng.randrange(30), source) for n, source in enumerate(sources)],
    )
    weights = {"hot": 1.0, "b": 2.0, "c": 1.0, None: 0.1}
    shares = (0.1, 0.7, 1.6, 9.0)
    mixer = SourceMixer(docs_df)
    rows = mixer.allocation(
        mixer.plan(create_weights_df(spark, weights.items()), shares, max_epochs=3)
    ).collect()

    groups = defaultdict(list)
    copies_by_doc = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.share, row.draw)):
        groups[row.share, row.source].append(row)
        copies_by_doc[row.doc_id].append(row.copies)
    sizes = {source: sum(row.size for row in groups[0.1, source]) for source in weights}
    for (share, source), group_rows in groups.items():
        target = reference_budget_allocation(sizes, weights, share, 3)[source]
        epochs, remainder = divmod(target, sizes[source])
        assert (group_rows[0].source_size, group_rows[0].target) == pytest.approx(
            (sizes[source], target)
        )
        for row in group_rows:
            assert row.taken == row.size * (
                epochs + (remainder > 0 and 2 * remainder >= row.size)
            )
            remainder -= row.size
    assert all(
        len(counts) == len(shares) and counts == sorted(counts)
        for counts in copies_by_doc.values()
    )


@pytest.mark.parametrize("corpus", ["sample", "odd"])
def test_query_meets_source_targets_without_python_udfs(
    spark, sample_data, tmp_path, corpus
):
    texts = EDGE_CASE_TEXTS * 20 + ["w " * 300_000]
    edge_case_rows = [
        (n, text, source)
        for (n, text), source in zip(enumerate(texts), cycle(["a", "B", "é", "", None]))
    ]
    data_dir = (
        sample_data
        if corpus == "sample"
        else write_corpus(tmp_path, documents=[*edge_case_rows, (999, "", "wordless")])
    )
    result_df = queries.source_mixing(spark, data_dir)
    pairs = list(
        zip(
            collect_sorted(read_table(spark, data_dir, "documents")),
            collect_sorted(result_df),
            strict=True,
        )
    )
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for document, row in pairs:
        assert row.size == len(split_words(document.text))
        assert row.taken in (0, row.size, 2 * row.size)
        sizes[document.source] += row.size
        sampled_sizes[document.source] += row.taken
        max_doc_sizes[document.source] = max(max_doc_sizes[document.source], row.size)
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted_sources, cycle((3, 1, 2)))), 1.5, 2
    )
    assert all(
        row.target == pytest.approx(targets[document.source]) for document, row in pairs
    )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))


def test_mix_replicates_whole_rows_regardless_of_partitioning_and_column_collisions(
    spark,
):
    rows = (
        [(n, f"text {n}", "ab"[n % 2]) for n in range(100)]
        + [(None, "twin row", None)] * 2
        + [(1, "x y", "left")]
    )
    docs_df = table(spark, "documents", rows).withColumns(
        {name: lit(1) for name in ("key", "draw", "size", "copies")}
    )
    weights_df = create_weights_df(
        spark,
        [
            ("a", 20.0),
            ("a", 1.0),
            ("b", 78.0),
            (None, 50.0),
            ("absent", 9.0),
            ("left", None),
        ],
    )

    def mix_sources(input_df):
        mixer = SourceMixer(input_df)
        return mixer.mix(mixer.plan(weights_df, [1.0], max_epochs=2), 1.0)

    mixed_df = mix_sources(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.source for row in mixed_df.collect()) == {
        "a": 21,
        "b": 78,
        None: 4,
    }
    assert as_multiset(mix_sources(docs_df.repartition(3)).collect()) == as_multiset(
        mixed_df.collect()
    )


def test_handles_empty_input(spark, tmp_path):
    assert queries.source_mixing(spark, write_corpus(tmp_path)).collect() == []
