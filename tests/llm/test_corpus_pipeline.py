import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from muletrace.llm.recipe import read_table
from muletrace.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_TEXTS, as_multiset, table, write_corpus
from tests.llm.test_quality import good_line, generate_labeled_rows

CONTAMINATED_TEXT = "W1 w2 w3 w4 w5 w6 w7 w8 w9 w10 w11 w12."


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Write labeled documents plus an original, its exact and near duplicates, and a contaminated document."""
    docs, labels = generate_labeled_rows()
    rng = random.Random(2)
    original = "\n".join(good_line(rng) for _ in range(10))
    injected_texts = [
        original,
        original,
        original + " w7.",
        f"{good_line(rng)}\n{CONTAMINATED_TEXT}",
    ]
    docs += [(1000 + i, text, "web") for i, text in enumerate(injected_texts)]
    docs = [(doc_id, text, "abc"[doc_id // 3 % 3]) for doc_id, text, _ in docs]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=docs,
        labels=labels,
        benchmark=[(1, CONTAMINATED_TEXT)],
    )


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, corpus):
    docs_df, ids_by_stage = read_table(spark, corpus, "documents"), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "source"]
        docs_df = materialize(stage(spark, docs_df, corpus), name)
        ids_by_stage[name] = Counter(row.doc_id for row in docs_df.collect())
    clean_ids = [doc_id for doc_id, is_good in generate_labeled_rows()[1] if is_good]
    assert ids_by_stage["quality"] == Counter([*clean_ids, 1000, 1001, 1002, 1003])
    assert ids_by_stage["near_duplicates"] == Counter([*clean_ids, 1000, 1003])
    assert ids_by_stage["decontamination"] == Counter([*clean_ids, 1000])
    assert {ids_by_stage["mixing"][doc_id] for doc_id in clean_ids} == {0, 1, 2}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]
    assert {row.shard for row in docs_df.collect()} == set(range(40))
    assert as_multiset(corpus_pipeline.run(spark, corpus).collect()) == as_multiset(
        docs_df.collect()
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stage_preserves_edge_case_rows_and_colliding_columns(spark, corpus, name):
    good_text = good_line(random.Random(3))
    colliding_columns = {
        column: lit("mine")
        for column in ("score", "n_hit", "row", "copies", "size", "document")
    }
    docs_df = table(
        spark,
        "documents",
        [(None, text, None) for text in (*EDGE_CASE_TEXTS, good_text, good_text)],
    ).withColumns(colliding_columns)
    output_rows = (
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus)
        .select(docs_df.columns)
        .collect()
    )
    assert set(output_rows) <= set(docs_df.collect())
    text_counts = Counter(row.text for row in output_rows)
    expected = {
        "quality": [(0, 2)],
        "near_duplicates": [(1, 1)],
        "mixing": [(1, 2), (1, 4), (2, 2), (2, 4)],
    }
    assert (text_counts[None], text_counts[good_text]) in expected.get(name, [(1, 2)])


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
