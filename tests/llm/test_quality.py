import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from muletrace.llm import queries
from muletrace.llm.quality import (
    GOOD_SCORE,
    QualityModel,
    classifier,
    fit_quality_model,
)
from muletrace.llm.quality.crf import ChainIndex, LineCrf
from muletrace.llm.quality.features import extract_line_features
from muletrace.llm.recipe import read_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    collect_sorted,
    random_words,
    table,
    write_corpus,
)


def good_line(rng):
    return " ".join(random_words(rng, rng.randrange(5, 40))).capitalize() + "."


def bad_line(rng):
    """Generate a synthetic line of deliberately corrupted text."""
    return " ".join(word + "$$$" for word in random_words(rng, rng.randrange(5, 40)))


def generate_labeled_rows(count=200):
    rng = random.Random(1)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(count)]
    texts = [
        "\n".join((bad_line, good_line)[label](rng) for _ in range(rng.randrange(1, 9)))
        for _, label in labels
    ]
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)], labels


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = generate_labeled_rows()
    return fit_quality_model(
        table(spark, "documents", docs), table(spark, "labels", labels)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    lengths = np.array([1, 7, 0, 2, 9])
    log_odds = rng.normal(0, 3, lengths.sum())
    transitions = rng.normal(0, 2, (2, 2))
    joint, log_partition = ChainIndex(lengths).forward_backward(log_odds, transitions)
    expected_marginals, expected_log_partition = [], 0
    for chain in np.split(log_odds, np.cumsum(lengths)[:-1]):
        label_paths = np.array(list(product((0, 1), repeat=len(chain))))
        weights = np.exp(
            [
                chain @ path + sum(transitions[pair] for pair in pairwise(path))
                for path in label_paths
            ]
        )
        expected_marginals.extend(weights @ label_paths / weights.sum())
        expected_log_partition += np.log(weights.sum())
    assert joint[:, 1].sum(axis=0) == pytest.approx(expected_marginals)
    assert log_partition == pytest.approx(expected_log_partition)


def test_gradient_matches_finite_differences(model):
    line_features = extract_line_features(
        pa.array([text for _, text, _ in generate_labeled_rows(10)[0]])
    )
    rng = np.random.default_rng(2)
    chains = ChainIndex(line_features.lines_per_text)
    labels = rng.integers(0, 2, len(line_features.lengths))
    weights, direction = rng.normal(0, 0.3, (2, len(model.crf.weights)))
    loss_plus, loss_minus = (
        LineCrf(weights + step * direction).loss(line_features, chains, labels)[0]
        for step in (1e-6, -1e-6)
    )
    assert LineCrf(weights).loss(line_features, chains, labels)[
        1
    ] @ direction == pytest.approx((loss_plus - loss_minus) / 2e-6, rel=1e-5)


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    rows = (
        queries.line_quality(spark, sample_data)
        .join(read_table(spark, sample_data, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_scores_ignore_held_out_labels_sources_and_row_order(spark, tmp_path):
    docs, labels = generate_labeled_rows()
    flipped_labels = [
        (n, label ^ (zlib.crc32(str(n).encode()) % 4 == 2)) for n, label in labels
    ]
    baseline_dir = write_corpus(tmp_path / "plain", documents=docs, labels=labels)
    modified_dir = write_corpus(
        tmp_path / "other",
        documents=[(n, text, None) for n, text, _ in docs[::-1]],
        labels=flipped_labels,
    )
    assert collect_sorted(queries.line_quality(spark, baseline_dir)) == collect_sorted(
        queries.line_quality(spark, modified_dir)
    )


def test_lines_are_scored_and_weighted_by_length(spark, model):
    rng = random.Random(2)
    lines = [generate_line(rng) for generate_line in [good_line] * 4 + [bad_line] * 4]
    row = model.score(create_documents_df(spark, ["\n\n".join(lines)])).first()
    assert min(row.line_scores[:3]) > 0.9 > 0.1 > max(row.line_scores[5:])
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=[len(line) for line in lines])
    )


def test_short_clean_text_is_not_rejected_when_truncated(spark, model):
    rng = random.Random(5)
    truncated_texts = [good_line(rng)[3:-2] for _ in range(50)]
    assert model.keep_good(create_documents_df(spark, truncated_texts)).count() == len(
        truncated_texts
    )


def test_scores_edge_case_and_very_long_texts(spark, model):
    rng = random.Random(3)
    long_texts = [
        "\n".join(generate_line(rng) for _ in range(20_000))
        for generate_line in (good_line, bad_line)
    ]
    scores = [
        row.score
        for row in collect_sorted(
            model.score(create_documents_df(spark, EDGE_CASE_TEXTS + long_texts)).drop(
                "text"
            )
        )
    ]
    assert scores[:3] == [0, 0, 0]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[-2] > 0.99 > 0.01 > scores[-1]


def test_filtering_with_reloaded_model_preserves_duplicates_and_colliding_columns(
    spark, model, tmp_path
):
    rng = random.Random(4)
    good_row = (None, good_line(rng), None)
    docs_df = table(
        spark, "documents", [good_row, good_row, (1, bad_line(rng), "web")]
    ).withColumn("score", lit("mine"))
    model.save(spark, str(tmp_path / "model"))
    assert (
        QualityModel.load(spark, str(tmp_path / "model")).keep_good(docs_df).collect()
        == [(*good_row, "mine")] * 2
    )
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_model_without_valid_labels_accepts_any_document_with_words(spark):
    docs_df = create_documents_df(
        spark, ["Some words.", "More words.\nAnd more.", None]
    )
    fitted_model = fit_quality_model(
        docs_df, table(spark, "labels", [(0, None), (1, 7), (2, 0), (None, 0), (9, 0)])
    )
    assert [
        row.score >= GOOD_SCORE for row in collect_sorted(fitted_model.score(docs_df))
    ] == [True, True, False]


@pytest.mark.parametrize(
    ("bound", "sampled"),
    [({"max_documents": 7}, 7), ({"max_lines": 11}, 5), ({"max_words": 9}, 3)],
)
def test_training_sample_respects_each_limit_with_duplicate_ids(
    spark, monkeypatch, bound, sampled
):
    monkeypatch.setattr(
        classifier, "_fit", lambda sample, *_: sample["good"].to_pylist()
    )
    docs_df = table(
        spark, "documents", [(n, "two lines\nhere", None) for n in range(50)] * 2
    )
    labels_df = table(spark, "labels", list(product(range(60), (0, 1))))
    assert fit_quality_model(docs_df, labels_df, **bound) == [0] * sampled
