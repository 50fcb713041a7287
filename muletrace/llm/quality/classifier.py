"""Train the line quality classifier on a bounded sample of labelled documents and use it to score a corpus."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, xxhash64

from muletrace.llm.arrays import list_sums, lengths_to_offsets, parent_indices
from muletrace.llm.frames import create_local_df, hint_lookup_join
from muletrace.llm.quality.crf import ChainIndex, LineCrf
from muletrace.llm.quality.features import (
    NUM_SHAPE_FEATURES,
    LineFeatures,
    extract_line_features,
)
from muletrace.llm.texts import with_arrow_columns, list_column
from muletrace.operators.relational import top_n_per_group
from muletrace.sources.scratch import materialize, scratch_scope

GOOD_SCORE = 0.7
_FEATURES_SCHEMA = "lengths array<long>, shapes array<double>, words_per_line array<long>, word_buckets array<short>"


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. Its weights have a fixed size of about 260 kB and are serialized with the tasks."""

    crf: LineCrf

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``line_scores`` and ``score`` columns, computed only from each row's full ``text``.

        ``line_scores`` holds the probability that each non-blank line is good. ``score`` is the mean of those
        probabilities, weighted by line length in code points.

        Null, empty or blank text has no such lines and scores 0. Rows are scored independently, so duplicates
        get the same score, and empty input gives empty output. Other columns pass through unless an output
        column has the same name.
        """
        return with_arrow_columns(
            docs, self._scores, "score double, line_scores array<double>", "text"
        )

    def keep_good(self, docs: DataFrame, threshold: float = GOOD_SCORE) -> DataFrame:
        """Filter to rows whose ``score`` is at least ``threshold``, leaving all columns unchanged."""
        nested_df = docs.select("text", struct("*").alias("document"))
        scored_df = with_arrow_columns(nested_df, self._scores, "score double", "text")
        return scored_df.filter(col("score") >= threshold).select("document.*")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights to a new Parquet table."""
        create_local_df(
            spark, [(self.crf.weights,)], "weights array<double>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a model written by ``save``."""
        return cls(LineCrf(np.array(spark.read.parquet(path).first().weights)))

    def _scores(self, column: pa.Array) -> dict[str, object]:
        lines = extract_line_features(column)
        line_scores = self.crf.marginals(lines, ChainIndex(lines.lines_per_text))
        doc_indices = parent_indices(lines.lines_per_text)
        offsets = lengths_to_offsets(lines.lines_per_text)
        doc_lengths = np.maximum(list_sums(lines.lengths, offsets), 1)
        score = (
            np.bincount(doc_indices, line_scores * lines.lengths, len(column))
            / doc_lengths
        )
        return {"score": score, "line_scores": list_column(offsets, line_scores)}


@scratch_scope()
def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 150_000,
    max_words: int = 4_000_000,
    penalty: float = 0.1,
    max_steps: int = 200,
) -> QualityModel:
    """Train on ``docs`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Whole documents are sampled in order of their hashed id, up to ``max_documents``, ``max_lines`` and
    ``max_words``. Only the sample's features are collected to the driver. Each line inherits its document's
    label. Documents are chained in pairs so that the model also sees label transitions within a chain.

    Labels with a null id or a value other than 0 or 1 are ignored, and conflicting labels resolve to 0. Documents
    are deduplicated by id, keeping the text that sorts first. A document that exceeds a limit on its own is
    skipped. With no labelled lines, every non-blank text gets the same passing score. Other columns are not read.
    """
    valid_labels_df = (
        labels.filter(col("quality").cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("good"))
    )
    sort_keys = xxhash64("doc_id"), col("doc_id")
    candidates_df = (
        valid_labels_df.join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(*sort_keys)
        .limit(max_documents)
    )
    texts_df = docs.select("doc_id", "text").join(
        hint_lookup_join(candidates_df, max_documents), "doc_id"
    )
    texts_df = top_n_per_group(texts_df.filter("text != ''"), ["doc_id"], ["text"], 1)
    features_df = materialize(
        with_arrow_columns(texts_df, _extract_features, _FEATURES_SCHEMA, "text").drop(
            "text"
        ),
        "labelled-lines",
    )

    sizes_df = features_df.select(
        "doc_id", size("lengths").alias("lines"), size("word_buckets").alias("words")
    )
    within_bounds = (col("lines") <= max_lines) & (col("words") <= max_words)
    running_totals = {
        name: F.sum(name).over(Window.orderBy(*sort_keys))
        for name in ("lines", "words")
    }
    sample_ids_df = (
        sizes_df.filter(within_bounds)
        .withColumns(running_totals)
        .filter(within_bounds)
        .select("doc_id")
    )
    sample_df = features_df.join(
        hint_lookup_join(sample_ids_df, max_documents), "doc_id"
    ).withColumn("order", sort_keys[0])
    return _fit(
        sample_df.toArrow().sort_by([("order", "ascending"), ("doc_id", "ascending")]),
        penalty,
        max_steps,
    )


def _extract_features(column: pa.Array) -> dict[str, pa.Array]:
    lines = extract_line_features(column)
    offsets = lengths_to_offsets(lines.lines_per_text)
    return {
        "lengths": list_column(offsets, lines.lengths),
        "shapes": list_column(offsets * NUM_SHAPE_FEATURES, lines.shapes.ravel()),
        "words_per_line": list_column(offsets, lines.words_per_line),
        "word_buckets": list_column(
            lengths_to_offsets(lines.words_per_line)[offsets], lines.word_buckets
        ),
    }


def _fit(sample: pa.Table, penalty: float, max_steps: int) -> QualityModel:
    def flatten_column(name: str) -> np.ndarray:
        return pc.list_flatten(sample[name]).to_numpy()

    line_counts = pc.list_value_length(sample["lengths"]).to_numpy()
    shapes = flatten_column("shapes").reshape(-1, NUM_SHAPE_FEATURES)
    buckets = flatten_column("word_buckets").astype(np.intp)
    lines = LineFeatures(
        line_counts,
        flatten_column("lengths"),
        shapes,
        flatten_column("words_per_line"),
        buckets,
    )
    paired_chains = ChainIndex(
        np.add.reduceat(line_counts, np.arange(0, len(line_counts), 2))
    )
    line_labels = np.repeat(sample["good"].to_numpy().astype(np.int64), line_counts)
    return QualityModel(
        LineCrf.fit(lines, paired_chains, line_labels, penalty, max_steps)
    )
