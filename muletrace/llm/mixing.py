"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document has a deterministic sampling hash, ``draw``. A source meets its token target with zero or more full
epochs, plus one extra copy of the documents whose hash is below a threshold. The threshold comes from a histogram
of token counts by source and hash prefix. Only the bucket where the target is reached is subdivided by the next
bits, until it contains a single hash. This avoids sorting documents and spreads a skewed source across buckets.
A smaller budget has lower thresholds, so its mix is a subset of every larger one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from muletrace.operators.relational import skew_join, union_all, with_global_row_number
from muletrace.sources.scratch import materialize, materialize_with_metrics

_DRAW_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weights`` round-robin to distinct sources in code point order, nulls last."""
    ranked = with_global_row_number(
        sources.select("source"), [col("source").asc_nulls_last()], "rank"
    )
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked.select(
        "source", weight_array[(col("rank") - 1) % len(weights)].alias("weight")
    )


class SourceMixer:
    """Plans and samples weighted mixes of ``docs`` (``doc_id``, ``text``, ``source``), computing sizes only once.

    ``size`` is a row's token count and defaults to the word count of ``text``. The sampling hash depends only on
    ``seed``, ``doc_id`` and ``text``, so results are deterministic regardless of partitioning.

    A null source is treated as a separate source. Null or empty text has size 0 and does not count toward a
    target. Rows with the same ``doc_id`` and ``text``, including nulls, all count and are sampled together. Empty
    input gives empty results. Other columns are not read, regardless of their names.
    """

    def __init__(
        self, docs: DataFrame, size: Column | None = None, seed: int = 0
    ) -> None:
        size = (
            word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
        )
        sample_hash = shiftrightunsigned(
            xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS
        ).alias("draw")
        self._docs = docs.select(
            _source_key(), sample_hash, struct("*").alias("document")
        )
        self._sized = materialize(
            docs.select("doc_id", _source_key(), sample_hash, size.alias("size")),
            "mix-sizes",
        )
        totals = self._sized.groupBy("key").agg(F.sum("size").alias("source_size"))
        self._totals = materialize(totals, "mix-sources")

    @property
    def sources(self) -> DataFrame:
        """Each ``source`` with its total token count, ``source_size``."""
        return self._totals.select("key.source", "source_size")

    def plan(
        self, weights: DataFrame, shares: Sequence[float], max_epochs: float
    ) -> DataFrame:
        """Build a sampling plan with one row per source and budget.

        The columns are ``source``, ``share``, ``source_size``, ``target``, ``epochs`` and ``threshold``.

        Each budget is a share of the total token count, split by ``weights`` (``source``, ``weight``). A target is
        capped at ``max_epochs`` times its source's size, and the excess is redistributed to the other sources.
        Sources without a positive weight get no tokens, and duplicate weight entries are summed. A source's sample
        differs from its target by at most half the size of the boundary document, which is included on a tie.
        """
        source_weights = weights.groupBy(_source_key()).agg(
            F.sum("weight").cast("double").alias("weight")
        )
        weighted = self._totals.join(source_weights, "key", "left").withColumns(
            {
                "weight": greatest("weight", lit(0.0)),
                "limit": col("source_size") * float(max_epochs),
            }
        )
        weighted = materialize(weighted, "mix-weights")
        epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
        targets = union_all(
            _allocate_token_targets(weighted, share) for share in set(shares)
        ).withColumn("epochs", epochs)
        plan_df = targets.join(
            self._thresholds(targets), ["key", "share"], "left"
        ).fillna(0, ["threshold"])
        columns = "key.source", "share", "source_size", "target", "epochs", "threshold"
        return materialize(plan_df.select(*columns), "mix-plan")

    def allocation(self, plan: DataFrame) -> DataFrame:
        """Return one row per document and budget in ``plan``, with its sampled ``copies`` and token count (``taken``)."""
        return _with_copies(self._sized, plan).selectExpr(
            "doc_id",
            "source",
            "share",
            "draw",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )

    def mix(self, plan: DataFrame, share: float) -> DataFrame:
        """Return the sampled documents for one budget in ``plan``, with all their columns and one row per copy."""
        allocated = _with_copies(self._docs, plan.filter(col("share") == share))
        copies = explode(array_repeat(lit(True), col("copies").cast("int")))
        return allocated.select("document", copies).select("document.*")

    def _thresholds(self, targets: DataFrame) -> DataFrame:
        """Find the hash threshold for each target's final partial epoch by refining the histogram level by level."""
        remaining_tokens = least(
            expr("target - epochs * source_size"), col("source_size")
        )
        pending = targets.select(
            "key",
            "share",
            remaining_tokens.alias("missing"),
            lit(0).cast("long").alias("parent"),
        )
        rows, resolved = self._sized.filter("size > 0"), []
        for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
            boundaries, metrics = materialize_with_metrics(
                _find_boundary_buckets(rows, pending, shift),
                "mix-boundaries",
                crowded=expr("count_if(lowest < highest)"),
            )
            threshold = "IF(2 * missing >= tokens, lowest + 1, lowest) AS threshold"
            resolved.append(
                boundaries.filter("lowest = highest").selectExpr(
                    "key", "share", threshold
                )
            )
            if not metrics["crowded"]:
                break
            pending = boundaries.filter("lowest < highest").selectExpr(
                "key", "share", "missing", "bucket AS parent"
            )
            bucketed = rows.withColumn("parent", shiftright("draw", shift))
            rows = materialize(
                bucketed.join(pending, ["key", "parent"], "left_semi"),
                "mix-boundary-rows",
            )
        return union_all(resolved)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _allocate_token_targets(sources: DataFrame, share: float) -> DataFrame:
    """Allocate the budget by water-filling: raise the tokens per unit of weight until uncapped sources absorb the rest."""
    tokens_per_weight, capped_count = 0.0, -1
    while True:
        is_capped = col("weight") * tokens_per_weight >= col("limit")
        has_weight = col("weight") > 0
        stats = sources.agg(
            count_if(has_weight & is_capped).alias("stopped"),
            (
                F.sum("source_size") * share
                - F.sum(when(has_weight & is_capped, col("limit")).otherwise(0))
            ).alias("rest"),
            F.sum(when(has_weight & ~is_capped, col("weight"))).alias("weight"),
        ).first()
        if stats.stopped <= capped_count:
            break
        tokens_per_weight = stats.rest / stats.weight if stats.weight else math.inf
        capped_count = stats.stopped
    target = when(
        has_weight, least("limit", col("weight") * tokens_per_weight)
    ).otherwise(0.0)
    return sources.select(
        "key", lit(float(share)).alias("share"), "source_size", target.alias("target")
    )


def _find_boundary_buckets(df: DataFrame, pending: DataFrame, shift: int) -> DataFrame:
    """For each pending target, find the bucket under ``parent`` where the cumulative token count reaches ``missing``."""
    histogram = df.groupBy("key", shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("tokens"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    buckets = histogram.withColumn("parent", shiftright("bucket", _BUCKET_BITS)).join(
        pending, ["key", "parent"]
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("key", "share").orderBy("bucket")
    ) - col("tokens")
    return buckets.withColumn("missing", col("missing") - preceding_tokens).filter(
        "missing > 0 AND missing <= tokens"
    )


def _with_copies(df: DataFrame, plan: DataFrame) -> DataFrame:
    joined = skew_join(df, plan.select("*", _source_key()), "key")
    return joined.withColumn("copies", expr("epochs + IF(draw < threshold, 1, 0)"))
