"""Cluster near-duplicate documents with a Jaccard similarity self-join.

Identical shingle sets are deduplicated first, so exact duplicates add no comparisons. Sets that provably have no
match are pruned. The token-group matrix finds links (pairs that meet the threshold) among the rest, and their
connected components form the clusters. Results are exact, apart from 64-bit shingle hash collisions.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode_outer,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    xxhash64,
)

from muletrace.graph.components import connected_components
from muletrace.llm.arrays import lengths_to_offsets
from muletrace.llm.frames import hint_lookup_join
from muletrace.llm.jaccard.families import find_connecting_links
from muletrace.llm.jaccard.matrix import assign_groups, find_links, pack_groups
from muletrace.llm.jaccard.shingles import ShingleSets, Similarity
from muletrace.llm.texts import with_arrow_columns, list_column
from muletrace.operators.relational import skew_join, top_n_per_group
from muletrace.sources.scratch import materialize, materialize_with_count, release

MAX_GROUP_MEMBERS = 1024
MAX_GROUP_TOKENS = 1 << 18
_SUMMARY_SCHEMA = "fingerprint binary, n_shingles long, anchors array<long>"
# Extra percentage of the hash range sampled for unique tokens, beyond the percentage a linked set may leave unmatched.
_EXTRA_PERCENT = 20


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    group_members: int = MAX_GROUP_MEMBERS,
    group_tokens: int = MAX_GROUP_TOKENS,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate cluster.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row. ``n_links`` is the
    number of other rows it matches, and ``component_id`` is the smallest ``doc_id`` in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. Each text is represented by its distinct shingles,
    or by its whole word sequence if it is shorter than one shingle. ``group_members`` and ``group_tokens`` bound
    task memory and do not affect the result.

    Null or blank text has an empty set and matches nothing. The threshold is inclusive. Duplicate rows match
    each other, but sharing an id alone is not a match. ``component_id`` is null only if every id in the cluster
    is null. Empty input gives empty output, and other columns are not read.
    """
    clustered = _cluster_documents(
        docs, similarity, group_members, group_tokens, find_links
    )
    return clustered.select(
        "row.doc_id",
        "n_shingles",
        col("leader.doc_id").alias("component_id"),
        "n_links",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    group_members: int = MAX_GROUP_MEMBERS,
    group_tokens: int = MAX_GROUP_TOKENS,
) -> DataFrame:
    """Keep one row per ``near_duplicate_classes`` cluster, with all its columns unchanged.

    The row with the smallest ``doc_id`` is kept, with ties broken by a content hash. Texts without words are
    singleton clusters, so they are all kept. Link counts are not needed, so sets that are already connected
    are not compared.
    """
    linked = _cluster_documents(
        docs, similarity, group_members, group_tokens, find_connecting_links
    ).filter("n_links > 0")
    leader_flags, flag_count = materialize_with_count(
        linked.select("row", expr("row = leader AS leads")).distinct(), "linked-rows"
    )
    keyed_docs = docs.select(_row_key(), struct("*").alias("document"))
    flagged_docs = keyed_docs.join(
        hint_lookup_join(leader_flags, flag_count), "row", "left"
    )
    leaders = top_n_per_group(
        flagged_docs.filter("leads"),
        ["row"],
        [xxhash64(col("document").cast("string"))],
        1,
    )
    return (
        flagged_docs.filter("leads IS NULL").unionByName(leaders).select("document.*")
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids and sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    ).alias("row")


def _cluster_documents(
    docs: DataFrame,
    similarity: Similarity,
    group_members: int,
    group_tokens: int,
    search_fn: Callable[[DataFrame, Similarity], DataFrame],
) -> DataFrame:
    """Return each ``row`` key with its ``n_shingles``, its cluster's ``leader`` and the ``n_links`` found by ``search_fn``."""
    texts = docs.select(_row_key(), col("text").cast("string"))
    rows = materialize(
        with_arrow_columns(
            texts, partial(_summarize, similarity), _SUMMARY_SCHEMA, "text"
        ).drop("text"),
        "set-of-row",
    )
    distinct_sets = rows.filter("n_shingles > 0").groupBy(
        "fingerprint", col("n_shingles").alias("size"), "anchors"
    )
    distinct_sets = distinct_sets.agg(
        count("*").alias("copies"), F.min("row").alias("row")
    )
    sets = _flag_isolated_sets(distinct_sets, texts, similarity).filter(
        "copies > 1 OR NOT loner"
    )
    sets, set_count = materialize_with_count(
        sets.withColumn("set_id", monotonically_increasing_id()), "sets"
    )

    candidates = sets.filter("NOT loner")
    assigned = candidates.join(
        assign_groups(candidates, group_members, group_tokens), "set_id"
    )
    candidate_texts = texts.join(
        hint_lookup_join(
            assigned.select("row", "set_id", "copies", "group_id"), set_count
        ),
        "row",
    )
    groups = pack_groups(
        top_n_per_group(candidate_texts, ["set_id"], ["copies"], 1), similarity
    )
    links = materialize(search_fn(groups, similarity), "set-links")
    release(groups)

    edges = links.selectExpr("set_id AS src", "root AS dst")
    components = connected_components(
        sets.selectExpr("set_id AS node"), edges
    ).withColumnRenamed("node", "set_id")
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    members = sets.join(components, "set_id").join(link_counts, "set_id", "left")
    members = members.selectExpr(
        "fingerprint", "row", "component", "copies - 1 + coalesce(links, 0) AS n_links"
    )
    members = materialize(members, "class-members")
    leaders = members.groupBy("component").agg(F.min("row").alias("leader"))
    clusters = skew_join(members.drop("row"), leaders, "component")
    return skew_join(rows, clusters, "fingerprint", "left").selectExpr(
        "row",
        "n_shingles",
        "coalesce(leader, row) AS leader",
        "coalesce(n_links, 0) AS n_links",
    )


def _flag_isolated_sets(
    sets: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Add a ``loner`` flag for sets that cannot meet the threshold because too many of their tokens are unique to them.

    Unique tokens are counted across all texts, but only within part of the hash range. This lower bound is
    enough to prune most sets and shuffles far less data. The remaining sets go on to the exact search.
    """
    sampled = with_arrow_columns(
        texts.select("text"),
        partial(_sample_tokens, similarity),
        "holder long, tokens array<long>",
        "text",
    )
    by_token = sampled.select("holder", explode_outer("tokens").alias("token")).groupBy(
        "token"
    )
    token_owners = by_token.agg(
        F.min("holder").alias("holder"), F.max("holder").alias("last")
    )
    unique_counts = (
        token_owners.filter("holder = last")
        .groupBy("holder")
        .agg(count("token").alias("private"))
    )

    fingerprint_prefix = conv(F.hex(substring("fingerprint", 1, 8)), 16, -10).cast(
        "long"
    )
    sets_with_counts = sets.withColumn("holder", fingerprint_prefix).join(
        unique_counts, "holder", "left"
    )
    # The holder key is only the first 64 bits of a fingerprint. If two sets collide, the count is invalid for both.
    no_collision = count("*").over(Window.partitionBy("holder")) == 1
    exceeds_unique_limit = 100 * coalesce("private", lit(0)) > (
        100 - similarity.percent
    ) * col("size")
    return sets_with_counts.select(
        *sets.columns, (no_collision & exceeds_unique_limit).alias("loner")
    )


def _summarize(similarity: Similarity, column: pa.Array) -> dict[str, object]:
    sets = ShingleSets(column, similarity.words)
    return {
        "fingerprint": sets.fingerprints(),
        "n_shingles": np.diff(sets.offsets),
        "anchors": list(sets.anchors()),
    }


def _sample_tokens(similarity: Similarity, column: pa.Array) -> dict[str, object]:
    sets = ShingleSets(column, similarity.words)
    sample_mask = (
        sets.tokens.view(np.uint64) >> 32
    ) * 100 >> 32 < 100 - similarity.percent + _EXTRA_PERCENT
    return {
        "holder": [
            int.from_bytes(fingerprint[:8], signed=True)
            for fingerprint in sets.fingerprints()
        ],
        "tokens": list_column(
            lengths_to_offsets(sample_mask)[sets.offsets], sets.tokens[sample_mask]
        ),
    }
