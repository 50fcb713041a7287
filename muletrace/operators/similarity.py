"""Find similar accounts by the Jaccard similarity of their receiver sets.

The search is exact, but uses prefix filtering to avoid comparing all customers of a popular merchant. Each
set is sorted by ascending receiver frequency, so two similar sets must share a receiver in their *prefixes*
(Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", 2007). Every pair falls into exactly one
of three cases:

* The sets share a rare receiver. Only the few senders of that receiver are compared.
* The sets share only popular receivers. Candidates with the same size and overlap have the same score, so
  only the lowest ids can reach the top k and the rest are pruned. Sets with too many popular receivers to
  enumerate every subset (*wide* sets) are joined on pairs of receivers instead.
* One set is too large to pack into a single row. These pairs are matched and scored using joins only.

Before two packed sets are intersected, a 64-bit bitmap of each prunes nearly all dissimilar pairs
(Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins with bitwise operations").
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    col,
    collect_list,
    collect_set,
    count_if,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from muletrace.operators.buckets import partition_by_key, stored_by
from muletrace.operators.relational import (
    KEY_BUCKETS,
    grid_join,
    is_hot_bucket,
    key_bucket,
    bloom_filter,
    hint_join_by_size,
    skew_join,
    get_task_count,
    top_n_per_group,
    union_all,
)
from muletrace.rules import SPECIFIED_RULES, SimilarityRule
from muletrace.sources.scratch import (
    interim_scope,
    materialize,
    materialize_with_metrics,
    release,
)

# Prevents floating-point error in a product such as 0.4 * 15 from rounding it up to the next integer.
_EPSILON = 1e-9
_SET_COLUMNS = ["account_id", "size", "receivers", "bitmap"]
_PAIR_COLUMNS = ["account_id", "other_account_id", "size", "other_size"]


@dataclass(frozen=True)
class SearchTuning:
    """Thresholds for choosing a search strategy. They affect performance only, not the result.

    A receiver with up to ``rare_senders`` senders is rare. A set with up to ``subset_receivers`` popular
    receivers is matched by enumerating their subsets. A set with up to ``packed_receivers`` receivers is
    packed into a single row.
    """

    rare_senders: int = 100
    subset_receivers: int = 8
    packed_receivers: int = 256


@dataclass(frozen=True)
class ReceiverSets:
    """The receiver sets of the accounts eligible for a similarity search.

    ``packed`` has one row per set within the packing limit: its ``size``, its ``receivers`` that have more
    than one sender (as numeric ids in ascending frequency order), their ``bitmap`` and the ``rare`` count.
    ``has_wide_sets`` is true if any packed set has too many popular receivers to enumerate every subset.

    ``entries`` has one row per account and receiver, with the set's ``size`` and the receiver's number of
    ``senders``. It is populated only if a set above the packing limit could have a match, and only for sets
    large enough to be in such a pair. If ``buckets`` is nonzero, the packed sets are bucketed by account.
    """

    packed: DataFrame
    has_wide_sets: bool
    entries: DataFrame | None
    rule: SimilarityRule
    tuning: SearchTuning
    buckets: int = 0

    @property
    def has_large_pairs(self) -> bool:
        """Whether the search must also cover sets above the packing limit."""
        return self.entries is not None

    def only(self, accounts: DataFrame) -> ReceiverSets:
        """Return only the sets belonging to ``accounts``."""
        return self._filtered(accounts, "left_semi")

    def without(self, accounts: DataFrame) -> ReceiverSets:
        """Return all sets except those belonging to ``accounts``."""
        return self._filtered(accounts, "left_anti")

    def _filtered(self, accounts: DataFrame, how: str) -> ReceiverSets:
        ids = accounts.select("account_id")
        entries = (
            skew_join(self.entries, ids, "account_id", how)
            if self.has_large_pairs
            else None
        )
        return replace(
            self, packed=self.packed.join(ids, "account_id", how), entries=entries
        )


def receiver_sets(
    tx: DataFrame,
    rule: SimilarityRule = SPECIFIED_RULES.similarity,
    tuning: SearchTuning = SearchTuning(),
    degrees: DataFrame | None = None,
    buckets: int = 0,
) -> ReceiverSets:
    """Build and materialize the receiver set of every sender with enough receivers.

    Pass the precomputed account ``degrees`` of ``tx`` to avoid recounting each sender's transactions.
    """
    if degrees is None:
        degrees = tx.groupBy(col("name_orig").alias("account_id")).agg(
            F.count("*").alias("out_degree")
        )
    edges = tx.selectExpr("name_orig AS account_id", "name_dest AS receiver")
    # Only a sender with many transactions can have a large set.
    frequent_senders = (
        degrees.selectExpr("account_id", "out_degree AS size")
        .filter(_is_near_packing_limit(rule, tuning))
        .drop("size")
    )
    sizes = (
        bloom_filter(edges, frequent_senders, "account_id")
        .distinct()
        .groupBy("account_id")
        .agg(F.count("*").alias("size"))
    )
    is_eligible = col("size") >= rule.min_receivers
    is_oversized = col("size") > tuning.packed_receivers
    large_sets, metrics = materialize_with_metrics(
        sizes.filter(is_eligible & _is_near_packing_limit(rule, tuning)),
        "large-sets",
        # Safe to collect: sizes that sum to n have at most sqrt(2n) distinct values.
        sizes=collect_set("size"),
        large_sets=count_if(is_oversized),
        sets=F.count("*"),
    )
    oversized_ids = hint_join_by_size(
        large_sets.filter(is_oversized).select("account_id"), metrics["large_sets"]
    )
    is_shared = col("senders") > 1
    aggregations = (
        F.count("*").alias("size"),
        sort_array(
            collect_list(when(is_shared, struct("senders", "receiver")))
        ).receiver.alias("receivers"),
        count_if(is_shared & (col("senders") <= tuning.rare_senders)).alias("rare"),
        bit_xor(when(is_shared, expr("shiftleft(1L, pmod(hash(receiver), 64))"))).alias(
            "bitmap"
        ),
    )
    with interim_scope() as retain:
        edges, entries = _encode_receivers(edges, buckets), None
        if _can_match_large_sets(metrics["sizes"], metrics["large_sets"], rule, tuning):
            edges = materialize(edges, "receivers")
            entries = skew_join(
                edges.filter("senders > 0"),
                hint_join_by_size(large_sets, metrics["sets"]),
                "account_id",
            )
            entries = retain(materialize, entries, "large-set-receivers")
        # Partition first: partially aggregated lists save nothing and cost more to shuffle than plain rows.
        packed = (
            partition_by_key(
                skew_join(edges, oversized_ids, "account_id", "left_anti"),
                "account_id",
                buckets,
            )
            .groupBy("account_id")
            .agg(*aggregations)
            .filter(is_eligible & (F.size("receivers") >= _min_overlap(rule)))
        )
        packed = retain(stored_by, packed, "receiver-sets", "account_id", buckets)
    release(large_sets)
    is_wide = (_popular_count() > tuning.subset_receivers) & (
        _popular_count() >= _min_overlap(rule)
    )
    return ReceiverSets(
        packed, not packed.filter(is_wide).isEmpty(), entries, rule, tuning, buckets
    )


def find_top_k_similar(queries: ReceiverSets, candidates: ReceiverSets) -> DataFrame:
    """Return the top-k most similar candidates for each query set, breaking ties by lowest id.

    Both arguments must come from the same ``receiver_sets`` call. Returns ``account_id``, ``similar_id``,
    ``shared_count``, ``score`` and ``similar_rank``.
    """
    return _search(queries, candidates, _score_all_pairs)


def find_top_k_similar_approx(sets: ReceiverSets, bucket_size: int = 256) -> DataFrame:
    """Approximate ``find_top_k_similar`` at a cost per packed set nearly independent of the sender count.

    The search is exact except where more than ``bucket_size`` candidates share a pair of popular receivers in a
    wide set. Such buckets are split recursively by MinHash, which keeps the most similar sets together
    (Bawa, Condie and Ganesan, "LSH forest", 2005). A pair can be found through any bucket its sets share.
    Scores are computed from the full sets, so there may be false negatives but no false positives.
    """
    return _search(sets, sets, partial(_score_pairs_in_split_buckets, bucket_size))


def summarize_matches(matches: DataFrame, account_column: str) -> DataFrame:
    """Aggregate ``find_top_k_similar`` results into ``match_count`` and ``best_score`` per ``account_column``."""
    return matches.groupBy(col(account_column).alias("account_id")).agg(
        F.count("*").alias("match_count"), F.max("score").alias("best_score")
    )


def _encode_receivers(edges: DataFrame, buckets: int) -> DataFrame:
    """Return distinct pairs of ``account_id`` and numeric ``receiver`` id, with the receiver's ``senders`` count.

    A single shuffle deduplicates, counts and assigns ids. Only receivers in hot buckets go through joins,
    which can split skewed keys.
    """
    is_hot = is_hot_bucket(edges, "receiver")
    bucket_window = Window.partitionBy("bucket").orderBy("receiver")
    cold_edges = edges.filter(~is_hot).select(
        key_bucket("receiver").alias("bucket"), "receiver", "account_id"
    )
    cold_edges = partition_by_key(cold_edges, "bucket", buckets).distinct()
    cold_edges = cold_edges.select(
        "account_id",
        (
            dense_rank().over(bucket_window).cast("long") * KEY_BUCKETS + col("bucket")
        ).alias("number"),
        F.count("receiver")
        .over(Window.partitionBy("bucket", "receiver"))
        .alias("senders"),
    )
    hot_edges = edges.filter(is_hot).distinct()
    # Sort so that a retried task assigns the same ids.
    sender_counts = (
        hot_edges.groupBy("receiver")
        .agg(F.count("*").alias("senders"))
        .sortWithinPartitions("receiver")
    )
    sender_counts = sender_counts.withColumn(
        "number", -1 - monotonically_increasing_id()
    )
    hot_edges = skew_join(hot_edges, sender_counts, "receiver", "left").select(
        *cold_edges.columns
    )
    return (
        cold_edges.union(hot_edges)
        .filter("account_id IS NOT NULL")
        .withColumnRenamed("number", "receiver")
    )


def _can_match_large_sets(
    sizes: list[int], oversized_count: int, rule: SimilarityRule, tuning: SearchTuning
) -> bool:
    """Check from the distinct ``sizes`` whether a set above the packing limit could match any other set."""
    if oversized_count > sum(size > tuning.packed_receivers for size in sizes):
        return True
    return any(
        b > tuning.packed_receivers and a / b >= rule.cutoff
        for a, b in pairwise(sorted(sizes))
    )


def _match_by_rare_receiver(
    queries: ReceiverSets, candidates: ReceiverSets
) -> DataFrame:
    """Find similar pairs whose least frequent shared receiver is rare."""
    rule = queries.rule
    left, right = (
        _explode_prefixes(sets.packed, rule).filter("position < rare")
        for sets in (queries, candidates)
    )
    join_fn = skew_join
    if queries.buckets:
        left = partition_by_key(left, "key", queries.buckets)
        join_fn = _join_copartitioned
        right = (
            left
            if candidates is queries
            else partition_by_key(right, "key", queries.buckets)
        )
    return _score_pairs(
        _join_and_intersect(
            left, right, ["key"], _positional_overlap_bound(), rule, join_fn
        ).filter("get(shared, 0) = key"),
        rule,
    )


def _join_copartitioned(
    left: DataFrame, right: DataFrame, on: list[str], where: Column
) -> DataFrame:
    """Sort-merge join two DataFrames already partitioned by ``on`` with ``partition_by_key``."""
    return left.join(right.hint("merge"), on).filter(where)


def _match_by_popular_subset(
    queries: ReceiverSets, candidates: ReceiverSets
) -> DataFrame:
    """Find similar pairs that share only popular receivers, where both have few enough to enumerate subsets."""
    rule = queries.rule

    def explode_subsets(sets: ReceiverSets) -> DataFrame:
        return (
            _filter_popular_sets(sets)
            .filter("NOT wide")
            .withColumn(
                "choice", expr("explode(sequence(1, shiftleft(1, size(popular)) - 1))")
            )
            .filter(bit_count("choice") >= _min_overlap(rule))
            .selectExpr(
                *_SET_COLUMNS,
                "filter(popular, (receiver, i) -> getbit(choice, i) = 1) AS key",
            )
        )

    candidate_subsets = _limit_tied_candidates(
        explode_subsets(candidates), ["key"], rule
    )
    return _score_pairs(
        _join_and_intersect(
            explode_subsets(queries), candidate_subsets, ["key"], F.size("key"), rule
        ).filter("shared = key"),
        rule,
    )


def _build_popular_pair_keys(
    queries: ReceiverSets, candidates: ReceiverSets
) -> tuple[DataFrame, DataFrame]:
    """Build query and candidate join keys for pairs with a wide set, as one row per set and ``key``.

    Such a pair shares a key whenever it shares enough popular receivers. Receivers are hashed into fewer
    classes than the query's minimum overlap, so by the pigeonhole principle two of the first shared receivers
    fall into the same class. Only pairs within a class become keys, so the key count is linear in set size.
    The class count is a power of two, and candidates emit keys for every class count a query could use.
    """
    rule = queries.rule
    min_overlap = _min_overlap(queries.rule)

    def get_tier(overlap: Column) -> Column:
        return when(overlap > 1, length(F.bin(overlap - 1))).otherwise(0)

    def explode_pair_keys(sets: DataFrame) -> DataFrame:
        class_count = expr("shiftleft(1, tier) div 2")
        prefix = F.slice(
            "popular",
            1,
            (F.size("popular") - greatest(min_overlap - class_count - 1, lit(0))).cast(
                "int"
            ),
        )
        exploded = sets.withColumns({"classes": class_count, "early": prefix}).select(
            "*", posexplode("early")
        )
        # If a single shared receiver can be enough, there are no classes and each receiver is its own key.
        pairs = exploded.withColumn(
            "second", expr("explode(IF(classes = 0, array(col), slice(early, 1, pos)))")
        )
        same_class_pairs = pairs.filter(
            "IF(classes = 0, true, pmod(hash(col), classes) = pmod(hash(second), classes))"
        )
        return same_class_pairs.select(
            *_SET_COLUMNS,
            "rare",
            xxhash64("wide", "tier", "col", "second").alias("key"),
        )

    target_is_wide = expr("explode(IF(wide, array(true, false), array(true)))")
    query_sets = (
        _filter_popular_sets(queries)
        .withColumn("wide", target_is_wide)
        .withColumn("tier", get_tier(min_overlap))
    )
    candidate_sets = _limit_tied_candidates(
        _filter_popular_sets(candidates), ["popular"], rule
    ).repartition(get_task_count(query_sets))
    tiers = sequence(
        get_tier(_min_overlap(rule, size=min_overlap)), get_tier(_popular_count())
    )
    return explode_pair_keys(query_sets), explode_pair_keys(
        candidate_sets.withColumn("tier", explode(tiers))
    )


def _score_all_pairs(
    ours: DataFrame, theirs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Score queries (``ours``) against candidates (``theirs``) by ``key``. A pair may repeat across keys."""
    return _score_pairs(
        _join_and_intersect(ours, theirs, ["key"], _min_set_size(), rule, grid_join),
        rule,
    )


def _score_pairs_in_split_buckets(
    bucket_size: int, ours: DataFrame, theirs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Run ``_score_all_pairs`` on about ``bucket_size`` candidates per key, rehashing the overflow to finer keys."""
    query_levels = [materialize(ours, "seeker-keys")]
    candidate_levels = []
    for depth in count():
        matched = skew_join(
            theirs, query_levels[-1].select("key").distinct(), "key", "left_semi"
        )
        with_counts = skew_join(matched, matched.groupBy("key").count(), "key")
        is_sampled = pmod(xxhash64("key", "account_id"), "count") < bucket_size
        theirs, metrics = materialize_with_metrics(
            with_counts.select(*ours.columns, is_sampled.alias("stays")),
            "candidate-keys",
            moving=expr("count_if(NOT stays)"),
        )
        candidate_levels.append(theirs.filter("stays").drop("stays"))
        if not metrics["moving"]:
            return _score_all_pairs(
                union_all(query_levels), union_all(candidate_levels), rule
            )
        # Near-duplicate sets take many hashes to separate, so the number of hashes grows with depth.
        refined_key = expr(
            f"xxhash64(key, transform(sequence(1, {2 ** (depth // 2)}), draw ->"
            " array_min(transform(slice(receivers, int(rare) + 1, size(receivers)), r -> xxhash64(key, draw, r)))))"
        )
        overflow = theirs.filter("NOT stays").drop("stays")
        overflow_queries = skew_join(
            query_levels[-1], overflow.select("key").distinct(), "key", "left_semi"
        )
        query_levels.append(
            materialize(overflow_queries.withColumn("key", refined_key), "seeker-keys")
        )
        theirs = overflow.withColumn("key", refined_key)


def _match_large_sets(queries: ReceiverSets, candidates: ReceiverSets) -> DataFrame:
    """Find similar pairs in which at least one set exceeds the packing limit."""
    rule, tuning = queries.rule, queries.tuning
    query_entries, candidate_entries = (
        sets.entries.filter(_is_near_packing_limit(rule, tuning))
        for sets in (queries, candidates)
    )

    set_hashes = (bit_xor(xxhash64(lit(seed), "receiver")) for seed in (1, 2))
    fingerprints = candidate_entries.groupBy("account_id", "size").agg(
        array(*set_hashes).alias("fingerprint")
    )
    retained_ids = _limit_tied_candidates(fingerprints, ["fingerprint"], rule).select(
        "account_id"
    )
    candidate_entries = skew_join(
        candidate_entries, retained_ids, "account_id", "left_semi"
    )

    can_match = (
        (col("account_id") != col("other_account_id"))
        & (greatest("size", "other_size") > tuning.packed_receivers)
        & (_jaccard(_min_set_size()) >= rule.cutoff)
    )
    candidate_prefixes = _prefix_candidate_columns(
        _get_unpacked_prefixes(candidate_entries, rule), ["receiver"]
    )
    pairs = grid_join(
        _get_unpacked_prefixes(query_entries, rule),
        candidate_prefixes,
        ["receiver"],
        can_match,
    )
    pair_receivers = skew_join(
        pairs.select(*_PAIR_COLUMNS).distinct(), query_entries, ["account_id", "size"]
    )
    candidate_receivers = candidate_entries.selectExpr(
        "account_id AS other_account_id", "receiver"
    )
    shared_receivers = skew_join(
        pair_receivers,
        candidate_receivers,
        ["other_account_id", "receiver"],
        "left_semi",
    )
    return _score_pairs(
        shared_receivers.groupBy(*_PAIR_COLUMNS).agg(
            F.count("*").alias("shared_count")
        ),
        rule,
    )


def _search(
    queries: ReceiverSets,
    candidates: ReceiverSets,
    score_wide_pairs: Callable[..., DataFrame],
) -> DataFrame:
    matches = [
        _match_by_rare_receiver(queries, candidates),
        _match_by_popular_subset(queries, candidates),
    ]
    if queries.has_wide_sets:
        matches.append(
            score_wide_pairs(
                *_build_popular_pair_keys(queries, candidates), queries.rule
            )
        )
    if queries.has_large_pairs:
        matches.append(_match_large_sets(queries, candidates))
    # dense_rank gives duplicates of a pair the same rank, and Spark applies the top-k limit before the shuffle.
    rank = dense_rank().over(
        Window.partitionBy("account_id").orderBy(desc("score"), "similar_id")
    )
    top_matches = (
        union_all(matches)
        .withColumn("similar_rank", rank)
        .filter(col("similar_rank") <= queries.rule.top_k)
    )
    return top_matches.distinct()


def _explode_prefixes(packed: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Explode each set's prefix into one row per receiver, added as ``key`` with its zero-based ``position``."""
    prefix = F.slice(
        "receivers", 1, _prefix_length(F.size("receivers"), rule).cast("int")
    )
    return packed.select("*", posexplode(prefix).alias("position", "key"))


def _get_unpacked_prefixes(entries: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the entries in each set's prefix, including ties at the boundary, without sorting any set."""
    histogram = entries.groupBy("account_id", "size", "senders").agg(
        F.count("*").alias("receivers")
    )
    rarer_count = F.sum("receivers").over(
        Window.partitionBy("account_id").orderBy("senders")
    ) - col("receivers")
    prefix_bins = histogram.withColumn("rarer", rarer_count).filter(
        col("rarer") < _prefix_length(col("size"), rule)
    )
    return skew_join(
        entries,
        prefix_bins.select("account_id", "senders"),
        ["account_id", "senders"],
        "left_semi",
    )


def _filter_popular_sets(sets: ReceiverSets) -> DataFrame:
    """Return the packed sets that could match on their ``popular`` receivers alone."""
    return sets.packed.filter(_popular_count() >= _min_overlap(sets.rule)).withColumns(
        {
            "popular": expr("slice(receivers, int(rare) + 1, size(receivers))"),
            "wide": _popular_count() > sets.tuning.subset_receivers,
        }
    )


def _limit_tied_candidates(
    candidates: DataFrame, group_columns: list[str], rule: SimilarityRule
) -> DataFrame:
    """Keep the ``top_k + 1`` lowest ids per group of tied candidates, since one may be the query itself."""
    return top_n_per_group(
        candidates, [*group_columns, "size"], ["account_id"], rule.top_k + 1
    )


def _join_and_intersect(
    queries: DataFrame,
    candidates: DataFrame,
    join_keys: list[str],
    overlap_bound: Column,
    rule: SimilarityRule,
    join_fn: Callable[..., DataFrame] = skew_join,
) -> DataFrame:
    """Join packed sets on ``join_keys`` and intersect them, pruning pairs whose ``overlap_bound`` is too low."""
    # Each differing bit in the two bitmaps implies a receiver that is in only one of the sets.
    bitmap_bound = expr(
        "(size(receivers) + size(other_receivers) - bit_count(bitmap ^ other_bitmap)) div 2"
    )
    max_score = _jaccard(least(overlap_bound, bitmap_bound))
    can_match = (max_score >= rule.cutoff) & (
        col("account_id") != col("other_account_id")
    )
    # Without the explode, the intersection would be pushed into the join condition ahead of the cheap predicates.
    intersection = explode(array(array_intersect("receivers", "other_receivers")))
    joined = join_fn(
        queries,
        _prefix_candidate_columns(candidates, join_keys),
        join_keys,
        where=can_match,
    )
    return joined.withColumn("shared", intersection).withColumn(
        "shared_count", F.size("shared")
    )


def _score_pairs(pairs: DataFrame, rule: SimilarityRule) -> DataFrame:
    return pairs.select(
        "account_id",
        col("other_account_id").alias("similar_id"),
        col("shared_count").cast("long"),
        _jaccard(col("shared_count")).alias("score"),
    ).filter(col("score") >= rule.cutoff)


def _prefix_candidate_columns(candidates: DataFrame, join_keys: list[str]) -> DataFrame:
    return candidates.toDF(
        *(name if name in join_keys else f"other_{name}" for name in candidates.columns)
    )


def _is_near_packing_limit(rule: SimilarityRule, tuning: SearchTuning) -> Column:
    """Check whether a set is large enough to match one that exceeds the packing limit."""
    return col("size") > int(tuning.packed_receivers * rule.cutoff)


def _min_overlap(rule: SimilarityRule, size: Column | None = None) -> Column:
    """Return the minimum number of receivers a set must share with any similar set."""
    allows_single_overlap = 1 / (2 * rule.min_receivers - 1) >= rule.cutoff
    size = col("size") if size is None else size
    return greatest(
        ceil(size * rule.cutoff - _EPSILON), lit(1 if allows_single_overlap else 2)
    )


def _prefix_length(receiver_count: Column, rule: SimilarityRule) -> Column:
    """Return the length of the prefix, rarest receiver first, that is guaranteed to overlap any similar set."""
    return receiver_count - _min_overlap(rule) + 1


def _popular_count() -> Column:
    return expr("size(receivers) - rare")


def _min_set_size() -> Column:
    return least("size", "other_size")


def _positional_overlap_bound() -> Column:
    """Return an upper bound on the overlap of two sets joined on their first shared receiver."""
    return expr(
        "least(size(receivers) - position, size(other_receivers) - other_position)"
    )


def _jaccard(overlap: Column) -> Column:
    return overlap / (expr("size + other_size") - overlap)
