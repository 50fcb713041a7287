"""Find the hops that lie on cycles.

Enumerating every path would cross-join a hub's incoming and outgoing transactions. Instead:

* Each cycle is searched only from its highest-degree account, the *anchor*, through accounts of equal or
  lower degree. Searches from a hub's many low-degree neighbours therefore never traverse the hub.
* The anchor may be in the middle of a cycle, so time wraps around: a hop that is not later than the
  previous one adds ``TIME_WRAP_OFFSET``. Hops are in chronological order, from some starting point, if and
  only if their total elapsed time is less than ``TIME_WRAP_OFFSET``.
* A bidirectional search from the anchor keeps only the fastest path to each account and hour. A hop is on
  a cycle if the forward and backward searches meet there within that time limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from muletrace.operators.degrees import relays
from muletrace.operators.relational import (
    bloom_filter,
    skew_join,
    union_all,
    with_global_row_number,
)
from muletrace.rules import SPECIFIED_RULES, CycleRule
from muletrace.sources.scratch import materialize, materialize_with_count, release

# Larger than the difference between any two 32-bit steps.
TIME_WRAP_OFFSET = 2**33
# Parallel transactions have the same values in these columns.
LINK_COLUMNS = ["step", "name_orig", "name_dest"]
_SEARCH_KEYS = ["anchor", "anchor_degree", "direction"]
_DEPARTURE_KEYS = ["direction", "account_id", "time"]
# Below this hop count, pruning costs more time than it saves.
_PRUNING_THRESHOLD = 10_000
# Below this hop count, encoding account ids as integers costs more time than it saves.
_WORTH_NUMBERING = 20_000


def cycle_links(
    tx: DataFrame, degrees: DataFrame, rule: CycleRule = SPECIFIED_RULES.cycle
) -> DataFrame:
    """Return each link (``step``, ``name_orig``, ``name_dest``) on a cycle, once per ``anchor`` of those cycles.

    ``hops_home`` is the minimum hop count from the receiver to the anchor over those cycles. ``degrees``
    holds the account degrees of ``tx`` or of any superset of it.
    """
    pruned_hops, hop_count = _prune_dead_ends(filter_candidate_hops(tx, rule), degrees)
    account_ranks = relays(degrees).selectExpr(
        "account_id", "out_degree + in_degree AS degree"
    )
    should_encode_ids = hop_count >= _WORTH_NUMBERING
    ranked_hops = pruned_hops
    if should_encode_ids:
        # An account's rank replaces both its id and its degree, and takes far fewer bytes.
        senders = bloom_filter(account_ranks, pruned_hops.select("src"), "account_id")
        account_ranks = materialize(
            with_global_row_number(senders, ["degree", "account_id"], "place").drop(
                "degree"
            ),
            "cycle-accounts",
        )
    for endpoint in ("dst", "src"):
        if should_encode_ids:
            ranked_hops = _map_column_values(
                ranked_hops, endpoint, account_ranks
            ).withColumn(f"{endpoint}_degree", lit(0))
        else:
            ranked_hops = skew_join(
                ranked_hops,
                account_ranks.toDF(endpoint, f"{endpoint}_degree"),
                endpoint,
            )
    graph = materialize(_build_bidirectional_edges(ranked_hops), "cycle-network")
    links = graph.filter("next IS NOT NULL")
    departure_times = graph.filter("next IS NULL").select(*_DEPARTURE_KEYS)

    seed_links = links.selectExpr(
        "*", "account_id AS anchor", "degree AS anchor_degree", "0L AS elapsed"
    )
    frontiers = [_expand_frontier(seed_links, 1)]
    for hops in range(2, rule.max_hops):
        frontier = _expand_frontier(
            skew_join(
                _fastest_arrival_per_departure(frontiers[-1], departure_times),
                links,
                _DEPARTURE_KEYS,
            ),
            hops,
        )
        remaining_hops = rule.max_hops - hops
        if 1 < remaining_hops < hops:
            frontier = _intersect_with_reverse_search(
                frontier, union_all(frontiers[:remaining_hops])
            )
        frontiers.append(
            materialize(frontier, "cycle-search") if remaining_hops > 1 else frontier
        )
    # Every hop of a cycle is within half the cycle length of the anchor, either forward or backward.
    near_anchor = union_all(frontiers[: (rule.max_hops + 1) // 2])
    fastest_paths = _fastest_arrival_per_departure(
        union_all(frontiers), departure_times
    )
    closing_links = _find_closing_links(near_anchor, fastest_paths, rule)
    if should_encode_ids:
        for account_column in ("anchor", "name_orig", "name_dest"):
            closing_links = _map_column_values(
                closing_links,
                account_column,
                account_ranks.select("place", "account_id"),
            )
    closing_links = materialize(closing_links, "cycle-links")
    release(pruned_hops, account_ranks, graph, *frontiers)
    return closing_links


def cycle_transactions(
    tx: DataFrame, links: DataFrame, rule: CycleRule = SPECIFIED_RULES.cycle
) -> DataFrame:
    """Return the rows of ``tx`` that belong to at least one cycle, given the output of ``cycle_links``."""
    return skew_join(
        filter_candidate_hops(tx, rule),
        links.select(*LINK_COLUMNS).distinct(),
        LINK_COLUMNS,
        "left_semi",
    )


def filter_candidate_hops(tx: DataFrame, rule: CycleRule) -> DataFrame:
    """Return the transactions that have a non-null step and meet the minimum amount for a cycle."""
    return tx.filter(col("step").isNotNull() & (col("amount") >= rule.min_amount))


def _prune_dead_ends(tx: DataFrame, degrees: DataFrame) -> tuple[DataFrame, int]:
    """Drop most hops lacking a predecessor or successor. Return the rest (``src``, ``dst``, ``step``) and their count.

    Pruning creates new dead ends, so it repeats while each pass removes at least 20% of the hops.
    """
    hops = tx.selectExpr("name_orig AS src", "name_dest AS dst", "bigint(step) AS step")
    hops, hop_count = materialize_with_count(
        bloom_filter(hops, relays(degrees).select("account_id"), "src", "dst"),
        "relay-hops",
    )
    previous_count = float("inf")
    while _PRUNING_THRESHOLD < hop_count <= 0.8 * previous_count:
        previous_hops, previous_count = hops, hop_count
        pruned_hops = bloom_filter(
            bloom_filter(hops, hops.select("dst"), "src"), hops.select("src"), "dst"
        )
        hops, hop_count = materialize_with_count(pruned_hops, "relay-hops")
        release(previous_hops)
    return hops, hop_count


def _map_column_values(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Map ``column`` through the (key, value) table ``lookup_df``, dropping unmatched rows."""
    joined = skew_join(df, lookup_df.toDF(column, "_translation"), column)
    return joined.withColumn(column, col("_translation")).drop("_translation")


def _build_bidirectional_edges(hops: DataFrame) -> DataFrame:
    """Build deduplicated forward and reverse edges between accounts that both send and receive.

    Reverse edges have ``direction`` -1, swapped endpoints and negated time, so that one join advances both
    the forward and backward searches. Rows with a null ``next`` list the departure times: each hour in
    which an account has an outgoing edge.
    """
    bidirectional_edges = hops.selectExpr(
        "stack(2, 1, src, src_degree, dst, dst_degree, step, -1, dst, dst_degree, src, src_degree, -step)"
        " AS (direction, account_id, degree, next, next_degree, time)"
    )
    departure_keys = [*_DEPARTURE_KEYS, "degree"]
    link_keys = [*departure_keys, "next"]
    return bidirectional_edges.groupingSets(
        [link_keys, departure_keys], *link_keys
    ).agg(F.min("next_degree").alias("next_degree"))


def _expand_frontier(links: DataFrame, hops: int) -> DataFrame:
    """Advance each search along ``links``, skipping accounts that rank higher than its anchor."""
    allowed_links = links.filter(
        "next_degree < anchor_degree OR (next_degree = anchor_degree AND next <= anchor)"
    )
    position_exprs = ["account_id AS previous", "next AS account_id", "time"]
    return allowed_links.selectExpr(
        *_SEARCH_KEYS, *position_exprs, "elapsed", f"{hops} AS hops"
    )


def _fastest_arrival_per_departure(
    traversed_links: DataFrame, departure_times: DataFrame
) -> DataFrame:
    """Find the fastest path to each departure from an account, so that an outgoing link joins to only that path.

    Arrivals and departures are unioned and ordered by time. The fastest path is a running minimum over earlier
    arrivals, or otherwise the minimum over all arrivals plus ``TIME_WRAP_OFFSET``.
    """
    visit_keys = [*_SEARCH_KEYS, "account_id", "hops"]
    departures = skew_join(
        traversed_links.select(*visit_keys).distinct(),
        departure_times,
        ["direction", "account_id"],
    )
    # Keep one arrival per hour, so that the number of distinct hours bounds the size of each window partition.
    arrivals = traversed_links.groupBy(*visit_keys, "time").agg(
        F.min(expr("elapsed - time")).alias("lead")
    )
    visit_window = Window.partitionBy(*visit_keys).orderBy("time")
    preceding_min, overall_min = (
        F.min("lead").over(
            visit_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        for frame_end in (-1, Window.unboundedFollowing)
    )
    return (
        arrivals.unionByName(departures, allowMissingColumns=True)
        .withColumn(
            "elapsed",
            col("time") + least(preceding_min, overall_min + TIME_WRAP_OFFSET),
        )
        .filter(f"lead IS NULL AND elapsed < {TIME_WRAP_OFFSET}")
        .drop("lead")
    )


def _intersect_with_reverse_search(
    frontier: DataFrame, near_anchor: DataFrame
) -> DataFrame:
    reachable_accounts = near_anchor.selectExpr(
        "anchor", "account_id", "-direction AS direction"
    ).distinct()
    return skew_join(
        frontier, reachable_accounts, ["anchor", "account_id", "direction"], "left_semi"
    )


def _find_closing_links(
    traversed_links: DataFrame, paths: DataFrame, rule: CycleRule
) -> DataFrame:
    """Return the ``traversed_links`` that an opposite-direction path closes into a cycle within the time limit."""
    return_paths = paths.selectExpr(
        "anchor",
        "-direction AS direction",
        "account_id",
        "-time AS time",
        "elapsed AS rest",
        "hops AS rest_hops",
    )
    closes_cycle = expr(
        f"elapsed + rest < {TIME_WRAP_OFFSET} AND hops + rest_hops BETWEEN {rule.min_hops} AND {rule.max_hops}"
    )
    forward_links = skew_join(
        traversed_links, return_paths, ["anchor", *_DEPARTURE_KEYS], where=closes_cycle
    ).selectExpr(
        "anchor",
        "int(time * direction) AS step",
        "IF(direction = 1, previous, account_id) AS name_orig",
        "IF(direction = 1, account_id, previous) AS name_dest",
        "IF(direction = 1, rest_hops, hops - 1) AS hops_home",
    )
    return forward_links.groupBy("anchor", *LINK_COLUMNS).agg(
        F.min("hops_home").alias("hops_home")
    )
