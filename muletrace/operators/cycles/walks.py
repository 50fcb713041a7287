"""List and count cycles by traversing the cycle links from each anchor account."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_union,
    col,
    count,
    explode,
    expr,
    lit,
    sort_array,
    struct,
)

from muletrace.operators.cycles.hubs import (
    VISIT_COLUMNS,
    count_cycles_from_trips,
    join_half_walks,
)
from muletrace.operators.cycles.search import (
    TIME_WRAP_OFFSET,
    LINK_COLUMNS,
    filter_candidate_hops,
)
from muletrace.operators.relational import skew_join, union_all, with_membership_flag
from muletrace.rules import SPECIFIED_RULES, CycleRule
from muletrace.sources.scratch import materialize, materialize_with_count

_POSITION_KEYS = ["anchor", "name_orig"]


@dataclass(frozen=True)
class _WalkState:
    """State columns of a walk, initialized by ``first`` and updated by ``further`` on each subsequent hop.

    ``regroup`` is applied to walks of three or more hops before they are extended.
    """

    first: dict[str, Column]
    further: dict[str, Column]
    regroup: Callable[[DataFrame], DataFrame]


def list_cycles(
    tx: DataFrame, links: DataFrame, rule: CycleRule = SPECIFIED_RULES.cycle
) -> DataFrame:
    """Return one row per cycle, starting at its earliest hop. Parallel transactions form separate cycles."""
    hops = skew_join(
        filter_candidate_hops(tx, rule).select(*LINK_COLUMNS, "tx_id", "amount"),
        links,
        LINK_COLUMNS,
    )
    cycles = _enumerate_cycles(materialize(hops, "cycle-hops"), _path_state(), rule)
    return cycles.withColumn("path", sort_array("path")).selectExpr(
        "path.tx_id AS tx_ids",
        "path.name_orig AS account_ids",
        "hop_count",
        "array_min(path.step) AS first_step",
        "array_max(path.step) AS last_step",
        "array_min(path.amount) AS min_amount",
    )


def count_cycles(
    tx: DataFrame,
    links: DataFrame,
    rule: CycleRule = SPECIFIED_RULES.cycle,
    hub_threshold: int = 300,
) -> DataFrame:
    """Return partial ``cycle_count`` values by ``account_id``, ``anchor`` and ``hop_count``.

    An account with more than ``hub_threshold`` outgoing links in an anchor's cycles is treated as a hub.
    The threshold affects performance only, never the totals.
    """
    hops = skew_join(
        filter_candidate_hops(tx, rule).select(*LINK_COLUMNS), links, LINK_COLUMNS
    )
    weighted_hops = materialize(
        hops.groupBy(*links.columns).agg(count("*").alias("parallel")), "cycle-hops"
    )
    hub_keys = (
        links.groupBy(*_POSITION_KEYS)
        .count()
        .filter(col("count") > hub_threshold)
        .drop("count")
    )
    hubs, hub_count = materialize_with_count(hub_keys, "cycle-hubs")

    def count_by_traversal(hop_subset: DataFrame) -> DataFrame:
        account_cycles = _explode_accounts(
            _enumerate_cycles(hop_subset, _count_state(), rule)
        )
        return account_cycles.select("anchor", "account_id", "hop_count", "cycle_count")

    if not hub_count:
        return count_by_traversal(weighted_hops)
    hub_anchors = hubs.select("anchor").distinct()
    hub_hops, other_hops = (
        skew_join(weighted_hops, hub_anchors, "anchor", how)
        for how in ("left_semi", "left_anti")
    )
    visits = _trip_visits(hub_hops, hubs.filter("name_orig != anchor"), rule.max_hops)
    return count_by_traversal(other_hops).unionByName(
        count_cycles_from_trips(visits, rule)
    )


def cycles_per_account(cycle_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``count_cycles`` into ``cycle_count`` and ``shortest_cycle`` per account."""
    return cycle_counts.groupBy("account_id").agg(
        F.sum("cycle_count").alias("cycle_count"),
        F.min("hop_count").alias("shortest_cycle"),
    )


def _explode_accounts(walks: DataFrame) -> DataFrame:
    return walks.withColumn("account_id", explode("accounts")).drop("accounts")


def _trip_visits(
    weighted_hops: DataFrame, junctions: DataFrame, max_hops: int
) -> DataFrame:
    """Return ``VISIT_COLUMNS`` rows for every account on a trip from an anchor to its first return.

    Extending walks through a *junction* (a hub other than the anchor) would cross join its senders and receivers.
    Forward walks therefore stop at a junction, unless they reach it on the first hop. The return paths are
    traversed backward from the anchor, and each half is joined only to the other half's hourly totals.
    """
    state = _count_state()
    not_at_anchor = expr("name_orig != anchor")
    flagged_hops = with_membership_flag(
        weighted_hops, junctions, _POSITION_KEYS, "junction"
    )
    forward_walks = materialize(
        _enumerate_walks(
            flagged_hops,
            state,
            max_hops,
            not_at_anchor & expr("junction = 0 OR hop = 2"),
        ),
        "hub-walks",
    )
    complete_visits = _explode_accounts(forward_walks.filter(~not_at_anchor)).select(
        *VISIT_COLUMNS
    )
    if max_hops < 3 or junctions.isEmpty():
        return complete_visits

    # In the reversed graph, hops_home refers to the junction where a walk must end, not to the anchor.
    reversed_hops = flagged_hops.selectExpr(
        "anchor",
        "-bigint(step) AS step",
        "name_dest AS name_orig",
        "name_orig AS name_dest",
        "parallel",
        "1 - junction AS hops_home",
    )
    outbound = skew_join(
        forward_walks.filter("hop_count > 1"), junctions, _POSITION_KEYS, "left_semi"
    )
    outbound = outbound.withColumn(
        "accounts", array_union("accounts", array("name_orig"))
    )
    inbound = skew_join(
        _enumerate_walks(reversed_hops, state, max_hops - 2, not_at_anchor),
        junctions,
        _POSITION_KEYS,
        "left_semi",
    )
    inbound = materialize(
        inbound.withColumn(
            "accounts", array_except("accounts", array(*_POSITION_KEYS))
        ),
        "hub-returns",
    )

    outbound_visits = join_half_walks(
        _explode_accounts(outbound), inbound, _POSITION_KEYS, max_hops
    )
    inbound_visits = join_half_walks(
        _explode_accounts(inbound), outbound, _POSITION_KEYS, max_hops
    )
    inbound_visits = inbound_visits.withColumns(
        {"started": -col("ended"), "ended": -col("started")}
    )
    double_counted = join_half_walks(
        _explode_accounts(outbound),
        _explode_accounts(inbound),
        [*_POSITION_KEYS, "account_id"],
        max_hops,
    )
    return union_all(
        [
            complete_visits,
            outbound_visits,
            inbound_visits,
            double_counted.withColumn("cycle_count", -col("cycle_count")),
        ]
    )


def _path_state() -> _WalkState:
    """Build the walk state that records every hop in ``path``."""
    hop = struct("step", "name_orig", "tx_id", "amount")

    def repartition_by_path(walks: DataFrame) -> DataFrame:
        # A few hops can produce many cycles, so the partition count must not depend on the input size.
        return walks.repartition(
            walks.sparkSession.sparkContext.defaultParallelism, "path"
        )

    return _WalkState(
        {"path": array(hop)}, {"path": array_append("path", hop)}, repartition_by_path
    )


def _count_state() -> _WalkState:
    """Track only ``accounts``, so walks through different transactions or hours can share a ``cycle_count``."""
    updates = {
        "accounts": sort_array(array_union("accounts", array("name_orig"))),
        "cycle_count": col("cycle_count") * col("parallel"),
    }

    def sum_cycle_counts(walks: DataFrame) -> DataFrame:
        return walks.groupBy(*walks.drop("cycle_count").columns).agg(
            F.sum("cycle_count").alias("cycle_count")
        )

    return _WalkState(
        {"accounts": array("name_orig"), "cycle_count": col("parallel")},
        updates,
        sum_cycle_counts,
    )


def _enumerate_cycles(hops: DataFrame, state: _WalkState, rule: CycleRule) -> DataFrame:
    """Return each cycle once. A cycle that visits its anchor twice starts only from the earlier outgoing hop."""
    walks = _enumerate_walks(
        hops, state, rule.max_hops, expr("name_orig != anchor OR step > started")
    )
    return walks.filter(f"name_orig = anchor AND hop_count >= {rule.min_hops}")


def _enumerate_walks(
    hops: DataFrame, state: _WalkState, max_hops: int, can_extend: Column
) -> DataFrame:
    """Return the walks from ``anchor`` to ``name_orig`` that have enough hops left to reach their target.

    Each walk spans less than one ``TIME_WRAP_OFFSET`` period and has its state columns, its ``hop_count``,
    the steps at which it ``started`` and ``ended``, and the time ``elapsed``.
    The ``can_extend`` predicate may reference the walk, the next link and that link's position, ``hop``.
    """
    elapsed = expr(f"pmod(step - started, {TIME_WRAP_OFFSET})")
    join_condition = (elapsed > col("elapsed")) & can_extend

    def advance_walks(df: DataFrame, state_columns: dict[str, Column]) -> DataFrame:
        updates = {
            "ended": col("step"),
            "elapsed": elapsed,
            "name_orig": col("name_dest"),
            **state_columns,
        }
        return df.select(
            "anchor", "started", *(value.alias(name) for name, value in updates.items())
        )

    walks = [
        advance_walks(
            hops.filter("name_orig = anchor").withColumn(
                "started", expr("bigint(step)")
            ),
            state.first,
        )
    ]
    for length in range(2, max_hops + 1):
        next_hops = hops.filter(col("hops_home") <= max_hops - length).withColumn(
            "hop", lit(length)
        )
        frontier = state.regroup(walks[-1]) if length > 3 else walks[-1]
        walks.append(
            advance_walks(
                skew_join(
                    frontier, next_hops, ["anchor", "name_orig"], where=join_condition
                ),
                state.further,
            )
        )
    walks_with_hop_count = (
        df.withColumn("hop_count", lit(length)) for length, df in enumerate(walks, 1)
    )
    return union_all(walks_with_hop_count)
