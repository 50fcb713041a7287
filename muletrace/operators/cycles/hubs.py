"""Count the cycles through a hub without cross-joining its counterparties.

A *trip* is a walk that leaves the hub and ends on its first return. Any sequence of trips spanning less than
``TIME_WRAP_OFFSET`` forms a cycle, so n trips form roughly n * n cycles. However, the number of trip sequences
that fit in the gap between two hours depends only on those hours. These counts are precomputed in a lookup
table bounded by the number of distinct hours, and each trip looks up the gap that remains in its cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, coalesce, col, expr, lit, posexplode

from muletrace.operators.cycles.search import TIME_WRAP_OFFSET
from muletrace.operators.relational import grid_join, skew_join, union_all
from muletrace.rules import CycleRule
from muletrace.sources.scratch import materialize, release

_VISIT_KEYS = ["anchor", "account_id"]
_TIMING_COLUMNS = ["started", "ended", "elapsed", "hop_count"]
VISIT_COLUMNS = [*_VISIT_KEYS, *_TIMING_COLUMNS, "cycle_count"]


def join_half_walks(
    walks: DataFrame, reverse_walks: DataFrame, join_keys: list[str], max_hops: int
) -> DataFrame:
    """Build trips by joining ``walks`` to ``reverse_walks``, which leave the anchor in the opposite time direction.

    Return paths are pre-aggregated per arrival hour, so each walk joins to a row per hour, not per counterparty.
    """
    arrivals = walks.select(*join_keys, "ended").distinct()
    reverse_counts = reverse_walks.groupBy(*join_keys, *_TIMING_COLUMNS).agg(
        F.sum("cycle_count")
    )
    reverse_counts = reverse_counts.toDF(
        *join_keys, "home", "leaving", "far_elapsed", "far_hops", "ways"
    )
    remaining_time = expr(
        f"pmod(-leaving - ended - 1, {TIME_WRAP_OFFSET}) + 1 + far_elapsed"
    )
    return_paths = grid_join(
        arrivals, reverse_counts, join_keys, remaining_time < TIME_WRAP_OFFSET
    )
    return_paths = return_paths.groupBy(
        *join_keys, "ended", "home", remaining_time.alias("rest"), "far_hops"
    ).agg(F.sum("ways").alias("ways"))
    within_limits = expr(
        f"elapsed + rest < {TIME_WRAP_OFFSET} AND hop_count + far_hops <= {max_hops}"
    )
    return grid_join(
        walks,
        materialize(return_paths, "hub-ways"),
        [*join_keys, "ended"],
        within_limits,
    ).selectExpr(
        *_VISIT_KEYS,
        "started",
        "-home AS ended",
        "elapsed + rest AS elapsed",
        "hop_count + far_hops AS hop_count",
        "cycle_count * ways AS cycle_count",
    )


def count_cycles_from_trips(visits: DataFrame, rule: CycleRule) -> DataFrame:
    """Compute ``cycle_count`` per ``anchor``, ``account_id`` and ``hop_count`` from one row per trip and account.

    A cycle is found once for each of its trips that visit an account. Inclusion-exclusion corrects the overcount:
    pairs of such trips are subtracted, triples are added, and so on. The hub is on every trip, so its count
    instead weights each trip by its share of the cycle's hops.
    """
    visits = materialize(visits, "hub-visits")
    min_trip_hops = visits.groupBy("anchor").agg(F.min("hop_count").alias("shortest"))
    visits_with_min_hops = skew_join(
        visits, materialize(min_trip_hops, "hub-shortest"), "anchor"
    )
    # A trip too long to combine with the hub's shortest trip can only form a cycle on its own.
    is_standalone = expr(f"hop_count + shortest > {rule.max_hops}")
    weight_template = "IF(account_id = anchor, hop_count, 1) * {} AS weight"
    terms = [
        visits_with_min_hops.filter(is_standalone).selectExpr(
            *_VISIT_KEYS, "hop_count AS hops", weight_template.format("cycle_count")
        )
    ]

    grouped_visits = visits_with_min_hops.filter(~is_standalone).groupBy(
        *_VISIT_KEYS, *_TIMING_COLUMNS
    )
    trips = materialize(
        grouped_visits.agg(F.sum("cycle_count").alias("copies")), "hub-trips"
    )
    gaps = _count_gap_fillings(
        trips.filter("account_id = anchor").drop("account_id"), rule.max_hops - 1
    )

    partial_cycles = trips.selectExpr(
        *_VISIT_KEYS,
        "started AS opened",
        "elapsed AS spanned",
        "ended AS since",
        "hop_count AS hops",
        weight_template.format("copies"),
    )
    # A trip through any account other than the hub takes at least two hops.
    for _ in range(rule.max_hops // 2):
        terms.append(
            _fill_gaps(
                partial_cycles.withColumn("started", col("opened")), gaps, rule
            ).select(*terms[0].columns)
        )
        partial_cycles = _with_later_trip(
            partial_cycles, trips.filter("account_id != anchor"), gaps, rule
        )
    return (
        union_all(terms)
        .filter(col("hops") >= rule.min_hops)
        .groupBy(*_VISIT_KEYS, "hops")
        .agg(expr("sum(weight) div IF(account_id = anchor, hops, 1) AS cycle_count"))
        .filter("cycle_count > 0")
        .withColumnRenamed("hops", "hop_count")
    )


def _count_gap_fillings(trips: DataFrame, max_hops: int) -> DataFrame:
    """Count the trip sequences that fit between each trip end (``since``) and each trip start (``started``).

    The counts are stored in the ``ways`` array, indexed by total hop count.
    """
    trip_ends = trips.selectExpr("anchor", "ended AS since").distinct()
    gaps = skew_join(
        trip_ends, trips.select("anchor", "started").distinct(), "anchor"
    ).selectExpr(
        "*",
        f"pmod(started - since - 1, {TIME_WRAP_OFFSET}) + 1 AS length",
        "array(1L) AS ways",
    )
    num_partitions = trips.sparkSession.sparkContext.defaultParallelism
    cumulative_fillings = F.sum("fillings").over(
        Window.partitionBy("anchor", "since").orderBy("length")
    )
    for hops in range(1, max_hops + 1):
        # Each sequence extends a shorter one by a final trip, and fits every gap of at least this length.
        fillings = (
            skew_join(
                gaps.repartition(num_partitions, "since"),
                trips.filter(col("hop_count") <= hops),
                ["anchor", "started"],
            )
            .groupBy("anchor", "since", expr("length + elapsed + 1 AS length"))
            .agg(expr(f"sum(ways[{hops} - hop_count] * copies) AS fillings"))
        )
        updated_gaps = (
            gaps.unionByName(fillings, allowMissingColumns=True)
            .withColumn(
                "ways", array_append("ways", coalesce(cumulative_fillings, lit(0)))
            )
            .filter("started IS NOT NULL")
        )
        gaps, previous_gaps = (
            materialize(updated_gaps.drop("fillings"), "hub-gaps"),
            gaps,
        )
        release(previous_gaps)
    return gaps


def _fill_gaps(
    partial_cycles: DataFrame, gaps: DataFrame, rule: CycleRule
) -> DataFrame:
    """Emit a row per hop count that can fill the ``since`` to ``started`` gap, updating ``hops`` and ``weight``."""
    return (
        skew_join(partial_cycles, gaps, ["anchor", "since", "started"])
        .select("*", posexplode("ways").alias("added_hops", "added_ways"))
        .filter((col("added_ways") > 0) & (expr("hops + added_hops") <= rule.max_hops))
        .withColumns(
            {"hops": expr("hops + added_hops"), "weight": expr("weight * added_ways")}
        )
    )


def _with_later_trip(
    partial_cycles: DataFrame, trips: DataFrame, gaps: DataFrame, rule: CycleRule
) -> DataFrame:
    """Extend each partial cycle with a later trip through the same account, and flip the sign of its weight."""
    is_later_trip = expr(
        f"started - opened > spanned AND started - opened + elapsed < {TIME_WRAP_OFFSET}"
    )
    return _fill_gaps(
        skew_join(partial_cycles, trips, _VISIT_KEYS, where=is_later_trip), gaps, rule
    ).selectExpr(
        *_VISIT_KEYS,
        "opened",
        "started - opened + elapsed AS spanned",
        "ended AS since",
        "hops + hop_count AS hops",
        "-weight * copies AS weight",
    )
