"""Transfer and cash-out detection: an account receives a transfer and withdraws about the same amount.

The two legs are joined on account, time bucket and logarithmic amount band, which spreads a high-volume
account over many join keys and compares only plausible matches. Only ``cashout_pairs`` enumerates the
pairs; flags and counts are computed without generating them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    inline,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from muletrace.functions.money import money_sum
from muletrace.functions.steps import time_bucket, time_buckets
from muletrace.operators.accounts import prefilter_by_time_gap
from muletrace.operators.relational import bloom_filter, skew_join
from muletrace.rules import SPECIFIED_RULES, CashoutRule
from muletrace.sources.schemas import CASH_OUT, TRANSFER
from muletrace.sources.scratch import materialize

_CELL_KEYS = ["account_id", "bucket", "band"]
# Widens an amount range so that rounding cannot push a match into a band that is not searched.
_EPSILON = 1e-9


@dataclass(frozen=True)
class _RangeJoinGrid:
    """Grid for range-joining legs. Each cell spans ``scale`` allowed time windows by ``scale`` amount bands.

    Larger cells replicate fewer rows to neighbouring cells but need more comparisons within each cell.
    """

    rule: CashoutRule
    scale: int

    def in_own_cell(self, legs: DataFrame) -> DataFrame:
        """Add each leg's ``bucket`` and ``band``."""
        bucket = (
            lit(0)
            if self.rule.min_gap is None
            else time_bucket(col("step"), self._hours)
        )
        return legs.withColumns({"bucket": bucket, "band": self.band("amount")})

    def in_partner_cells(
        self, df: DataFrame, is_transfer: Column, step: str, smallest: str, largest: str
    ) -> DataFrame:
        """Replicate each row to the few cells that can contain a matching leg."""
        min_gap = self.rule.min_gap
        max_gap = self.rule.max_gap
        if min_gap is None:
            bucket = lit(0)
        else:
            earliest = col(step) + when(is_transfer, min_gap).otherwise(-max_gap)
            bucket = explode(
                time_buckets(earliest, earliest + (max_gap - min_gap), self._hours)
            )
        bands = self.partner_bands(is_transfer, smallest, largest)
        return df.withColumn("bucket", bucket).withColumn("band", explode(bands))

    def band(self, amount: str, log_factor: Column | float = 0.0) -> Column:
        """Return the band index of ``amount * exp(log_factor)``."""
        width = 0.99 * (
            math.log1p(self.rule.tolerance) - math.log1p(-self.rule.tolerance)
        )
        return floor((log(amount) + log_factor) / (self.scale * width))

    def partner_bands(self, is_transfer: Column, smallest: str, largest: str) -> Column:
        """Return all bands that can contain a match for an amount between ``smallest`` and ``largest``."""
        lower_offset = math.log1p(-self.rule.tolerance) - _EPSILON
        upper_offset = math.log1p(self.rule.tolerance) + _EPSILON
        return sequence(
            self.band(
                smallest, when(is_transfer, lower_offset).otherwise(-upper_offset)
            ),
            self.band(
                largest, when(is_transfer, upper_offset).otherwise(-lower_offset)
            ),
        )

    @property
    def _hours(self) -> int:
        return self.scale * (self.rule.max_gap - self.rule.min_gap + 1)


def cashout_pairs(
    tx: DataFrame, rule: CashoutRule = SPECIFIED_RULES.cashout
) -> DataFrame:
    """Return one row per transfer and matching cash-out. Also supports streaming DataFrames."""
    legs = _select_legs(tx)
    grid = _RangeJoinGrid(rule, scale=1)
    transfers = legs.filter("is_transfer").selectExpr(
        "account_id",
        "tx_id AS transfer_tx_id",
        "bigint(step) AS transfer_step",
        "amount AS transfer_amount",
    )
    transfers = grid.in_partner_cells(
        transfers, lit(True), "transfer_step", "transfer_amount", "transfer_amount"
    )
    cashouts = grid.in_own_cell(legs.filter("NOT is_transfer"))
    gap = col("step") - col("transfer_step")
    join_condition = _within_time_window(gap, rule) & _amounts_match(
        col("transfer_amount"), col("amount"), rule
    )
    return skew_join(cashouts, transfers, _CELL_KEYS, where=join_condition).select(
        "transfer_tx_id",
        col("tx_id").alias("cashout_tx_id"),
        "account_id",
        gap.cast("int").alias("step_gap"),
        "transfer_amount",
        col("amount").alias("cashout_amount"),
    )


def matched_legs(
    tx: DataFrame,
    rule: CashoutRule = SPECIFIED_RULES.cashout,
    relays: DataFrame | None = None,
) -> DataFrame:
    """Return one row per transaction that belongs to at least one pair.

    The columns are ``tx_id``, ``tx_type``, ``step``, ``amount``, ``is_transfer`` and the intermediary ``account_id``.
    Pass ``relays``, the ids of all accounts that both send and receive, to avoid shuffling other accounts' legs.

    A band is narrower than the range of amounts that match any one leg. If any amount in an hour and band
    matches, so does the minimum or the maximum, so only those two need to be compared.
    """
    legs = _select_legs(tx) if relays is None else _prefilter_legs(tx, rule, relays)
    grid = _RangeJoinGrid(rule, scale=4)
    amount_bounds = (
        legs.groupBy(
            "account_id",
            _RangeJoinGrid(rule, scale=1).band("amount").alias("narrow_band"),
            col("is_transfer").alias("of_transfers"),
            col("step").cast("long").alias("other_step"),
        )
        .agg(F.min("amount").alias("smallest"), F.max("amount").alias("largest"))
        .withColumn("is_transfer", ~col("of_transfers"))
    )
    candidates = grid.in_partner_cells(
        amount_bounds, col("of_transfers"), "other_step", "smallest", "largest"
    )

    def matches_amount(amount_column: str) -> Column:
        as_cashout = _amounts_match(col(amount_column), col("amount"), rule)
        as_transfer = _amounts_match(col("amount"), col(amount_column), rule)
        return when(col("of_transfers"), as_cashout).otherwise(as_transfer)

    gap = expr("IF(of_transfers, step - other_step, other_step - step)")
    join_condition = _within_time_window(gap, rule) & (
        matches_amount("smallest") | matches_amount("largest")
    )
    matched = skew_join(
        grid.in_own_cell(legs),
        candidates,
        [*_CELL_KEYS, "is_transfer"],
        "left_semi",
        join_condition,
    )
    return matched.drop("bucket", "band")


def filter_pair_candidates(tx: DataFrame, new_tx: DataFrame) -> DataFrame:
    """Filter ``tx`` to rows that share an intermediary account with a leg in ``new_tx``, as only they can match one."""
    intermediaries = materialize(
        _select_legs(new_tx).select("account_id").distinct(), "middle-accounts"
    )
    candidates = skew_join(
        tx.withColumn("account_id", _middle_account()),
        intermediaries,
        "account_id",
        "left_semi",
    )
    return candidates.drop("account_id")


def with_pair_counts(
    matched: DataFrame, rule: CashoutRule = SPECIFIED_RULES.cashout
) -> DataFrame:
    """Add ``pair_count``, the number of pairs that a leg belongs to, to the output of ``matched_legs``.

    Each transfer is an amount range and each cash-out is a point. A sweep line per account, hour and band
    counts the points in each range and the ranges covering each point. Identical legs are aggregated first,
    so the length of a sweep is bounded by the number of distinct amounts in its band.
    """
    if rule.min_gap is None:
        raise ValueError("counting pairs needs a rule with a min_gap")
    leg_keys = ["account_id", "is_transfer", "step", "amount"]
    leg_counts = matched.groupBy(*leg_keys).agg(count("*").alias("legs"))
    points = leg_counts.filter("NOT is_transfer").withColumns(
        {
            "hour": col("step").cast("long"),
            "band": _RangeJoinGrid(rule, scale=1).band("amount"),
            "position": col("amount"),
            "tie_break": lit(0),
            "opens": lit(0),
        }
    )
    events = points.unionByName(
        _range_boundary_events(leg_counts.filter("is_transfer"), rule)
    )
    sweep_window = Window.partitionBy("account_id", "hour", "band").orderBy(
        "position", "tie_break"
    )
    open_ranges = F.sum(col("opens") * col("legs")).over(sweep_window)
    cumulative_points = F.sum(expr("IF(is_transfer, 0, legs)")).over(sweep_window)
    pairs = when(col("is_transfer"), -col("opens") * cumulative_points).otherwise(
        open_ranges
    )
    pair_counts = (
        events.withColumn("pairs", pairs)
        .groupBy(*leg_keys)
        .agg(F.sum("pairs").alias("pair_count"))
    )
    return skew_join(matched, pair_counts, leg_keys)


def middle_accounts(legs_with_counts: DataFrame) -> DataFrame:
    """Aggregate ``with_pair_counts`` output to ``pair_count``, ``cashout_count`` and ``cashout_amount`` per account."""
    return (
        legs_with_counts.filter("NOT is_transfer")
        .groupBy("account_id")
        .agg(
            F.sum("pair_count").alias("pair_count"),
            count("*").alias("cashout_count"),
            money_sum("amount").alias("cashout_amount"),
        )
    )


def _select_legs(tx: DataFrame) -> DataFrame:
    is_transfer = col("tx_type") == TRANSFER
    is_eligible = (
        col("tx_type").isin(TRANSFER, CASH_OUT)
        & (col("amount") > 0)
        & col("step").isNotNull()
    )
    return tx.filter(is_eligible).select(
        "tx_id",
        "tx_type",
        "step",
        "amount",
        is_transfer.alias("is_transfer"),
        _middle_account().alias("account_id"),
    )


def _prefilter_legs(tx: DataFrame, rule: CashoutRule, relays: DataFrame) -> DataFrame:
    """Apply ``_select_legs``, then drop most legs whose account has no opposite leg within the time window."""
    legs = _select_legs(tx)
    transfers = bloom_filter(legs.filter("is_transfer"), relays, "account_id")
    cashouts = legs.filter("NOT is_transfer")
    if rule.min_gap is None:
        return transfers.union(
            bloom_filter(cashouts, transfers.select("account_id"), "account_id")
        )
    cashouts = prefilter_by_time_gap(
        cashouts,
        "step",
        transfers.select("account_id", "step"),
        rule.min_gap,
        rule.max_gap,
    )
    transfers = prefilter_by_time_gap(
        transfers,
        "step",
        cashouts.select("account_id", "step"),
        -rule.max_gap,
        -rule.min_gap,
    )
    return transfers.union(cashouts)


def _middle_account() -> Column:
    return when(col("tx_type") == TRANSFER, col("name_dest")).otherwise(
        col("name_orig")
    )


def _amounts_match(
    transfer_amount: Column, cashout_amount: Column, rule: CashoutRule
) -> Column:
    return (
        try_divide(F.abs(transfer_amount - cashout_amount), transfer_amount)
        < rule.tolerance
    )


def _within_time_window(gap: Column, rule: CashoutRule) -> Column:
    return (
        gap <= rule.max_gap
        if rule.min_gap is None
        else gap.between(rule.min_gap, rule.max_gap)
    )


def _range_boundary_events(transfers: DataFrame, rule: CashoutRule) -> DataFrame:
    """Emit range start and end events per transfer for every hour and band that can contain a matching cash-out."""
    amount = col("amount")
    step = col("step").cast("long")

    def build_boundary_event(sign: int) -> Column:
        # A cash-out exactly on the rounded bound may or may not match, so evaluate the rule to break the tie.
        bound = amount - sign * (amount * rule.tolerance)
        tie_break = when(_amounts_match(amount, bound, rule), -sign).otherwise(sign)
        return struct(
            bound.alias("position"),
            tie_break.alias("tie_break"),
            lit(sign).alias("opens"),
        )

    return (
        transfers.withColumn(
            "hour", explode(sequence(step + rule.min_gap, step + rule.max_gap))
        )
        .withColumn(
            "band",
            explode(
                _RangeJoinGrid(rule, scale=1).partner_bands(
                    lit(True), "amount", "amount"
                )
            ),
        )
        .select("*", inline(array(build_boundary_event(1), build_boundary_event(-1))))
    )
