"""Thresholds and weights for the fraud signals.

There are two rule sets. ``Rules`` follows the specification and is used for risk scoring. ``AsRunRules`` is
the looser, fixed-threshold set originally deployed to production; it is kept so that findings can be
compared with historical results.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, is_dataclass, replace
from typing import Any, TypeVar

R = TypeVar("R")

# Points that each signal adds to an account's risk score.
SIGNAL_POINTS = {
    "fan_out": 10,
    "fan_in": 10,
    "drain": 15,
    "transfer_cashout": 15,
    "in_suspicious_ring": 20,
    "in_cycle": 10,
    "guilt_by_association": 10,
    "similar_to_flagged": 10,
}
MAX_SCORE = sum(SIGNAL_POINTS.values())


def flag_name(signal: str) -> str:
    """Return the name of the 0/1 flag column for ``signal``."""
    return f"{signal}_flag"


FLAGS = [flag_name(signal) for signal in SIGNAL_POINTS]


@dataclass(frozen=True)
class DrainRule:
    """Flags payments within ``max_gap`` hours of an inflow that leave a balance below ``balance_share`` of it."""

    max_gap: int = 3
    balance_share: float = 0.1
    min_inflow: float | None = None

    def __post_init__(self) -> None:
        if self.max_gap < 0 or self.balance_share <= 0:
            raise ValueError("a drain rule needs max_gap >= 0 and balance_share > 0")


@dataclass(frozen=True)
class LowBalanceRule:
    """Flags payments that leave less than ``max_balance``, at any time up to ``max_gap`` hours after an inflow."""

    max_gap: int = 3
    max_balance: float = 50.0


@dataclass(frozen=True)
class CashoutRule:
    """Flags cash-outs made ``min_gap`` to ``max_gap`` hours after a transfer of a similar amount.

    The amounts must differ by less than ``tolerance`` times the transfer amount. If ``min_gap`` is None,
    any earlier cash-out also matches.
    """

    min_gap: int | None = 0
    max_gap: int = 2
    tolerance: float = 0.1

    def __post_init__(self) -> None:
        if not 0 < self.tolerance < 1:
            raise ValueError("tolerance must lie strictly between 0 and 1")
        if self.min_gap is not None and self.min_gap > self.max_gap:
            raise ValueError("min_gap must not exceed max_gap")


@dataclass(frozen=True)
class CycleRule:
    """Flags cycles of ``min_hops`` to ``max_hops`` strictly time-ordered hops of at least ``min_amount`` each."""

    min_hops: int = 3
    max_hops: int = 5
    min_amount: float = 0.0

    def __post_init__(self) -> None:
        if not 2 <= self.min_hops <= self.max_hops:
            raise ValueError("a cycle rule needs 2 <= min_hops <= max_hops")


@dataclass(frozen=True)
class RingRule:
    """Flags small communities whose internal volume exceeds ``ratio`` times their outgoing volume."""

    min_members: int = 3
    max_members: int = 15
    ratio: float = 2.0


@dataclass(frozen=True)
class LowCashoutRule:
    """Flags communities with a few cash-outs and an internal volume above ``ratio`` times the cash-out amount."""

    min_cashouts: int = 3
    max_cashouts: int = 15
    ratio: float = 10.0


@dataclass(frozen=True)
class SimilarityRule:
    """Selects each account's ``top_k`` nearest neighbors with a Jaccard similarity of at least ``cutoff``."""

    top_k: int = 10
    cutoff: float = 0.4
    min_receivers: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.cutoff <= 1 or self.top_k < 1 or self.min_receivers < 1:
            raise ValueError(
                "a similarity rule needs 0 < cutoff <= 1, top_k >= 1 and min_receivers >= 1"
            )


@dataclass(frozen=True)
class Rules:
    """The specified rule set, used to compute the risk score."""

    fan_percentile: int = 99
    outlier_sigmas: float = 3.0
    min_bad_neighbors: int = 2
    drain: DrainRule = DrainRule()
    cashout: CashoutRule = CashoutRule()
    cycle: CycleRule = CycleRule()
    ring: RingRule = RingRule()
    similarity: SimilarityRule = SimilarityRule()


@dataclass(frozen=True)
class AsRunRules:
    """The fixed-threshold rule set, with no fan-out or cycle signals and no lower bound on time gaps."""

    fan_in_limit: int = 14
    min_bad_neighbors: int = 2
    drain: LowBalanceRule = LowBalanceRule()
    cashout: CashoutRule = CashoutRule(min_gap=None)
    dense: LowCashoutRule = LowCashoutRule()
    similarity: SimilarityRule = SimilarityRule()


SPECIFIED_RULES = Rules()
AS_RUN_RULES = AsRunRules()


def apply_overrides(rules: R, overrides: Mapping[str, Any]) -> R:
    """Return a copy of ``rules`` with nested ``overrides`` applied, e.g. ``{"cycle": {"min_amount": 1000}}``."""
    updates = {}
    for name, value in overrides.items():
        if name not in vars(rules):
            raise ValueError(
                f"unknown rule {name!r}; expected one of {', '.join(vars(rules))}"
            )
        current = getattr(rules, name)
        updates[name] = (
            apply_overrides(current, value) if is_dataclass(current) else value
        )
    return replace(rules, **updates)
