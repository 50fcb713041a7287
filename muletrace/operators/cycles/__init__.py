"""Temporal cycle detection: money that returns to its origin within a few hops, in strictly increasing hours.

``search`` finds the links that lie on cycles, which determine every flag, without enumerating paths. ``walks``
traverses only those links, and only to list or count the cycles. ``hubs`` counts the cycles of accounts that
have too many to enumerate.
"""

from muletrace.operators.cycles.search import cycle_links, cycle_transactions
from muletrace.operators.cycles.walks import (
    count_cycles,
    cycles_per_account,
    list_cycles,
)

__all__ = [
    "count_cycles",
    "cycle_links",
    "cycle_transactions",
    "cycles_per_account",
    "list_cycles",
]
