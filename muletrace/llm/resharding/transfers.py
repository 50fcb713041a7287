"""Plan data transfers between shards as a minimum-cost flow problem with one node per shard."""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

Arc = tuple[Hashable, Hashable]
_SOURCE = "source"
_SINK = "sink"
_BACKBONE = "backbone"


class Transfer(NamedTuple):
    """Bytes assigned from an old shard to a new shard. No data moves if the two are the same."""

    old_shard: int
    new_shard: int
    size: int


def plan_transfers(
    shard_sizes: Mapping[int, int],
    capacities: Sequence[int],
    site_of: Callable[[int], Hashable] = lambda shard: None,
) -> list[Transfer]:
    """Plan transfers that fit the current ``shard_sizes`` into the new ``capacities``, moving the fewest bytes.

    Ties are broken by minimizing traffic between sites, such as racks or regions. Transfers are routed through
    a hub per site, so the network has a few arcs per shard instead of one per pair of shards.
    """
    total = sum(shard_sizes.values())
    if total > sum(capacities) or any(capacity < 0 for capacity in capacities):
        raise ValueError(
            f"the capacities must not be negative and must hold {total} bytes in all"
        )
    arcs = {(_SOURCE, shard): (size, 0) for shard, size in shard_sizes.items()}
    arcs |= {(shard, _SINK): (capacity, 0) for shard, capacity in enumerate(capacities)}
    for shard in sorted({*shard_sizes, *range(len(capacities))}):
        outbound = ("from", site_of(shard))
        inbound = ("to", site_of(shard))
        arcs |= {
            (shard, outbound): (total, 1),
            (outbound, inbound): (total, 0),
            (inbound, shard): (total, 0),
        }
        arcs |= {(outbound, _BACKBONE): (total, 1), (_BACKBONE, inbound): (total, 0)}
    flow = min_cost_flow(arcs)
    transfer_sizes = Counter()
    for path, amount in _augment_paths(flow, flow):
        transfer_sizes[path[1], path[-2]] += amount
    return [
        Transfer(old_shard, new_shard, size)
        for (old_shard, new_shard), size in sorted(transfer_sizes.items())
    ]


def min_cost_flow(arcs: Mapping[Arc, tuple[int, int]]) -> dict[Arc, int]:
    """Compute the minimum-cost maximum flow from each arc's capacity and cost. Antiparallel arcs are not allowed.

    Each phase pushes a blocking flow along the shortest paths of the residual network. Breaking ties by hop
    count keeps the shortest-path subgraph acyclic.
    """
    residual, costs = Counter(), defaultdict(dict)
    for (tail, head), (capacity, cost) in arcs.items():
        residual[tail, head], costs[tail][head], costs[head][tail] = (
            capacity,
            cost,
            -cost,
        )
    while _SINK in (distance := _shortest_distances(residual, costs)):
        tight_arcs = [
            (tail, head)
            for tail, (path_cost, hops) in distance.items()
            for head, cost in costs[tail].items()
            if distance.get(head) == (path_cost + cost, hops + 1)
        ]
        for path, amount in _augment_paths(tight_arcs, residual):
            for tail, head in pairwise(path):
                residual[head, tail] += amount
    return {(tail, head): residual[head, tail] for tail, head in arcs}


def _shortest_distances(
    residual: Counter, costs: Mapping[Hashable, Mapping[Hashable, int]]
) -> dict[Hashable, tuple[int, int]]:
    """Run Bellman-Ford on the residual network and return ``(cost, hops)`` for each node reachable from the source."""
    distance = {_SOURCE: (0, 0)}
    queue = deque([_SOURCE])
    while queue:
        path_cost, hops = distance[tail := queue.popleft()]
        for head, cost in costs[tail].items():
            if residual[tail, head] and (
                head not in distance or (path_cost + cost, hops + 1) < distance[head]
            ):
                distance[head] = path_cost + cost, hops + 1
                queue.append(head)
    return distance


def _augment_paths(
    dag_arcs: Iterable[Arc], residual: dict[Arc, int]
) -> Iterator[tuple[list, int]]:
    """Yield augmenting paths and their bottleneck capacities until none remain, reducing ``residual`` in place."""
    successors = defaultdict(deque)
    for tail, head in dag_arcs:
        successors[tail].append(head)
    path = [_SOURCE]
    while path:
        node = path[-1]
        if node == _SINK:
            bottleneck = min(residual[arc] for arc in pairwise(path))
            for arc in pairwise(path):
                residual[arc] -= bottleneck
            yield path, bottleneck
            path = [_SOURCE]
        elif not successors[node]:
            path.pop()
        elif residual[node, head := successors[node][0]] and (
            head == _SINK or successors[head]
        ):
            path.append(head)
        else:
            successors[node].popleft()
