"""Naive single-machine reference implementations of the algorithms that have no reference SQL query."""

from collections import Counter, defaultdict, deque


def shortest_paths(adjacency, source):
    """Return the distance and the number of shortest paths from ``source`` to every reachable node, using BFS."""
    distance = {source: 0}
    path_counts = Counter({source: 1})
    queue = deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in adjacency[node]:
            if neighbour not in distance:
                distance[neighbour] = distance[node] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distance, path_counts


def betweenness(nodes, edges):
    """Compute betweenness centrality from its definition by enumerating all node triples."""
    successors = defaultdict(set)
    for src, dst in edges:
        successors[src].add(dst)
    bfs_results = {node: shortest_paths(successors, node) for node in nodes}
    centrality = dict.fromkeys(nodes, 0.0)
    for source, (distance, path_counts) in bfs_results.items():
        for via in distance.keys() - {source}:
            via_distance, via_path_counts = bfs_results[via]
            for target in via_distance.keys() - {source, via}:
                if distance[via] + via_distance[target] == distance[target]:
                    centrality[via] += (
                        path_counts[via] * via_path_counts[target] / path_counts[target]
                    )
    return centrality


def brandes_betweenness(nodes, edges):
    """Compute betweenness for larger graphs with Brandes' algorithm, accumulating dependencies in reverse BFS order."""
    successors = defaultdict(set)
    centrality = dict.fromkeys(nodes, 0.0)
    for src, dst in edges:
        successors[src].add(dst)
    for source in nodes:
        distance, path_counts = shortest_paths(successors, source)
        coefficients = {}
        for node in list(distance)[:0:-1]:
            successor_sum = sum(
                coefficients[succ]
                for succ in successors[node]
                if distance[succ] > distance[node]
            )
            centrality[node] += path_counts[node] * successor_sum
            coefficients[node] = 1 / path_counts[node] + successor_sum
    return centrality


def components(nodes, edges):
    """Label each node with the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    labels = {}
    for node in sorted(nodes):
        if node not in labels:
            labels |= dict.fromkeys(shortest_paths(neighbours, node)[0], node)
    return labels


def modularity(edges, community):
    internal_edge_count = sum(community[src] == community[dst] for src, dst in edges)
    degrees = Counter(community[node] for edge in edges for node in edge)
    return internal_edge_count / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )


def sequential_louvain(edges):
    """Run multi-level Louvain, moving one node at a time until modularity stops improving."""
    community = {node: node for edge in edges for node in edge}
    while level_labels := _run_louvain_level(
        [(community[src], community[dst]) for src, dst in edges]
    ):
        community = {node: level_labels[label] for node, label in community.items()}
    return community


def _run_louvain_level(edges):
    degree = Counter(node for edge in edges for node in edge)
    neighbours = defaultdict(list)
    for src, dst in edges:
        if src != dst:
            neighbours[src].append(dst)
            neighbours[dst].append(src)
    labels = {node: node for node in degree}
    volume = Counter(degree)
    passes, changed = 0, True
    while changed:
        passes, changed = passes + 1, False
        for node in sorted(degree):
            edge_counts = Counter(labels[neighbour] for neighbour in neighbours[node])
            volume[labels[node]] -= degree[node]
            gains = {
                c: 2 * len(edges) * edge_counts[c] - degree[node] * volume[c]
                for c in [labels[node], *edge_counts]
            }
            best_community = max(gains, key=gains.get)
            changed |= best_community != labels[node]
            labels[node] = best_community
            volume[best_community] += degree[node]
    return labels if passes > 1 else None


def pagerank(nodes, edges, iterations):
    out_degree, ranks = Counter(src for src, _ in edges), dict.fromkeys(nodes, 0.15)
    for _ in range(iterations):
        ranks = {
            node: 0.15
            + 0.85
            * sum(ranks[src] / out_degree[src] for src, dst in edges if dst == node)
            for node in nodes
        }
    return ranks


def cashout_pairs(rows, rule):
    """Return the ids of every matching transfer and cash-out by comparing all pairs of rows."""
    return [
        (transfer["tx_id"], cashout["tx_id"])
        for transfer in rows
        for cashout in rows
        if (transfer["tx_type"], cashout["tx_type"], transfer["name_dest"])
        == ("TRANSFER", "CASH_OUT", cashout["name_orig"])
        and (rule.min_gap is None or cashout["step"] - transfer["step"] >= rule.min_gap)
        and cashout["step"] - transfer["step"] <= rule.max_gap
        and abs(transfer["amount"] - cashout["amount"]) / transfer["amount"]
        < rule.tolerance
    ]


def cycles(rows, rule):
    """Return the rows of every time-ordered cycle by enumerating all paths."""
    edges = [
        row
        for row in rows
        if None not in (row["step"], row["amount"]) and row["amount"] >= rule.min_amount
    ]
    paths, cycle_paths = [[edge] for edge in edges], []
    for length in range(2, rule.max_hops + 1):
        paths = [
            [*path, edge]
            for path in paths
            for edge in edges
            if edge["name_orig"] == path[-1]["name_dest"]
            and edge["step"] > path[-1]["step"]
        ]
        if length >= rule.min_hops:
            cycle_paths += [
                path for path in paths if path[-1]["name_dest"] == path[0]["name_orig"]
            ]
    return cycle_paths


def most_similar(receivers, query_ids, candidate_ids, rule):
    """Return each query account's top-k matches by Jaccard similarity of receivers, scoring every candidate."""
    sets = {
        account_id: receiver_ids
        for account_id, receiver_ids in receivers.items()
        if len(receiver_ids) >= rule.min_receivers
    }
    rows = []
    for query_id in sets.keys() & set(query_ids):
        other_ids = (sets.keys() & set(candidate_ids)) - {query_id}
        scores = {
            other_id: len(sets[query_id] & sets[other_id])
            / len(sets[query_id] | sets[other_id])
            for other_id in other_ids
        }
        ranked_matches = sorted(
            (-score, other_id)
            for other_id, score in scores.items()
            if score >= rule.cutoff
        )
        rows += [
            {
                "account_id": query_id,
                "similar_id": other_id,
                "shared_count": len(sets[query_id] & sets[other_id]),
                "score": scores[other_id],
                "similar_rank": rank,
            }
            for rank, (_, other_id) in enumerate(ranked_matches[: rule.top_k], 1)
        ]
    return rows


def area_under_curve(positives, negatives):
    """Compute ROC AUC as the probability that a positive scores above a negative, counting ties as half."""
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
