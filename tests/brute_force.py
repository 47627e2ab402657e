"""Brute-force reference implementations used to verify the operators."""

import math
from collections import Counter, defaultdict
from itertools import combinations, pairwise

from weftline.functions.text import TERM_SEPARATORS, WORD_SEPARATORS


def _split_on_separators(text, separators):
    return "".join(
        " " if character in separators else character for character in text
    ).split(" ")


def words(text):
    tokens = (
        token.lower() for token in _split_on_separators(text or "", WORD_SEPARATORS)
    )
    return [token for token in tokens if token and "a" <= token[0] <= "z"]


def terms(text):
    tokens = _split_on_separators((text or "").lower(), TERM_SEPARATORS)
    return [token for token in tokens if token and "a" <= token[0] <= "z"]


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def spelling_variants(counts, query_terms=None):
    """Yield ``spelling_variants`` rows for ``query_terms`` (default: all) by comparing all pairs."""
    for term in query_terms or counts:
        candidates = [
            (-counts[other], n_edits, other)
            for other in counts
            if 5 * abs(len(term) - len(other))
            <= (max_len := max(len(term), len(other)))
            and 5 * (n_edits := edit_distance(term, other)) <= max_len
        ]
        _, n_edits, preferred = min(candidates)
        yield term, counts[term], len(candidates) - 1, preferred, n_edits


def recurring_phrases(texts, min_lines):
    counts = Counter()
    for line in map(terms, texts):
        spans = combinations(range(len(line)), 2)
        counts.update({" ".join(line[first : last + 1]) for first, last in spans})
    frequent = {phrase: count for phrase, count in counts.items() if count >= min_lines}
    for phrase, count in frequent.items():
        if (
            sum(
                n == count and f" {phrase} " in f" {other} "
                for other, n in frequent.items()
            )
            == 1
        ):
            yield phrase, phrase.count(" ") + 1, count


def valid_edges(edges):
    return [
        edge for edge in edges if None not in edge and all(map(math.isfinite, edge))
    ]


def get_nodes(edges):
    return {node for edge in valid_edges(edges) for node in edge[:2]}


def best_routes(edges, source, max_hops=None):
    """Return shortest paths as node -> (dist, hops, route), using Bellman-Ford relaxation."""
    best = {source: (0, 0, (source,))}
    for _ in range(len(get_nodes(edges)) if max_hops is None else max_hops):
        previous = dict(best)
        for src, dst, weight in valid_edges(edges):
            if src in previous:
                dist, hops, route = previous[src]
                candidate = (dist + weight, hops + 1, (*route, dst))
                best[dst] = min(best.get(dst, candidate), candidate)
    return best


def alternative_routes(edges, source):
    """Yield the expected ``alternative_routes`` rows by enumerating all simple paths."""
    weights = {
        (src, dst): weight
        for src, dst, weight in sorted(valid_edges(edges), reverse=True)
    }
    routes = [(0, 0, (source,))]
    for dist, hops, route in routes:
        out_edges = [
            (dst, weight) for (src, dst), weight in weights.items() if src == route[-1]
        ]
        routes += [
            (dist + w, hops + 1, (*route, dst))
            for dst, w in out_edges
            if dst not in route
        ]
    for node in {route[-1] for _, _, route in routes} - {source}:
        best, *others = sorted(entry for entry in routes if entry[2][-1] == node)
        detours = [
            (
                *edge,
                next(
                    (d for d, _, route in others if edge not in pairwise(route)), None
                ),
            )
            for edge in pairwise(best[2])
        ]
        worst = max(
            detours, key=lambda detour: math.inf if detour[2] is None else detour[2]
        )
        yield node, best[0], *(others[0][::2] if others else (None, None)), *worst


def spanning_forest(edges):
    """Return the minimum spanning forest as (node1, node2, weight, component), using Kruskal."""
    components, forest = {node: {node} for node in get_nodes(edges)}, []
    for weight, a, b in sorted(
        (weight, min(a, b), max(a, b)) for a, b, weight in valid_edges(edges)
    ):
        if components[a] is not components[b]:
            small, large = sorted((components[a], components[b]), key=len)
            large |= small
            components |= dict.fromkeys(small, large)
            forest.append((a, b, weight))
    return [(*edge, min(components[edge[0]])) for edge in forest]


def contract_chains(edges, keep_nodes):
    """Yield (src, next_node, dst, weight, route) by traversing each chain between junctions."""
    weights = {
        (a, b): weight
        for a, b, weight in sorted(valid_edges(edges), reverse=True)
        if a != b
    }
    neighbors = build_adjacency([*weights, *reverse_edges(weights)])
    junctions = {
        node for node in neighbors if node in keep_nodes or len(neighbors[node]) != 2
    }
    components = [bfs_distances(neighbors, node).keys() for node in neighbors]
    junctions |= {
        min(component) for component in components if not component & junctions
    }
    for route in (list(edge) for edge in weights if edge[0] in junctions):
        while route[-1] not in junctions:
            route += neighbors[route[-1]] - {route[-2]}
        if all(edge in weights for edge in pairwise(route)):
            yield route[0], route[1], route[-1], sum(
                map(weights.get, pairwise(route))
            ), route


def failure_points(edges):
    """Yield ``failure_points`` rows (bridges and cut vertices) by removing each edge and node."""
    undirected_edges = {
        (min(a, b), max(a, b)) for a, b, _ in valid_edges(edges) if a != b
    }
    adj = build_adjacency([*undirected_edges, *reverse_edges(undirected_edges)])
    for a, b in [*undirected_edges, *((node, node) for node in adj)]:
        component = bfs_distances(adj, a).keys()
        subgraph = {
            n: adj[n] - {a, b} if a == b or n in (a, b) else adj[n] for n in component
        }
        unvisited = component - {a} if a == b else set(component)
        sizes = []
        while unvisited:
            reachable = bfs_distances(subgraph, min(unvisited)).keys()
            unvisited -= reachable
            sizes.append(len(reachable))
        if len(sizes) > 1:
            kind = "node" if a == b else "road"
            yield kind, a, b, min(component), len(sizes), sum(sizes) - max(sizes)


def core_numbers(links):
    """Yield (node, n_neighbors, core) by repeatedly removing a minimum-degree node."""
    adj = {
        node: neighbors - {node}
        for node, neighbors in build_adjacency(links + reverse_edges(links)).items()
    }
    degrees = {node: len(neighbors) for node, neighbors in adj.items()}
    core = 0
    while adj:
        node = min(adj, key=lambda node: len(adj[node]))
        core = max(core, len(adj[node]))
        for neighbor in adj.pop(node):
            adj[neighbor].remove(node)
        yield node, degrees[node], core


def build_adjacency(links):
    adjacency = defaultdict(set)
    for src, dst, *_ in valid_edges(links):
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(edges):
    return [(dst, src, *rest) for src, dst, *rest in edges]


def bfs_distances(adjacency, start):
    hops, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] - hops.keys():
            hops[neighbor] = hops[node] + 1
            queue.append(neighbor)
    return hops


def strong_components(links):
    adjacency = build_adjacency(links)
    reachable = {node: bfs_distances(adjacency, node) for node in get_nodes(links)}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in reachable
    }
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def weak_components(links):
    return strong_components([*links, *reverse_edges(links)])


def modularity(links, community):
    edges = {edge for a, b in valid_edges(links) if a != b for edge in ((a, b), (b, a))}
    volume = Counter(community[a] for a, _ in edges)
    internal_fraction = sum(community[a] == community[b] for a, b in edges) / len(edges)
    return internal_fraction - sum(
        (total / len(edges)) ** 2 for total in volume.values()
    )


def similar_pairs(sets, threshold, weight_fn=len):
    """Return (id1, id2, similarity) rows by computing the Jaccard similarity of every pair."""
    return [
        (id1, id2, similarity)
        for (id1, set1), (id2, set2) in combinations(sorted(sets.items()), 2)
        if set1 & set2
        and (similarity := weight_fn(set1 & set2) / weight_fn(set1 | set2)) >= threshold
    ]


def area_under_curve(scored_rows):
    """Return the ROC AUC of (score, label) rows: the probability a positive outranks a negative."""
    positives = [score for score, label in scored_rows if label]
    negatives = [score for score, label in scored_rows if not label]
    wins = sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
    return wins / (len(positives) * len(negatives))
