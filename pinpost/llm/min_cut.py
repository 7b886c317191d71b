"""Minimum-cost binary labelling of nodes, solved as a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the smallest node set that maximises total gain minus cut weight.

    A positive gain is a capacity from the source and a negative gain is a capacity to the sink.
    Edges (u, v, weight) are undirected. The maximum flow is computed with Dinic's algorithm.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, weight in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + weight
    while True:
        sources = [node for node, amount in enumerate(excess) if amount > 0]
        levels = _levels(residual, sources)
        if all(excess[node] >= 0 for node in levels):
            return [node in levels for node in range(len(gains))]
        level_graph = {
            u: [v for v in residual[u] if levels.get(v) == levels[u] + 1]
            for u in levels
        }
        for source in sources:
            _push_excess_flow(source, excess, residual, level_graph)


def _levels(residual: list[dict[int, int]], sources: list[int]) -> dict[int, int]:
    """Return the BFS distance from the sources to each reachable node in the residual graph."""
    levels = dict.fromkeys(sources, 0)
    queue = list(sources)
    for u in queue:
        for v, capacity in residual[u].items():
            if capacity and v not in levels:
                levels[v] = levels[u] + 1
                queue.append(v)
    return levels


def _push_excess_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push a node's excess to the sink along shortest augmenting paths, pruning dead ends."""
    path = [source]
    while path and excess[source] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
