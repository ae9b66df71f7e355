"""Binary labelling of graph nodes using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut with the smallest source set.

    A positive terminal capacity is an edge from the source to the node; a negative one is an edge from the node to the
    sink. Edges ``(a, b, capacity)`` are undirected. Flow is pushed along shortest augmenting paths. Once a node has no
    augmenting path, all nodes reachable from it are assigned to the source side and skipped in later searches, so long
    chains take roughly linear time.
    """
    excess = list(terminal_capacities)
    residual = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, queue = {start: start}, [start]
            for node in queue:
                if excess[node] < 0:
                    _augment_path(start, node, parents, excess, residual)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not on_source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment_path(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
