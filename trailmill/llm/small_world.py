"""Hierarchical navigable small world (HNSW) index for a single shard (Malkov and Yashunin, 2018).

Vectors are unit-normalized, so similarity is a dot product. Searches are vectorized across batches of queries.
Each layer is a fixed-width adjacency list with one row per node, padded with the node's own id.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Maximum edges per node in a layer. New nodes start with DEGREE // 2, which is also the size ratio between layers.
DEGREE = 32
BUILD_BEAM_WIDTH = 40
_SEARCH_BATCH_SIZE = 512
_PAIR_BATCH_SIZE = 4_096


@dataclass(frozen=True)
class SmallWorld:
    """HNSW vectors and per-layer edges, top layer first. A layer of ``n`` nodes indexes the first ``n`` vectors."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray) -> "SmallWorld":
        """Build the index in batches that grow with the graph. The vectors must be in random order."""
        layer_sizes = [len(vectors)]
        while layer_sizes[0] > DEGREE:
            layer_sizes.insert(0, math.ceil(layer_sizes[0] / (DEGREE // 2)))
        graph = cls(vectors, [])
        for size in layer_sizes:
            edges = np.repeat(np.arange(size)[:, None], DEGREE, axis=1)
            start = 0
            while start < size:
                new_nodes = np.arange(
                    start,
                    min(start + np.clip(start // 8, DEGREE, _SEARCH_BATCH_SIZE), size),
                )
                graph._insert(edges, new_nodes)
                start += len(new_nodes)
            # Add a ring to keep every node reachable, so that a beam as wide as the graph gives an exhaustive search.
            graph.layers.append(
                _deduplicate_neighbours(
                    np.arange(size),
                    np.column_stack([edges, np.roll(np.arange(size), -1)]),
                )
            )
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run an approximate range search, yielding batches of unique (query, node) pairs that meet ``min_similarity``.

        Beam search matches are expanded through all matching neighbours, so ``beam`` does not limit the result size.
        """
        edges = self.layers[-1]
        for batch_start in range(0, len(queries), _SEARCH_BATCH_SIZE):
            batch = queries[batch_start : batch_start + _SEARCH_BATCH_SIZE]
            nodes, similarities = self._search(edges, batch, self._descend(batch), beam)
            query_idx, beam_idx = np.nonzero(similarities >= min_similarity)
            frontier = query_idx * len(edges) + nodes[query_idx, beam_idx]
            visited = np.zeros(len(batch) * len(edges), bool)
            visited[frontier] = True
            pending = [frontier]
            while pending:
                query_idx, node_idx = np.divmod(pending.pop(), len(edges))
                yield batch_start + query_idx, node_idx
                candidates = (query_idx[:, None] * len(edges) + edges[node_idx]).ravel()
                candidates = np.unique(candidates[~visited[candidates]])
                visited[candidates] = True
                for start in range(0, len(candidates), _PAIR_BATCH_SIZE):
                    pairs = candidates[start : start + _PAIR_BATCH_SIZE]
                    query_idx, node_idx = np.divmod(pairs, len(edges))
                    pending.append(
                        pairs[
                            np.einsum(
                                "ij,ij->i", batch[query_idx], self.vectors[node_idx]
                            )
                            >= min_similarity
                        ]
                    )

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """Greedily search the upper layers to find each query's entry point into the layer below them."""
        entry_points = np.zeros(len(queries), np.intp)
        for edges in self.layers:
            if len(edges) < len(self.vectors):
                entry_points = self._search(edges, queries, entry_points, 1)[0][:, 0]
        return entry_points

    def _search(
        self,
        edges: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> tuple[np.ndarray, ...]:
        """Find each query's nearest ``beam`` nodes and similarities by best-first search. Empty slots score -inf."""
        active = np.arange(len(queries))
        nodes = np.repeat(entry_points[:, None], beam, axis=1)
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        similarities[:, :1] = self._similarities(queries, nodes[:, :1])
        unexpanded = similarities.copy()
        visited = np.zeros((len(queries), len(edges)), bool)
        visited[active, entry_points] = True
        while len(active):
            best_idx = unexpanded[active].argmax(axis=1)
            unexpanded[active, best_idx] = -np.inf
            neighbours = edges[nodes[active, best_idx]]
            scores = np.where(
                visited[active[:, None], neighbours],
                -np.inf,
                self._similarities(queries[active], neighbours),
            )
            visited[active[:, None], neighbours] = True
            top_idx = np.argpartition(
                np.hstack([similarities[active], scores]), -beam, axis=1
            )[:, -beam:]
            top_idx += np.arange(len(active))[:, None] * (beam + edges.shape[1])
            for beam_values, new_values in (
                (nodes, neighbours),
                (similarities, scores),
                (unexpanded, scores),
            ):
                beam_values[active] = np.hstack([beam_values[active], new_values]).take(
                    top_idx
                )
            active = active[unexpanded[active].max(axis=1) > -np.inf]
        return nodes, similarities

    def _insert(self, edges: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add bidirectional edges between new nodes and their nearest neighbours, both existing and new."""
        queries = self.vectors[new_nodes]
        candidates = new_nodes[
            np.argsort(-queries @ queries.T, axis=1, kind="stable")[:, : DEGREE // 2]
        ]
        if new_nodes[0] > 0:
            entry_points = np.minimum(self._descend(queries), new_nodes[0] - 1)
            candidates = np.hstack(
                [
                    candidates,
                    self._search(edges, queries, entry_points, BUILD_BEAM_WIDTH)[0],
                ]
            )
        neighbours = self._diverse(
            new_nodes, _deduplicate_neighbours(new_nodes, candidates)
        )[:, : DEGREE // 2]
        edges[new_nodes, : neighbours.shape[1]] = neighbours

        by_target = np.argsort(neighbours, axis=None, kind="stable")
        targets, starts, rows = np.unique(
            neighbours.take(by_target), return_index=True, return_inverse=True
        )
        incoming = np.repeat(targets[:, None], DEGREE // 2, axis=1)
        incoming[rows, (np.arange(len(rows)) - starts[rows]) % (DEGREE // 2)] = (
            new_nodes[by_target // neighbours.shape[1]]
        )
        merged = _deduplicate_neighbours(targets, np.hstack([edges[targets], incoming]))
        overflow_rows = np.flatnonzero(merged[:, DEGREE] != targets)
        for start in range(0, len(overflow_rows), _SEARCH_BATCH_SIZE):
            batch_rows = overflow_rows[start : start + _SEARCH_BATCH_SIZE]
            merged[batch_rows] = self._diverse(targets[batch_rows], merged[batch_rows])
        edges[targets] = merged[:, :DEGREE]

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Rank candidates by similarity, moving those closer to a selected candidate than to their node to the end."""
        scores = np.where(
            candidates == nodes[:, None],
            -np.inf,
            self._similarities(self.vectors[nodes], candidates),
        )
        order = np.argsort(-scores, axis=1, kind="stable")
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        candidate_vectors = self.vectors[candidates]
        pairwise = candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        is_pruned = np.zeros(candidates.shape, bool)
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= ~is_pruned[:, rank, None] & (
                pairwise[:, rank, rank + 1 :] > scores[:, rank + 1 :]
            )
        return np.take_along_axis(
            candidates, np.argsort(is_pruned, axis=1, kind="stable"), 1
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]


def _deduplicate_neighbours(nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Deduplicate each node's neighbours and pad the end of its row with its own id."""
    edges = np.sort(edges, axis=1)
    edges = np.where(np.diff(edges, axis=1, prepend=-1) == 0, nodes[:, None], edges)
    return np.take_along_axis(
        edges, np.argsort(edges == nodes[:, None], axis=1, kind="stable"), 1
    )
