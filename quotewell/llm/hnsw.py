"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin 2018) over one shard's unit vectors.

Inserts and searches are batched so that each search step is a single vectorized operation.
"""

import numpy as np

from quotewell.llm.arrays import run_start_mask

# Number of searches per vectorized batch.
LANES = 256

# Graph traversal uses vectors quantized to multiples of 1 / scale. Their dot products are exact in single
# precision, so distances are deterministic across runs and machines.
_QUANTIZATION_SCALE = 2**11

# A beam entry packs the distance, node id and an unexpanded flag into one integer that sorts by distance.
_EMPTY_ENTRY = np.iinfo(np.int64).max - 1


class Graph:
    """An HNSW graph whose layer i links the first `len(layers[i])` nodes. Self-loops pad the adjacency lists."""

    def __init__(self, unit_vectors: np.ndarray, layers: list[np.ndarray]) -> None:
        self._points = _quantize(unit_vectors)
        self.layers = layers
        self.cosine_error = (
            1 + np.sqrt(unit_vectors.shape[1]) / (2 * _QUANTIZATION_SCALE)
        ) ** 2 - 1

    def search(
        self, unit_vectors: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate nearest neighbours, nearest first, and their cosine similarities.

        Similarities are accurate to within `cosine_error`, and empty result slots have a value below -1.
        The search is exhaustive if `beam` is at least the number of nodes.
        """
        queries = _quantize(unit_vectors)
        n_nodes = len(self._points)
        if beam >= n_nodes:
            entries = np.sort(
                _pack_entries(queries @ self._points.T, np.arange(n_nodes)), axis=1
            )
        else:
            entries = self._descend(queries, [beam] + [1] * (len(self.layers) - 1))[0]
        return (
            np.where(entries == _EMPTY_ENTRY, 0, _unpack_nodes(entries)),
            _unpack_dot_products(entries) / _QUANTIZATION_SCALE**2,
        )

    def _descend(self, queries: np.ndarray, beam_widths: list[int]) -> list[np.ndarray]:
        """Search each layer from the best entries of the layer above and return the beams, lowest layer first."""
        layer_beams = [self._measure(queries, np.zeros((len(queries), 1), np.int64))]
        for links, beam in zip(reversed(self.layers), reversed(beam_widths)):
            layer_beams.insert(
                0, self._explore(links, queries, layer_beams[0][:, :beam], beam)
            )
        return layer_beams[:-1]

    def _explore(
        self,
        links: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam: int,
    ) -> np.ndarray:
        """Run beam search on one layer, expanding each beam's nearest unexpanded entry until none remain.

        A node evicted from a beam can never re-enter it, so no visited set is needed.
        """
        best = np.full((len(queries), beam), _EMPTY_ENTRY)
        best[:, : entry_points.shape[1]] = entry_points | (entry_points != _EMPTY_ENTRY)
        active = np.arange(len(queries))
        while active.size:
            current = best[active]
            rows = np.arange(len(active))
            nearest = (current & 1).argmax(axis=1)
            current[rows, nearest] -= 1
            neighbours = (
                self._measure(
                    queries[active], links[_unpack_nodes(current[rows, nearest])]
                )
                | 1
            )
            best[active] = current = _deduplicate_entries(
                np.concatenate([current, neighbours], axis=1)
            )[:, :beam]
            active = active[(current & 1).any(axis=1)]
        return best

    def _measure(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return _pack_entries(
            (self._points.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0], nodes
        )


class GraphBuilder(Graph):
    """Builds a graph incrementally. Vectors must arrive in random order, as the earliest form the upper layers."""

    def __init__(self, capacity: int, dimensions: int, degree: int, beam: int) -> None:
        sizes = [capacity]
        while sizes[-1] >= 4 * degree:
            sizes.append(sizes[-1] // degree)
        layers = [
            np.repeat(np.arange(size, dtype=np.int32)[:, None], 2 * degree, axis=1)
            for size in sizes
        ]
        self._units = np.zeros((capacity, dimensions))
        self._degree = degree
        self._beam = beam
        self.n_nodes = 0
        super().__init__(self._units, layers)

    def insert(self, unit_vectors: np.ndarray, merge_threshold: float) -> np.ndarray:
        """Insert vectors and return the node id assigned to each.

        A vector is merged into a node if their cosine similarity is at least `merge_threshold`. Otherwise,
        a cluster of near-duplicates would saturate nearby beams and keep searches from reaching other nodes.
        """
        points = _quantize(unit_vectors)
        beam_widths = [
            self._beam if self.n_nodes < len(links) else 1 for links in self.layers
        ]
        layer_beams = self._descend(points, beam_widths)
        nodes = _unpack_nodes(layer_beams[0][:, 0])
        unmatched = np.flatnonzero(
            np.einsum("ij,ij->i", unit_vectors, self._units[nodes]) < merge_threshold
        )
        is_similar = np.tril(
            unit_vectors[unmatched] @ unit_vectors[unmatched].T >= merge_threshold, -1
        )
        is_similar &= ~is_similar.any(axis=1)
        is_duplicate = is_similar.any(axis=1)
        distinct = unmatched[~is_duplicate]
        if not distinct.size:
            return nodes
        nodes[distinct] = new_ids = self.n_nodes + np.arange(len(distinct))
        nodes[unmatched[is_duplicate]] = nodes[
            unmatched[is_similar[is_duplicate].argmax(axis=1)]
        ]
        self._units[new_ids], self._points[new_ids], self.n_nodes = (
            unit_vectors[distinct],
            points[distinct],
            new_ids[-1] + 1,
        )
        # Compare vectors within the batch directly, since they are not yet reachable through the graph.
        batch_entries = _pack_entries(points[distinct] @ points[distinct].T, new_ids)
        for links, beam in zip(self.layers, layer_beams):
            if n := np.searchsorted(new_ids, len(links)):
                self._connect(
                    links,
                    new_ids[:n],
                    np.concatenate([beam[distinct[:n]], batch_entries[:n, :n]], axis=1),
                )
        return nodes

    def _connect(
        self, links: np.ndarray, new_ids: np.ndarray, candidates: np.ndarray
    ) -> None:
        """Link new nodes to their selected neighbours in both directions, pruning adjacency lists that overflow."""
        links[new_ids, : self._degree] = neighbours = self._choose(
            new_ids, candidates, self._degree
        )
        order = np.argsort(neighbours.ravel(), kind="stable")
        targets = neighbours.ravel()[order]
        sources = new_ids[order // self._degree]
        run_starts = np.flatnonzero(run_start_mask(targets))
        row = np.cumsum(run_start_mask(targets)) - 1
        targets = targets[run_starts]
        column = np.arange(len(row)) - run_starts[row]
        width = links.shape[1]
        adjacency = np.repeat(targets[:, None], width + column.max() + 1, axis=1)
        adjacency[:, :width], adjacency[row, width + column] = links[targets], sources
        unused = adjacency == targets[:, None]
        links[targets] = np.take_along_axis(
            adjacency, np.argsort(unused, axis=1, kind="stable")[:, :width], axis=1
        )
        overflowing = np.flatnonzero((~unused).sum(axis=1) > width)
        for start in range(0, len(overflowing), LANES):
            rows = overflowing[start : start + LANES]
            nodes = targets[rows]
            links[nodes] = self._choose(
                nodes, self._measure(self._points[nodes], adjacency[rows]), width
            )

    def _choose(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select `count` neighbours per node using the HNSW diversity heuristic.

        Prefer candidates closer to the node than to any selected neighbour, then fill with the nearest remaining.
        """
        candidates = np.where(
            _unpack_nodes(candidates) == nodes[:, None], _EMPTY_ENTRY, candidates
        )
        padded = np.pad(
            candidates,
            ((0, 0), (0, max(count - candidates.shape[1], 0))),
            constant_values=_EMPTY_ENTRY,
        )
        candidates = _deduplicate_entries(padded)[
            :, : max(self._beam, count + self._degree)
        ]
        missing = candidates == _EMPTY_ENTRY
        candidate_ids = np.where(missing, nodes[:, None], _unpack_nodes(candidates))
        points = self._points.take(candidate_ids, axis=0)
        dominates = (
            points @ points.transpose(0, 2, 1)
            > _unpack_dot_products(candidates).astype(np.float32)[:, None, :]
        )
        pruned = missing.copy()
        for rank in range(candidate_ids.shape[1]):
            pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~pruned[:, rank, None]
            )
        order = np.argsort(pruned.astype(np.int8) + missing, axis=1, kind="stable")
        return np.take_along_axis(candidate_ids, order[:, :count], axis=1)


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(unit_vectors * _QUANTIZATION_SCALE).astype(np.float32)


def _pack_entries(dot_products: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (2 * _QUANTIZATION_SCALE**2 - dot_products).astype(
        np.int64
    ) << 32 | nodes << 1


def _unpack_nodes(entries: np.ndarray) -> np.ndarray:
    return (entries & 0xFFFFFFFF) >> 1


def _unpack_dot_products(entries: np.ndarray) -> np.ndarray:
    return 2 * _QUANTIZATION_SCALE**2 - (entries >> 32)


def _deduplicate_entries(entries: np.ndarray) -> np.ndarray:
    """Sort each row and deduplicate it by node in place, preferring the expanded entry."""
    entries.sort(axis=1)
    entries[:, 1:][entries[:, 1:] ^ entries[:, :-1] < 2] = _EMPTY_ENTRY
    entries.sort(axis=1)
    return entries
