"""Per-shard HNSW index operations: serialize the index as rows, measure its recall and verify candidate matches."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotewell.llm.arrays import lengths_to_offsets, to_list_array, ranges
from quotewell.llm.hnsw import LANES, Graph, GraphBuilder

# Safety margin so that rounding errors cannot affect decisions to skip a comparison.
_MARGIN = 1e-6

_COMPARISON_BATCH_SIZE = 2**21


def build_shard_index(
    shard: pa.Table, threshold: float, degree: int, beam: int
) -> pa.Table:
    """Build the HNSW graph for a shard and return it as columns on the shard's rows.

    Each vector is assigned a `node` and a `leader`, the row ID of the node's first vector, which it matches.
    Leader rows store the node's `neighbours`, one adjacency list per layer. Vectors are L2-normalized.
    """
    shard = shard.sort_by("draw")
    unit_vectors = _l2_normalize(_to_embedding_matrix(shard))
    builder = GraphBuilder(len(unit_vectors), unit_vectors.shape[1], degree, beam)
    batches = (
        unit_vectors[start : start + LANES]
        for start in range(0, len(unit_vectors), LANES)
    )
    nodes = np.concatenate(
        [builder.insert(batch, threshold + _MARGIN) for batch in batches]
    )
    _, leaders = np.unique(nodes, return_index=True)
    layer_counts = np.zeros(len(nodes), np.int64)
    for links in builder.layers:
        layer_counts[leaders[: len(links)]] += 1
    offsets = lengths_to_offsets(layer_counts)
    adjacency = np.empty((offsets[-1], 2 * degree), np.int32)
    for layer, links in enumerate(builder.layers):
        adjacency[offsets[leaders[: len(links)]] + layer] = links[: len(leaders)]
    return pa.table(
        {
            **{name: shard[name] for name in ("shard", "dimensions", "row")},
            "embedding": _matrix_to_list_array(unit_vectors),
            "node": nodes,
            "leader": shard["row"].take(leaders[nodes]),
            "neighbours": to_list_array(_matrix_to_list_array(adjacency), offsets),
        }
    )


class Shard:
    """The output of `build_shard_index`, sorted by node, with its reconstructed graph."""

    def __init__(self, rows: pa.Table, threshold: float) -> None:
        is_follower = pc.not_equal(rows["row"], rows["leader"]).to_numpy()
        rows = rows.take(
            np.lexsort((rows["row"].to_numpy(), is_follower, rows["node"].to_numpy()))
        )
        self.rows = rows["row"].to_numpy()
        self.nodes = rows["node"].to_numpy()
        self.units = _to_embedding_matrix(rows)
        self.sizes = np.bincount(self.nodes)
        self.threshold = threshold
        self.firsts = lengths_to_offsets(self.sizes)[:-1]
        neighbours = rows["neighbours"].take(self.firsts).combine_chunks()
        layer_counts = neighbours.value_lengths().to_numpy()
        adjacency = (
            neighbours.flatten().flatten().to_numpy().reshape(layer_counts.sum(), -1)
        )
        layers = [
            adjacency[lengths_to_offsets(layer_counts)[:-1][layer_counts > i] + i]
            for i in range(layer_counts.max())
        ]
        self._graph = Graph(self.units[self.firsts], layers)
        leader_angles = _cosines_to_angles(
            np.einsum("ij,ij->i", self.units, self.units[self.firsts[self.nodes]])
        )
        max_angles = np.arccos(threshold) + np.maximum.reduceat(
            leader_angles, self.firsts
        )
        # By the triangle inequality, a query further than this from a node's leader matches no vector in the node.
        self._reach = np.cos(np.minimum(max_angles, np.pi)) - self._graph.cosine_error

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return ranges(self.firsts[nodes], self.sizes[nodes])

    def near_nodes(
        self, queries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, node) pairs, doubling the beam width for queries whose results all match."""
        pairs = []
        for start in range(0, len(queries), LANES):
            pending = np.arange(start, min(start + LANES, len(queries)))
            width = beam
            while pending.size:
                nodes, cosines = self._graph.search(queries[pending], width)
                saturated = (
                    cosines[:, -1] >= self.threshold - self._graph.cosine_error
                ) & (width < len(self.sizes))
                query_idx, rank = np.nonzero(
                    (cosines >= self._reach[nodes]) & ~saturated[:, None]
                )
                pairs.append(np.stack([pending[query_idx], nodes[query_idx, rank]]))
                pending, width = pending[saturated], 2 * width
        return tuple(np.concatenate(pairs, axis=1))

    def audit(self, queries: np.ndarray, beam: int, recall: float) -> tuple[int, float]:
        """Double the beam width until probe queries reach the target recall, measured against brute-force search.

        Half the probes are sampled from the queries. As those may have no matches, the rest are synthetic:
        the shard's own vectors, rotated almost to the threshold. Returns the beam width and its recall.
        """
        rng = np.random.default_rng(0)
        synthetic_probes = _rotate_randomly(
            rng.choice(self.units, LANES), 0.95 * np.arccos(self.threshold), rng
        )
        probes = np.concatenate(
            [
                rng.choice(queries, min(LANES, len(queries)), replace=False),
                synthetic_probes,
            ]
        )
        while True:
            measured_recall = self._recall(probes, beam)
            if measured_recall >= recall or beam >= len(self.sizes):
                return beam, measured_recall
            beam *= 2

    def links_with(
        self, node: int, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the matches between the queries and a node's vectors, per query and per vector.

        Pairwise comparison is skipped when a cluster of near-duplicates lies entirely within a query's radius.
        """
        members = self.units[self.firsts[node] : self.firsts[node] + self.sizes[node]]
        centroid = _l2_normalize(members.sum(axis=0, keepdims=True))[0]
        max_angles = (
            _cosines_to_angles(queries @ centroid)
            + _cosines_to_angles(members @ centroid).max()
        )
        matches_all = max_angles < np.arccos(self.threshold) - _MARGIN
        query_counts = matches_all * len(members)
        member_counts = np.full(len(members), matches_all.sum())
        for block in _blocks(np.flatnonzero(~matches_all), len(members)):
            is_match = queries[block] @ members.T >= self.threshold
            query_counts[block] = is_match.sum(axis=1)
            member_counts += is_match.sum(axis=0)
        return query_counts, member_counts

    def _recall(self, probes: np.ndarray, beam: int) -> float:
        """Return recall macro-averaged over probes, so that one large duplicate cluster cannot mask other misses."""
        retrieved = np.zeros((len(probes), len(self.sizes)), bool)
        retrieved[self.near_nodes(probes, beam)] = True
        n_true, n_found = np.zeros((2, len(probes)))
        for block in _blocks(np.arange(len(probes)), len(self.units)):
            is_match = probes[block] @ self.units.T >= self.threshold
            n_true[block], n_found[block] = is_match.sum(axis=1), (
                is_match & retrieved[block][:, self.nodes]
            ).sum(axis=1)
        return (
            float(np.mean(n_found[n_true > 0] / n_true[n_true > 0]))
            if n_true.any()
            else 1.0
        )


def _blocks(rows: np.ndarray, n_columns: int) -> Iterator[np.ndarray]:
    block_size = max(_COMPARISON_BATCH_SIZE // n_columns, 1)
    return (
        rows[start : start + block_size] for start in range(0, len(rows), block_size)
    )


def _rotate_randomly(
    unit_vectors: np.ndarray, angle: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector by `angle` in a random direction."""
    orthogonal = rng.standard_normal(unit_vectors.shape)
    orthogonal -= (
        np.einsum("ij,ij->i", orthogonal, unit_vectors)[:, None] * unit_vectors
    )
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), _MARGIN)
    return _l2_normalize(np.cos(angle) * unit_vectors + np.sin(angle) * orthogonal)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    # Scaling by a power of two is exact and prevents overflow or underflow when squaring.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
