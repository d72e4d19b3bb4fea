"""Segmentation lattices that represent every way to split a word into pieces of a fixed subword vocabulary.

As in SentencePiece, each word is prefixed with a space. A line feed marks the end of a text.
Pieces contain whitespace only as their first byte, so a text's lattice is the concatenation of its word lattices.
Likewise, a word can be split between any two bytes that are never adjacent in a piece, which keeps
the lattices small for encoded blobs and for scripts that are written without spaces.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from quotewell.llm.arrays import (
    RankBitVector,
    to_binary_array,
    run_start_mask,
    segment_ids,
)
from quotewell.llm.texts import concat_text_bytes, iter_batch_slices

WORD_START = b" "
END = b"\n"

_LATTICE_BYTES = 2**16


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces stored in a byte trie, with their natural log probabilities.

    Nodes are numbered in breadth-first order. Bit `256 * node + byte` is set if the node has that child, and the
    child's id is the inclusive rank of that bit. `bonds[a, b]` is true if any piece contains the byte bigram (a, b).
    """

    branches: RankBitVector
    piece_at: np.ndarray
    bonds: np.ndarray
    scores: np.ndarray

    @staticmethod
    def of(scores: dict[bytes, float]) -> "Vocabulary":
        """Build a vocabulary with piece ids in input order, appending missing single bytes at the minimum score."""
        scores = {
            piece: score for piece, score in scores.items() if _is_valid_piece(piece)
        }
        min_score = min(scores.values(), default=0.0)
        for byte in range(256):
            scores.setdefault(bytes([byte]), min_score)
        prefixes = {
            piece[:length] for piece in scores for length in range(len(piece) + 1)
        }
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda p: (len(p), p))
            )
        }
        child_mask = np.zeros(256 * len(node_ids), bool)
        piece_ids = np.full(len(node_ids), -1, np.int32)
        child_mask[
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in node_ids if prefix]
        ] = True
        piece_ids[[node_ids[piece] for piece in scores]] = np.arange(len(scores))
        bigram_mask = np.zeros((256, 256), bool)
        for prefix in prefixes:
            if len(prefix) > 1:
                bigram_mask[prefix[-2], prefix[-1]] = True
        log_probs = np.array(list(scores.values()))
        return Vocabulary(
            RankBitVector(child_mask),
            piece_ids,
            bigram_mask,
            log_probs - np.logaddexp.reduce(log_probs),
        )

    @staticmethod
    def read(path: str) -> "Vocabulary":
        """Load the pieces and scores from a SentencePiece model file.

        Unigram model scores are log probabilities. BPE model scores are negated merge ranks, which are
        converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
        if np.all(scores == np.round(scores)):
            scores = -np.log(1 + np.minimum(-scores, len(model)))
        pieces = (
            model.id_to_piece(piece_id).encode().replace("▁".encode(), WORD_START)
            for piece_id in piece_ids
        )
        return Vocabulary.of(dict(zip(pieces, scores)))


class Lattice:
    """Segmentation lattice for a batch of tokens, with one edge per piece match, sorted by offset within the token."""

    def __init__(self, tokens: pa.Array, vocabulary: Vocabulary) -> None:
        # The sentinel byte serves as each token's final node and terminates every trie traversal.
        data, offsets = concat_text_bytes(tokens, END)
        self._first = offsets[:-1]
        self._last = offsets[1:] - 1
        self._token_at = segment_ids(np.diff(offsets))
        starts, ends, piece_ids = _find_edges(
            data,
            np.delete(np.arange(len(data), dtype=np.int32), self._last),
            vocabulary,
        )
        positions = (starts - self._first[self._token_at[starts]]).astype(
            np.min_scalar_type(np.diff(offsets).max())
        )
        order = np.argsort(positions, kind="stable")
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = piece_ids[order]
        self._scores = vocabulary.scores[self._pieces]
        self._n_pieces = len(vocabulary.scores)
        self._steps = np.append(
            np.flatnonzero(run_start_mask(positions[order])), len(order)
        )

    def log_marginals(self) -> np.ndarray:
        """Return each token's log probability, marginalized over all its segmentations."""
        return self._forward()[self._last]

    def expected_uses(self, token_counts: np.ndarray) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by `token_counts`."""
        forward = self._forward()
        backward = self._sweep(
            self._last, self._ends, self._starts, reversed(range(len(self._steps) - 1))
        )
        token_indices = self._token_at[self._starts]
        posteriors = np.exp(
            forward[self._starts]
            + self._scores
            + backward[self._ends]
            - forward[self._last][token_indices]
        )
        return np.bincount(
            self._pieces, posteriors * token_counts[token_indices], self._n_pieces
        )

    def _forward(self) -> np.ndarray:
        return self._sweep(
            self._first, self._starts, self._ends, range(len(self._steps) - 1)
        )

    def _sweep(
        self,
        initial_nodes: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterable[int],
    ) -> np.ndarray:
        """Compute the log probability of reaching each node from its token's initial node, one byte offset per step."""
        log_probs = np.full(len(self._token_at), -np.inf)
        log_probs[initial_nodes] = 0.0
        for step in steps:
            edges = slice(self._steps[step], self._steps[step + 1])
            np.logaddexp.at(
                log_probs,
                targets[edges],
                log_probs[sources[edges]] + self._scores[edges],
            )
        return log_probs


def build_lattices(
    tokens: pa.Array, vocabulary: Vocabulary
) -> Iterator[tuple[Lattice, np.ndarray]]:
    """Split tokens into chunks and yield a lattice per batch of chunks, with each chunk's token index.

    No piece can span a chunk boundary, so a token's probability is the product of its chunk probabilities.
    """
    data, token_offsets = concat_text_bytes(tokens)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.bonds[data[:-1], data[1:]]
    is_boundary[token_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = to_binary_array(data, chunk_offsets)
    for batch_slice in iter_batch_slices(
        chunks, _LATTICE_BYTES, max_rows=_LATTICE_BYTES
    ):
        yield Lattice(chunks[batch_slice], vocabulary), np.searchsorted(
            token_offsets, chunk_offsets[batch_slice], "right"
        ) - 1


def _is_valid_piece(piece: bytes) -> bool:
    return len(piece) > 0 and WORD_START not in piece[1:] and END not in piece[1:]


def _find_edges(
    data: np.ndarray, starts: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, ...]:
    """Traverse the trie from all start offsets at once and return the start, end and piece id of every match."""
    matches = []
    nodes = np.zeros(len(starts), np.int64)
    ends = starts
    while starts.size:
        child_bits = 256 * nodes + data[ends]
        active = np.flatnonzero(vocabulary.branches.are_set(child_bits))
        nodes = vocabulary.branches.ones_before(child_bits[active]).astype(np.int64) + 1
        starts = starts[active]
        ends = ends[active] + 1
        piece_ids = vocabulary.piece_at[nodes]
        matched = np.flatnonzero(piece_ids >= 0)
        matches.append((starts[matched], ends[matched], piece_ids[matched]))
    return tuple(np.concatenate(column) for column in zip(*matches))
