"""A compressed FM-index over one shard's word sequences, with search vectorized across sequences.

The index follows Ferragina and Manzini (2000). Matching statistics follow Ohlebusch, Gog and Kügel (2010).
"""

import numpy as np

from quotewell.llm.arrays import RankBitVector, lengths_to_offsets, run_start_mask


class FMIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, with a longest common prefix (LCP) array.

    Sequence i is `symbols[offsets[i]:offsets[i + 1]]`. The text and its suffix array are not stored.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        text = np.insert(
            symbols.astype(np.int64), offsets[1:], symbols.max(initial=-1) + 1
        )
        counts = np.bincount(text)
        frequency_order = np.argsort(-counts, kind="stable")
        self._letters = np.argsort(frequency_order)
        text = self._letters[text]
        counts = np.trim_zeros(counts[frequency_order])
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text, counts)
        self._size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1], counts)
        self._common = _MinSegmentTree(lcp)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, min_counts: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest sufficiently frequent match starting at each position.

        A match in sequence i must occur at least `min_counts[i]` times. Sequences are scanned right to left:
        a match grows by one backward-search step per symbol and is truncated on the right whenever its count
        would fall below the minimum.
        """
        symbol_ids = self._letters[symbols]
        lengths = np.zeros(len(symbols), np.int64)
        position, start = offsets[1:] - 1, offsets[:-1]
        match_len = np.zeros(len(start), np.int64)
        intervals = np.stack([match_len, match_len + self._size])
        while (active := position >= start).any():
            if not active.all():
                position, start, match_len, min_counts = (
                    x[active] for x in (position, start, match_len, min_counts)
                )
                intervals = intervals[:, active]
            extended = self.transform.step_back(symbol_ids[position], intervals)
            can_extend = extended[1] - extended[0] >= min_counts
            must_shorten = ~can_extend & (match_len > 0)
            intervals = np.where(can_extend, extended, intervals)
            match_len += can_extend
            lengths[position] = match_len
            position -= ~must_shorten
            intervals[:, must_shorten], match_len[must_shorten] = self._shortened(
                intervals[:, must_shorten]
            )
        return lengths

    def _shortened(self, intervals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffix array interval and length of each match's longest prefix with a higher count."""
        length = self._common.at(intervals).max(axis=0)
        parents = np.repeat([[0], [self._size]], len(length), axis=1)
        nonempty = length > 0
        parents[0, nonempty] = self._common.nearest_below(
            intervals[0, nonempty], length[nonempty], -1
        )
        parents[1, nonempty] = self._common.nearest_below(
            intervals[1, nonempty], length[nonempty], 1
        )
        return parents, length


class WaveletTree:
    """A sequence stored as one bit vector per level of a Shannon code, using space close to its entropy.

    Symbols are numbered by descending frequency, and `counts` holds their occurrence counts.
    """

    def __init__(self, sequence: np.ndarray, counts: np.ndarray) -> None:
        code_lengths = np.maximum(np.ceil(np.log2(len(sequence) / counts)), 1).astype(
            np.int64
        )
        depth = int(code_lengths[-1])
        self._codes = lengths_to_offsets(1 << (depth - code_lengths))[:-1]
        self._levels = []
        symbol_starts = lengths_to_offsets(counts)
        codes = self._codes[sequence]
        for level in range(depth):
            # Symbols whose codes are exhausted are the most frequent and are already sorted before `base`.
            first_symbol = np.searchsorted(code_lengths, level, "right")
            shift = depth - level - 1
            base = symbol_starts[first_symbol]
            first_child = self._codes[first_symbol] >> shift
            children = np.arange(first_child, (self._codes[-1] >> shift | 1) + 1)
            child_starts = symbol_starts[
                np.searchsorted(self._codes, children << shift)
            ]
            tree_level = _WaveletLevel(
                RankBitVector(codes[base:] >> shift & 1 == 1),
                shift,
                first_child,
                child_starts,
            )
            self._levels.append(tree_level)
            codes[tree_level.descend(codes[base:], np.arange(base, len(codes)))] = (
                codes[base:].copy()
            )

    def step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: for each symbol, count all smaller symbols plus equal ones before its row."""
        order = np.argsort(symbols)
        codes = self._codes[symbols[order]]
        rows = rows[:, order]
        for level in self._levels:
            n_done = np.searchsorted(codes, level.first_child << level.shift)
            if n_done == len(codes):
                break
            rows[:, n_done:] = level.descend(codes[n_done:], rows[:, n_done:])
        mapped_rows = np.empty_like(rows)
        mapped_rows[:, order] = rows
        return mapped_rows

    @property
    def nbytes(self) -> int:
        return self._codes.nbytes + sum(
            level.bits.nbytes + level.offsets.nbytes for level in self._levels
        )


class _WaveletLevel:
    """All nodes at one depth of a wavelet tree, stored contiguously."""

    def __init__(
        self,
        bits: RankBitVector,
        shift: int,
        first_child: int,
        child_starts: np.ndarray,
    ) -> None:
        self.bits = bits
        self.shift = shift
        self.first_child = first_child
        self._base = child_starts[0]
        ones_before_node = bits.ones_before(child_starts[0::2] - self._base)
        self.offsets = (
            np.stack([ones_before_node, child_starts[1::2] - ones_before_node], 1)
            .astype(np.int32)
            .ravel()
        )

    def descend(self, codes: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map each position into the child node selected by its code."""
        child = codes >> self.shift
        ones = self.bits.ones_before(positions - self._base)
        return self.offsets[child - self.first_child] + np.where(
            child & 1, ones, positions - ones
        )


class _MinSegmentTree:
    """A range-minimum segment tree over small integers with a zero sentinel at each end."""

    def __init__(self, values: np.ndarray) -> None:
        self._leaves = width = 1 << len(values).bit_length()
        self._tree = np.zeros(2 * width, np.min_scalar_type(values.max()))
        self._tree[width : width + len(values)] = values
        while width := width // 2:
            children = self._tree[2 * width : 4 * width]
            self._tree[width : 2 * width] = np.minimum(children[0::2], children[1::2])

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self._tree[positions + self._leaves]

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find the first index with a value below the limit, starting at each position and moving in `direction`."""
        node = positions + self._leaves
        near_side = int(direction < 0)
        active = np.flatnonzero(self._tree[node] >= limits)
        while active.size:
            adjacent = node[active] + direction
            node[active] = next_node = adjacent >> (adjacent & 1 == near_side)
            active = active[self._tree[next_node] >= limits[active]]
        active = np.flatnonzero(node < self._leaves)
        while active.size:
            near_child = 2 * node[active] + near_side
            node[active] = child = near_child + direction * (
                self._tree[near_child] >= limits[active]
            )
            active = active[child < self._leaves]
        return node - self._leaves


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with the LCP of each suffix and its predecessor.

    The text must end in a separator. Each separator gets a unique rank, so matches never cross one.
    """
    size = len(text)
    rank = lengths_to_offsets(counts)[text]
    rank[text == text[-1]] += np.arange(counts[text[-1]])
    ranks = []
    while True:
        span = 1 << len(ranks)
        ranks.append(rank.astype(np.int32))
        rank_pairs = rank * size
        rank_pairs[:-span] += rank[span:]
        suffix_array = np.argsort(rank_pairs)
        rank[suffix_array] = np.cumsum(run_start_mask(rank_pairs[suffix_array])) - 1
        if rank[suffix_array[-1]] == size - 1:
            break
    lcp = np.zeros(size - 1, np.int64)
    while ranks:
        rank = ranks.pop()
        lcp += (rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]) * (
            1 << len(ranks)
        )
    return suffix_array, np.pad(lcp, 1)
