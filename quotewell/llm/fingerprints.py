"""Order MinHash fingerprints (Marçais et al. 2019), whose similarity decreases as edit distance increases.

Standard MinHash treats a text as a set of k-mers, ignoring repetition and order. Order MinHash tags each
k-mer with its occurrence number. Each fingerprint slot ranks the tagged k-mers by its own random
permutation, selects the first few, restores their text order and hashes the resulting tuple.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.arrays import bind_once
from quotewell.llm.arrays import (
    GOLDEN_GAMMA,
    rows_to_binary_array,
    run_start_mask,
    mix64,
    segment_ids,
    ranges,
)
from quotewell.llm.columns import restore_input_columns, stash_input_columns
from quotewell.llm.texts import (
    concat_text_bytes,
    sliding_uint64_view,
    iter_batch_slices,
    use_small_batches,
)

# Keep chunks small enough for their arrays to fit in the CPU cache.
_MAX_CHUNK_BYTES = 2**16
_MAX_CHUNK_ROWS = 128

# Block size for hashing and numbering the k-mers of long texts.
_BLOCK_KMERS = 2**17

# Average number of extra candidates per slot, beyond those it selects, before the horizon is extended.
_SPARE_ARRIVALS = 10

_UINT64_MAX = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class OrderMinHash:
    """A sketch of `n_slots` 4-byte hashes, each covering `tuple_length` k-mers of `kmer_bytes` UTF-8 bytes."""

    kmer_bytes: int = 8
    tuple_length: int = 2
    n_slots: int = 64

    def __post_init__(self) -> None:
        if self.kmer_bytes < 1 or self.tuple_length < 1:
            raise ValueError("k-mers and tuples cannot be empty")
        if self.n_slots not in [2**power for power in range(11)]:
            raise ValueError("the number of slots must be a power of two up to 1024")

    def likeness(self, fingerprint: Column, other: Column) -> Column:
        """Estimate the fraction of k-mers that two texts share in the same order, from 0 to 1.

        A slot matches only if its whole tuple does, so this takes the `tuple_length`-th root of the match rate.
        """

        def count_matching_slots(pair: Column) -> Column:
            starts = F.sequence(F.lit(1), F.lit(4 * self.n_slots), F.lit(4))
            return F.size(
                F.filter(
                    starts,
                    lambda pos: F.substring(pair[0], pos, 4)
                    == F.substring(pair[1], pos, 4),
                )
            )

        # A column referenced inside a lambda would be shadowed by an alias of the same name in the caller's select.
        return (
            bind_once(F.array(fingerprint, other), count_matching_slots) / self.n_slots
        ) ** (1 / self.tuple_length)

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return the signature matrix, with one row per text and one column per slot."""
        kmers = _Kmers(texts, self.kmer_bytes, at_least=self.tuple_length)
        slots = np.zeros(len(texts) * self.n_slots, np.uint64)
        for positions in np.sort(self._select(kmers), axis=0):
            slots = mix64(slots * GOLDEN_GAMMA + kmers.hashes(positions))
        return slots.astype("<u4").reshape(len(texts), self.n_slots)

    def _select(self, kmers: "_Kmers") -> np.ndarray:
        """Return the positions of the first `tuple_length` k-mers in each slot's ranking, for every text.

        Ranking every k-mer per slot would cost O(slots * text length). Instead, each k-mer probes the slots
        in its own order, one per round, at a random time within the round, and slots rank k-mers by arrival
        time. Only arrivals before a time horizon are generated, and the horizon doubles until all slots are full.
        """
        horizons = self.n_slots * (self.tuple_length + _SPARE_ARRIVALS) / kmers.counts
        n_cells = len(horizons) * self.n_slots
        while True:
            positions, rows, hashes, time_left = _select_candidate_kmers(
                kmers, horizons
            )
            n_rounds = np.minimum(np.ceil(time_left), self.n_slots).astype(np.int64)
            candidate_ids = segment_ids(n_rounds)
            rounds = ranges(0, n_rounds)
            seeds = np.repeat(mix64(hashes + GOLDEN_GAMMA).view(np.int64), n_rounds)
            cells = rows[candidate_ids] * self.n_slots + (
                (seeds + rounds * (seeds >> 32 | 1)) & (self.n_slots - 1)
            )
            arrivals = rounds.view(np.uint64) << 53 | hashes[candidate_ids] >> 11
            selected = np.empty((self.tuple_length, n_cells), np.int64)
            for rank_positions in selected:
                min_arrivals = np.full(n_cells, _UINT64_MAX)
                np.minimum.at(min_arrivals, cells, arrivals)
                min_indices = np.flatnonzero(arrivals == min_arrivals[cells])
                rank_positions[cells[min_indices]] = positions[
                    candidate_ids[min_indices]
                ]
                arrivals[min_indices] = _UINT64_MAX
            unfilled = (
                (min_arrivals == _UINT64_MAX).reshape(-1, self.n_slots).any(axis=1)
            )
            if not unfilled.any():
                return selected
            horizons[unfilled] *= 2


def add_fingerprints(
    docs: DataFrame,
    sketch: OrderMinHash = OrderMinHash(),
    text: str = "text",
    result: str = "fingerprint",
) -> DataFrame:
    """Add a binary fingerprint of the full text to each row, without a shuffle.

    Fingerprints depend only on the text, so identical texts and duplicate rows get the same fingerprint
    regardless of id. Null is treated as empty, any text length is supported, and empty input returns no rows.
    """

    @F.arrow_udf("binary")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [
            sketch.signatures(texts[part])
            for part in iter_batch_slices(texts, _MAX_CHUNK_BYTES, _MAX_CHUNK_ROWS)
        ]
        return rows_to_binary_array(np.concatenate(parts))

    use_small_batches(docs.sparkSession)
    return restore_input_columns(
        stash_input_columns(docs, text).withColumn(result, fingerprint(text)),
        docs,
        result,
    )


class _Kmers:
    """The k-mers of a batch of texts, stored as sorted keys that pack the upper 32 hash bits and the position.

    Texts are padded with a byte that never occurs in UTF-8, so even an empty text has `at_least` k-mers.
    """

    def __init__(self, texts: pa.Array, length: int, at_least: int) -> None:
        lookahead = length + 7
        data, self._bounds = concat_text_bytes(texts, b"\xff" * (at_least + lookahead))
        self._loads, self._length, self.counts = (
            sliding_uint64_view(data),
            length,
            np.diff(self._bounds) - lookahead,
        )
        self._keys = ranges(self._bounds[:-1], self.counts)
        for _, block in self._blocks():
            block |= self.hashes(block).view(np.int64) >> 32 << 32
        self._keys.sort()
        self._row_at = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(self._bounds)
        )

    def hashes(self, positions: np.ndarray) -> np.ndarray:
        hashes = np.uint64(0)
        for offset in range(0, self._length, 8):
            unused_bits = 8 * max(offset + 8 - self._length, 0)
            hashes = mix64(hashes + (self._loads[offset:][positions] << unused_bits))
        return hashes

    def numbered(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each block's k-mer positions, text indices and hashes of (k-mer, occurrence number)."""
        for start, block in self._blocks():
            positions = block & 0xFFFFFFFF
            indices = np.arange(start, start + len(block))
            kmers = block ^ positions
            rows = self._row_at[positions]
            run_starts = indices * run_start_mask(kmers, rows)
            # A block may start partway through a run of the same k-mer.
            run_starts[0] = np.searchsorted(
                self._keys, kmers[0] | self._bounds[rows[0]]
            )
            occurrences = indices - np.maximum.accumulate(run_starts)
            yield positions, rows, mix64((kmers | occurrences).view(np.uint64))

    def _blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        for start in range(0, len(self._keys), _BLOCK_KMERS):
            yield start, self._keys[start : start + _BLOCK_KMERS]


def _select_candidate_kmers(
    kmers: _Kmers, horizons: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the tagged k-mers that first arrive before their text's horizon, with the time left in rounds."""
    candidates = []
    for positions, rows, hashes in kmers.numbered():
        time_left = horizons[rows] - (hashes >> 11).view(np.int64) * 2.0**-53
        eligible = np.flatnonzero(time_left > 0)
        candidates.append(
            (positions[eligible], rows[eligible], hashes[eligible], time_left[eligible])
        )
    return tuple(np.concatenate(column) for column in zip(*candidates))
