"""Pack tokenized documents into as few fixed-length sequences as possible, splitting only oversized documents."""

import math
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotewell.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    ranges,
)
from quotewell.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    select_columns,
)
from quotewell.llm.texts import iter_batch_slices, use_small_batches
from quotewell.llm.tokens import Encoder
from quotewell.operators.joins import row_hash

# Approximate number of documents packed together. Each pool wastes part of its last sequence.
DOCUMENTS_PER_POOL = 2**14

_TOKENIZE_BATCH_BYTES = 4 * 2**20


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Split documents into pieces with `tokenize_and_split` and pack them into sequences with `pack_pieces`."""
    return pack_pieces(
        tokenize_and_split(docs, tokenizer_path, capacity, end_id),
        capacity,
        compute_pool_count(docs),
    )


def compute_pool_count(docs: DataFrame) -> int:
    return max(math.ceil(docs.count() / DOCUMENTS_PER_POOL), 1)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Only a document's first piece can be shorter than `capacity`. Returns `doc_id`, `piece` (zero-based),
    `start` (token offset in the document), `length` and `ids` (little-endian uint32). Null or empty text
    yields only `end_id`. Duplicate rows each produce their own pieces, and a null `doc_id` is preserved.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], _TOKENIZE_BATCH_BYTES):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                n_full, remainder = np.divmod(np.diff(offsets), capacity)
                row_indices = segment_ids(n_full + 1)
                piece_indices = ranges(0, n_full + 1)
                end = remainder[row_indices] + 1 + piece_indices * capacity
                start = np.maximum(end - capacity, 0)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][batch_slice].take(row_indices),
                        "piece": piece_indices.astype(np.int32),
                        "start": start,
                        "length": end - start,
                        "ids": to_binary_array(
                            np.insert(ids, offsets[1:], end_id),
                            lengths_to_offsets(end - start),
                        ),
                    }
                )
        # Python workers are reused, so release the memory Arrow would retain from the encoder's hash tables.
        del encoder
        pa.default_memory_pool().release_unused()

    use_small_batches(docs.sparkSession)
    return select_columns(docs, "doc_id", "text").mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int, n_pools: int) -> DataFrame:
    """Add `sequence_id` and `offset` (contiguous from 0) to pieces with a `length` between 1 and `capacity`.

    Pieces are distributed round-robin, so each pool reflects the corpus's length distribution regardless of
    input order. Full pieces are streamed through; the rest are packed by `bin_pack_lengths`. Ties are broken
    by row hash, so task retries produce the same placement. Empty input returns no rows.
    """
    stashed_df = stash_input_columns(pieces, "length")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences, buffered = 0, []
        for batch in batches:
            n_full = int(np.sum(batch["length"].to_numpy() == capacity))
            yield _append_placement_columns(
                batch[:n_full],
                np.arange(n_full) + n_sequences,
                np.zeros(n_full, np.int64),
            )
            n_sequences += n_full
            if n_full < len(batch):
                buffered.append(batch[n_full:])
        sequences, offsets = bin_pack_lengths(
            [n for batch in buffered for n in batch["length"].to_pylist()], capacity
        )
        for batch in buffered:
            yield _append_placement_columns(
                batch, sequences[: len(batch)] + n_sequences, offsets[: len(batch)]
            )
            sequences = sequences[len(batch) :]
            offsets = offsets[len(batch) :]

    pools_df = stashed_df.repartition(n_pools).sortWithinPartitions(
        F.desc("length"), row_hash(stashed_df)
    )
    packed_df = pools_df.mapInArrow(
        pack_partition,
        StructType(list(stashed_df.schema))
        .add("sequence", "long")
        .add("offset", "long"),
    )
    sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col(
        "sequence"
    )
    return restore_input_columns(
        packed_df.withColumn("sequence_id", sequence_id),
        pieces,
        "sequence_id",
        "offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its `ids` and the ordered `doc_ids` and `lengths` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = {
        "ids": ids,
        "doc_ids": F.col("pieces.doc_id"),
        "lengths": F.col("pieces.length"),
    }
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(columns)
        .drop("pieces")
    )


def bin_pack_lengths(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece. `lengths` must be sorted in descending order.

    Pieces longer than a third of the capacity are paired first, since at most two fit in a sequence.
    The rest use best fit: each takes the smallest gap that can hold it, or starts a new sequence.
    """
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    sequences_by_gap = defaultdict(list)
    gap_bitmask = 0
    n_sequences = 0

    def place_piece(piece: int, sequence: int, gap: int) -> int:
        sequences[piece], offsets[piece] = sequence, capacity - gap
        return gap - lengths[piece]

    n_large = sum(3 * length > capacity for length in lengths)
    for pair in _pair_large_pieces(lengths[:n_large], capacity):
        gap = capacity
        for piece in pair:
            gap = place_piece(piece, n_sequences, gap)
        sequences_by_gap[gap].append(n_sequences)
        gap_bitmask |= 1 << gap
        n_sequences += 1
    for piece in range(n_large, len(lengths)):
        if candidate_gaps := gap_bitmask >> lengths[piece]:
            gap = lengths[piece] + (candidate_gaps & -candidate_gaps).bit_length() - 1
            sequence = sequences_by_gap[gap].pop()
            gap_bitmask ^= (not sequences_by_gap[gap]) << gap
        else:
            gap, sequence, n_sequences = capacity, n_sequences, n_sequences + 1
        gap = place_piece(piece, sequence, gap)
        sequences_by_gap[gap].append(sequence)
        gap_bitmask |= 1 << gap
    return sequences, offsets


def _pair_large_pieces(lengths: list[int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Pair the longest unpaired piece with the longest one that fits with it, yielding a maximum matching."""
    pending = deque(range(len(lengths)))
    candidates = []
    while pending or candidates:
        piece = pending.popleft() if pending else candidates.pop()
        while pending and lengths[pending[-1]] + lengths[piece] <= capacity:
            candidates.append(pending.pop())
        yield (piece, candidates.pop()) if candidates else (piece,)


def _append_placement_columns(
    batch: pa.RecordBatch, sequences: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    return batch.append_column("sequence", pa.array(sequences)).append_column(
        "offset", pa.array(offsets)
    )
