"""Process text in size-limited Arrow batches and split it into words without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    mix64,
    ranges,
    salted_hash,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def split_words(text_column: str) -> Column:
    """Split a text column into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text_column, F.lit("")), F.lit(WORD_PATTERN), 0
    )


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 8 MiB, since they use off-heap memory. An existing session setting takes precedence."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 * 2**20))


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    max_bytes: int = 2**20,
) -> DataFrame:
    """Apply `func` to batches with about `max_bytes` in the `text` column. `func` must return a dict of columns."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"], max_bytes):
                yield pa.record_batch(func(batch[batch_slice]))

    use_small_batches(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


def iter_batch_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 4096
) -> Iterator[slice]:
    """Yield slices within `max_bytes` and `max_rows`. An oversized text gets its own slice and is never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def concat_text_bytes(
    texts: pa.Array, suffix: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Append `suffix` to each text and return the concatenated bytes and offsets. Nulls are treated as empty."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), suffix, b""
    )
    _, offsets_buffer, data_buffer = padded.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1).astype(np.int64)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a little-endian uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))


class Words:
    """The words in a batch of texts. Text i covers word indices `bounds[i]` to `bounds[i + 1]` (exclusive)."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, byte_offsets = concat_text_bytes(texts, b" " * 8)
        self._inside = (self._data != 0x20) & (
            (self._data < 0x09) | (self._data > 0x0D)
        )
        boundaries = np.flatnonzero(np.diff(self._inside, prepend=False))
        self._starts = boundaries[0::2]
        self._lengths = boundaries[1::2] - boundaries[0::2]
        self.bounds = np.searchsorted(self._starts, byte_offsets)
        self.counts = np.diff(self.bounds)

    def encoded(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the dictionary and each word's index into it."""
        dict_array = to_binary_array(
            self._data[self._inside], lengths_to_offsets(self._lengths)
        ).dictionary_encode()
        return dict_array.dictionary, dict_array.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        uint64_view = sliding_uint64_view(self._data)

        def hash_chunks(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(lengths, 8)])

        hashes = hash_chunks(self._starts, self._lengths)
        long_words = np.flatnonzero(self._lengths > 8)
        n_extra_chunks = (self._lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_indices,
            salted_hash(
                hash_chunks(
                    self._starts[word_indices] + offsets,
                    self._lengths[word_indices] - offsets,
                ),
                offsets,
            ),
        )
        return salted_hash(hashes, self._lengths)


class SpanHasher:
    """Polynomial rolling hash (modulo 2**64) that hashes any span of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray) -> None:
        inverse = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.cumprod(np.full(len(hashes), GOLDEN_GAMMA)), out=self._sums[1:]
        )
        self._unshift = np.cumprod(np.full(len(hashes), inverse))

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[starts]
        )
