"""Character n-grams encoded as 64-bit keys, and an interpolated Kneser-Ney model over sorted key arrays.

A key packs a short hash of each character, with the predicted character in the highest bits. A right shift
therefore drops the oldest character while preserving sort order, and a bit mask extracts the context.
"""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quotewell.llm.arrays import lengths_to_offsets

_SEPARATOR_CODE = 0

_BLOCK_CHARACTERS = 2**21


def character_bits(order: int) -> int:
    return min(63 // order, 21)


def iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each block, yield the key of the n-gram ending at each character and the n-gram count per text.

    Letters and marks are lowercased. Runs of other characters collapse to one separator, and each text is
    padded with separators. Null texts and texts without letters have no n-grams. Context carries over
    between blocks, so the n-grams of a long text do not depend on block boundaries.
    """
    bits = character_bits(order)
    joined, offsets = _pad_and_concatenate(texts, order - 1)
    pad_indices = (offsets[:-1, None] + np.arange(order - 1)).ravel()
    context = np.full(order, _SEPARATOR_CODE, np.int64)
    for start in range(0, len(joined), _BLOCK_CHARACTERS):
        end = start + _BLOCK_CHARACTERS
        characters = _hash_case_folded(
            np.frombuffer(joined[start:end].encode("utf-32-le"), "<i4"), bits
        )
        is_target = characters != _SEPARATOR_CODE
        is_target |= np.append(context[-1] != _SEPARATOR_CODE, is_target[:-1])
        keep_mask = is_target.copy()
        keep_mask[pad_indices[(start <= pad_indices) & (pad_indices < end)] - start] = (
            True
        )
        characters = np.concatenate([context, characters[keep_mask]])
        keys = characters << bits * (order - 1)
        context = characters[-order:]
        for lag in range(1, order):
            keys[lag:] |= characters[:-lag] << bits * (order - 1 - lag)
        yield keys[order:][is_target[keep_mask]], np.diff(
            np.searchsorted(np.flatnonzero(is_target), offsets - start)
        )


def _pad_and_concatenate(texts: pa.Array, left_pad: int) -> tuple[str, np.ndarray]:
    """Pad each text with `left_pad` leading spaces and one trailing space. Return the joined string and offsets."""
    decoded = (
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.binary()).to_pylist()
    )
    padded = [
        f"{' ' * left_pad}{text if any(map(str.isalpha, text)) else ''} "
        for text in decoded
    ]
    return "".join(padded), lengths_to_offsets(
        np.fromiter(map(len, padded), np.int64, len(padded))
    )


def _hash_case_folded(code_points: np.ndarray, bits: int) -> np.ndarray:
    """Map letters and marks to case-insensitive hashes of `bits` bits, and other characters to the separator."""
    table = np.bincount(code_points).astype(np.int32)
    for code in np.flatnonzero(table).tolist():
        is_word_char = unicodedata.category(chr(code))[0] in "LM"
        table[code] = (
            ord(chr(code).lower()[0]) % (2**bits - 1) + 1
            if is_word_char
            else _SEPARATOR_CODE
        )
    return table[code_points]


class _LookupTable(NamedTuple):
    keys: np.ndarray
    values: np.ndarray

    def get(self, wanted: np.ndarray, default: float) -> np.ndarray:
        indices = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[indices] == wanted, self.values[indices], default)


class KneserNey:
    """A Kneser-Ney model of one language, estimated from the counts of its distinct highest-order n-grams."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._bits = character_bits(order)
        self._orders = []
        key_order = np.argsort(keys)
        keys, counts = keys[key_order], counts[key_order]
        for length in range(order, 0, -1):
            discount = _estimate_discount(counts)
            contexts, context_ids = np.unique(
                self._contexts(keys, length), return_inverse=True
            )
            totals = np.bincount(context_ids, counts)
            discounted = _LookupTable(
                keys, ((counts - discount) / totals[context_ids]).astype(np.float32)
            )
            backoff = _LookupTable(
                contexts,
                (discount * np.bincount(context_ids) / totals).astype(np.float32),
            )
            self._orders.insert(0, (discounted, backoff))
            # Lower orders use continuation counts: the number of distinct characters preceding each n-gram.
            keys, counts = np.unique(keys >> self._bits, return_counts=True)

    def probabilities(self, keys: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context. Fastest with sorted keys."""
        probability = np.full(len(keys), 2.0**-self._bits)
        for length, (discounted, backoff) in enumerate(self._orders, 1):
            ngrams = keys >> self._bits * (len(self._orders) - length)
            probability = (
                discounted.get(ngrams, 0.0)
                + backoff.get(self._contexts(ngrams, length), 1.0) * probability
            )
        return probability

    def _contexts(self, keys: np.ndarray, length: int) -> np.ndarray:
        return keys & (2 ** (self._bits * (length - 1)) - 1)


def _estimate_discount(counts: np.ndarray) -> float:
    """Compute Ney's discount estimate from the n-grams seen once and twice, clipped to a reliable range."""
    n_singletons = np.sum(counts == 1)
    n_doubletons = np.sum(counts == 2)
    return float(
        np.clip(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.5, 0.9)
    )
