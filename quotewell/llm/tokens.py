"""Batch tokenization using a Hugging Face `tokenizers` JSON file."""

import itertools
import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quotewell.llm.arrays import to_binary_array, lengths_to_offsets, ranges
from quotewell.llm.texts import concat_text_bytes

# Lookup table of bytes that can start a UTF-8 whitespace character.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_CHUNKS_PER_CALL = 256
_CACHE_BYTES = 16 * 2**20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


class Encoder:
    """Encodes texts without adding special tokens. Special tokens in the input are treated as plain text.

    A byte-level tokenizer always starts a new token at the space before a word. For these tokenizers, texts
    are split there into chunks and each distinct chunk is encoded only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(tokenizer_json))
        self._chunks = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls produce no tokens."""
        if self._token_bytes is None:
            return self._encode_plainly(texts.cast(pa.binary()).fill_null(b""))
        data, text_offsets = concat_text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == 0x20)
        is_boundary[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
        # Don't split at a trailing space: the byte after it belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        ids, offsets = self._encode_chunks(to_binary_array(data, chunk_offsets))
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        n_cached = len(self._chunks)
        dict_array = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        new_ids, new_offsets = self._encode_new(dict_array.dictionary[n_cached:])
        ids = np.concatenate([self._ids, new_ids])
        offsets = np.concatenate([self._bounds[:-1], new_offsets + len(self._ids)])
        if dict_array.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES:
            self._chunks, self._ids, self._bounds = dict_array.dictionary, ids, offsets
        chunk_indices = dict_array.indices.to_numpy()[n_cached:]
        lengths = np.diff(offsets)[chunk_indices]
        return ids[ranges(offsets[chunk_indices], lengths)], lengths_to_offsets(lengths)

    def _encode_new(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode multiple chunks per tokenizer call, then recover chunk boundaries from token byte lengths."""
        data, offsets = concat_text_bytes(chunks)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        can_concat = (data[starts] == 0x20) & ~_MAY_START_SPACE[second_bytes]
        can_concat[::_CHUNKS_PER_CALL] = False
        ids, _ = self._encode_plainly(
            to_binary_array(data, np.append(starts[~can_concat], offsets[-1]))
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._tokenizer.encode_batch_fast(
                [_decode_utf8(text)], add_special_tokens=False
            )[0].ids
            for text in texts.to_pylist()
        ]
        lengths = np.fromiter(map(len, ids_per_text), np.int64, len(ids_per_text))
        return np.fromiter(
            itertools.chain.from_iterable(ids_per_text), "<u4", lengths.sum()
        ), lengths_to_offsets(lengths)


def _decode_utf8(text: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with a question mark to preserve the byte length."""
    try:
        return text.decode()
    except UnicodeDecodeError:
        return text.decode(errors="surrogateescape").encode(errors="replace").decode()


def _bytes_per_token(config: dict) -> np.ndarray | None:
    """Return the byte length for each token id, or None if this is not a plain byte-level BPE tokenizer."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(token["special"] for token in config["added_tokens"])
    )
    if not is_plain_byte_level:
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths
