"""Tests for sequence packing: tokenizer parity, lossless document round trips and packing efficiency."""

import math
import random
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quotewell.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    bin_pack_lengths,
    pack_documents,
    pack_pieces,
)
from quotewell.llm.tokens import Encoder
from tests.builders import make_df
from tests.llm import plain
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_words,
    get_tokenizer_path,
    with_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1c",
    "a",
    "The",
    "'s",
    "'",
    "7",
    ".",
    "é",
    "語",
]


@cache
def both(name):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    return (
        Encoder(Path(get_tokenizer_path(name)).read_text(encoding="utf-8")),
        reference_tokenizer,
    )


def encode_token_ids(text, name=BYTE_LEVEL_TOKENIZER):
    return both(name)[1].encode(text or "", add_special_tokens=False).ids


def pack_lengths(lengths, capacity):
    sequences = defaultdict(list)
    for length, sequence_id, offset in zip(
        lengths, *bin_pack_lengths(lengths, capacity)
    ):
        assert offset == sum(sequences[sequence_id]) and offset + length <= capacity
        sequences[sequence_id].append(length)
    return list(sequences.values())


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoder_ids_match_reference_tokenizer(name, texts):
    ids, offsets = both(name)[0].encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        encode_token_ids(text, name) for text in texts
    ]


def test_pairs_large_pieces_before_placing_small_pieces_by_best_fit():
    assert pack_lengths([12, 8, 7, 6, 5, 5, 4, 2, 1], 12) == [
        [12],
        [8, 4],
        [7, 5],
        [6, 5, 1],
        [2],
    ]


def test_sequence_count_is_close_to_lower_bound():
    rng = random.Random(6)
    lengths = sorted(
        (int(rng.lognormvariate(6, 1)) % 1024 + 1 for _ in range(10_000)), reverse=True
    )
    assert len(pack_lengths(lengths, 1024)) <= 1.005 * sum(lengths) / 1024


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(7)
    texts = [
        *(" ".join(make_random_words(rng, rng.randrange(40))) for _ in range(400)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [" a" * n for n in (62, 63, 64, 127, 128)]
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents_df(spark, texts),
            get_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            64,
            2,
        ),
        64,
        n_pools=3,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.collect()
    ]
    assert sorted(actual) == [
        (n, *piece)
        for n, text in enumerate(texts)
        for piece in plain.split_into_chunks([*encode_token_ids(text), 2], 64)
    ]
    n_tokens = sum(len(ids) for *_, ids in actual)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 64
    )
    assert len(sequences) <= 1.02 * math.ceil(n_tokens / 64)


def test_pack_pieces_preserves_extra_columns(spark):
    packed_df = pack_pieces(
        with_conflicting_columns(make_df(spark, [(5,), (3,), (8,)], "length bigint")),
        8,
        n_pools=1,
    )
    assert [(row[0], row.sequence_id, row.offset) for row in packed_df.collect()] == [
        (8, 0, 0),
        (5, 1, 0),
        (3, 1, 5),
    ]
    assert_extra_columns_preserved(packed_df)


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "a"), (1, "a"), (None, None)], DOCS_SCHEMA)
    )
    rows = (
        pack_documents(docs, get_tokenizer_path(BYTE_LEVEL_TOKENIZER), 8, 2)
        .orderBy("offset")
        .collect()
    )
    assert [(row.doc_id, row.length, row.sequence_id, row.offset) for row in rows] == [
        (1, 2, 0, 0),
        (1, 2, 0, 2),
        (None, 1, 0, 4),
    ]
