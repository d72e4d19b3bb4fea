"""Tests for lattice likelihoods, checked against brute-force enumeration of segmentations."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotewell.llm.lattice import Lattice, Vocabulary, build_lattices
from quotewell.llm.likelihood import score_documents
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_tokenizer_path,
    with_conflicting_columns,
)

WEIGHTS = {
    b" ": 3,
    b"a": 9,
    b"b": 5,
    b"ab": 4,
    b" a": 2,
    b"bab": 1,
    b" abab": 2,
    b"\n": 6,
}
PIECE_PROBABILITIES = {
    piece: weight / (sum(WEIGHTS.values()) + 252) for piece, weight in WEIGHTS.items()
}
VOCABULARY = Vocabulary.of(
    {piece: math.log(weight) for piece, weight in WEIGHTS.items()}
)


def enumerate_segmentations(token: bytes) -> list[list[bytes]]:
    if not token:
        return [[]]
    return [
        [piece, *rest]
        for piece in PIECE_PROBABILITIES
        if token.startswith(piece)
        for rest in enumerate_segmentations(token[len(piece) :])
    ]


def chance_of(pieces):
    return math.prod(PIECE_PROBABILITIES[piece] for piece in pieces)


def test_marginals_and_expected_counts_sum_over_all_segmentations():
    tokens = [b" ababab", b" b", b"\n", b" aabbab"]
    counts = np.array([1, 5, 2, 3])
    marginals = [
        sum(map(chance_of, enumerate_segmentations(token))) for token in tokens
    ]
    expected_counts = Counter()
    for token, count, marginal in zip(tokens, counts, marginals):
        for pieces in enumerate_segmentations(token):
            for piece in pieces:
                expected_counts[piece] += count * chance_of(pieces) / marginal
    lattice = Lattice(pa.array(tokens), VOCABULARY)
    assert np.exp(lattice.log_marginals()) == pytest.approx(marginals)
    assert lattice.expected_uses(counts)[: len(PIECE_PROBABILITIES)] == pytest.approx(
        [expected_counts[piece] for piece in PIECE_PROBABILITIES]
    )


def test_split_lattices_match_full_lattice():
    rng = random.Random(4)
    vocabulary = Vocabulary.read(get_tokenizer_path("piece_bpe_32k.model"))
    words = [
        "internationalization",
        "=" * 500,
        "日本語の文章。" * 100,
        rng.randbytes(900).hex(),
        "x",
    ]
    tokens = pa.array([*(f" {word}".encode() for word in words), b"\n"])
    counts = np.arange(1, 7)
    marginals, piece_counts = np.zeros(len(tokens)), 0
    for lattice, token_indices in build_lattices(tokens, vocabulary):
        np.add.at(marginals, token_indices, lattice.log_marginals())
        piece_counts += lattice.expected_uses(counts[token_indices])
    full_lattice = Lattice(tokens, vocabulary)
    assert marginals == pytest.approx(full_lattice.log_marginals())
    assert piece_counts == pytest.approx(full_lattice.expected_uses(counts))


def test_long_text_without_spaces_is_split_into_multiple_lattices():
    pattern = b"abba"
    partial_scores = [
        lattice.log_marginals().sum()
        for lattice, _ in build_lattices(pa.array([pattern * 250_000]), VOCABULARY)
    ]
    assert len(partial_scores) > 10
    assert sum(partial_scores) == pytest.approx(
        250_000 * math.log(sum(map(chance_of, enumerate_segmentations(pattern))))
    )


def test_document_score_is_log_marginal_of_full_text(spark):
    texts = {"abab  AB\tb": b" abab ab b\n", "": b"\n", None: b"\n"}
    scored_df = score_documents(
        make_documents_df(spark, list(texts)),
        VOCABULARY,
        F.lit(False),
        refits=0,
        frequent_words=2,
    )
    expected = [
        math.log10(sum(map(chance_of, enumerate_segmentations(normalized))))
        for normalized in texts.values()
    ]
    assert [row.score for row in sorted(scored_df.collect())] == pytest.approx(expected)


def test_held_out_texts_do_not_affect_fit_and_rank_by_similarity_to_training_data(
    spark,
):
    rng = random.Random(3)
    vocabulary = Vocabulary.read(get_tokenizer_path("piece_bpe_32k.model"))
    stems = "the water stone light over under walk green house morning".split()
    words = [
        stem + suffix for stem in stems for suffix in ("", "s", "ing", "less", *stems)
    ]
    in_domain_texts = [" ".join(rng.choices(words, k=200)) for _ in range(41)]
    texts = [*in_domain_texts, in_domain_texts[-1][::-1], *EDGE_CASE_TEXTS]
    held_out = F.col("doc_id") >= 40
    rows = sorted(
        score_documents(
            make_documents_df(spark, texts), vocabulary, held_out, frequent_words=50
        ).collect()
    )
    expected = plain.compute_base_scores(
        texts, [doc_id >= 40 for doc_id in range(len(texts))]
    )
    assert_same_rows(
        [(row.doc_id, *row[2:6]) for row in rows],
        [(doc_id, *values) for doc_id, values in enumerate(expected)],
    )
    assert all(-math.inf < row.score < 0 for row in rows)
    assert rows[40].score > 0.7 * rows[41].score

    in_domain_rows = sorted(
        score_documents(
            make_documents_df(spark, in_domain_texts), vocabulary, held_out
        ).collect()
    )
    assert [row.score for row in in_domain_rows] == pytest.approx(
        [row.score for row in rows[:41]]
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(1, "a"), (1, "a"), (None, "a b"), (2, "b ab")], DOCS_SCHEMA)
    )
    scored_df = score_documents(docs, VOCABULARY, F.col("doc_id") == 2)
    expected = [
        (1, False, 2, 2, 7),
        (1, False, 2, 2, 7),
        (None, False, 3, 3, 7),
        (2, True, 3, 2, 7),
    ]
    assert_same_rows(scored_df.drop("base_score", "score"), expected)
