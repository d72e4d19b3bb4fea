"""Tests for substring deduplication and its FM-index, checked against brute-force window counts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotewell.llm.arrays import lengths_to_offsets
from quotewell.llm.fm_index import FMIndex
from quotewell.llm.substrings import remove_repeated_substrings
from quotewell.settings import TASK_ROWS
from tests.builders import make_df
from tests.llm import plain
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    apply_random_edits,
    make_random_words,
    with_conflicting_columns,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.text("aabc", min_size=1, max_size=14), min_size=1, max_size=5),
    st.integers(1, 3),
)
def test_matching_statistics_return_longest_match_meeting_min_count(texts, min_count):
    def count_occurrences(substring):
        return sum(
            text.startswith(substring, start)
            for text in texts
            for start in range(len(text))
        )

    def get_longest_match_length(suffix):
        return max(
            n
            for n in range(len(suffix) + 1)
            if n == 0 or count_occurrences(suffix[:n]) >= min_count
        )

    symbols = np.array([ord(c) - ord("a") for c in "".join(texts)])
    offsets = lengths_to_offsets([len(text) for text in texts])
    actual = FMIndex(symbols, offsets).matching_statistics(
        symbols, offsets, np.full(len(texts), min_count)
    )
    assert actual.tolist() == [
        get_longest_match_length(text[start:])
        for text in texts
        for start in range(len(text))
    ]


def test_bwt_size_is_close_to_entropy():
    symbols = np.minimum(np.random.default_rng(0).geometric(0.5, 200_000), 255)
    assert FMIndex(
        symbols, np.arange(0, len(symbols) + 1, 50)
    ).transform.nbytes * 8 < 5 * len(symbols)


@pytest.mark.parametrize(
    "window, options", [(35, {}), (6, {"shard_words": 2000, "max_wordings": 2})]
)
def test_removes_exactly_the_words_in_repeated_windows(
    spark, configure, window, options
):
    configure(TASK_ROWS.key, 20)
    rng = random.Random(window)
    passage = make_random_words(rng, 60)
    original = make_random_words(rng, 300)
    at_threshold = make_random_words(rng, window)
    below_threshold = make_random_words(rng, window - 1)
    synthetic_docs = [
        *(
            make_random_words(rng, rng.randrange(50))
            + passage
            + make_random_words(rng, rng.randrange(50))
            for _ in range(25)
        ),
        *(apply_random_edits(rng, original, n_edits) for n_edits in (0, 0, 1, 5, 20)),
        *(
            make_random_words(rng, 9) + phrase + make_random_words(rng, 9)
            for phrase in (at_threshold, below_threshold)
            for _ in range(2)
        ),
        [*(repeated_words := make_random_words(rng, 40)), "between", *repeated_words],
        rng.choices("ab", k=400),
        make_random_words(rng, 30_000),
    ]
    texts = [
        *(rng.choice([" ", "\n", " \t "]).join(words) for words in synthetic_docs),
        *EDGE_CASE_TEXTS,
    ]
    rows = sorted(
        remove_repeated_substrings(
            make_documents_df(spark, texts), window, **options
        ).collect()
    )
    for row, text, expected_words in zip(
        rows, texts, plain.deduplicate_substrings(texts, window), strict=True
    ):
        n_words = len(plain.split_words(text))
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(expected_words))
        assert row.text == (" ".join(expected_words) if row.n_removed else text)
    assert [tuple(span) for span in rows[30].removed_spans] == [(9, 9 + window)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "a b c d"),
        (1, "a b c d"),
        (1, "e f g h"),
        (None, "x y z"),
        (None, "w x y z"),
        (None, None),
    ]
    result_df = remove_repeated_substrings(
        with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA)), window=3
    )
    expected = [(1, ""), (1, ""), (1, "e f g h"), (None, ""), (None, "w"), (None, None)]
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert_extra_columns_preserved(result_df)
