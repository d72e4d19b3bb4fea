"""Test Order MinHash against its theoretical collision probability."""

import itertools
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quotewell.llm import fingerprints
from quotewell.llm.fingerprints import OrderMinHash, add_fingerprints
from tests.builders import make_df
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    apply_random_edits,
    measure_peak_memory,
    make_random_words,
    with_conflicting_columns,
)


def likeness(left, right, sketch=OrderMinHash(n_slots=1024)):
    left_signature, right_signature = sketch.signatures(pa.array([left, right]))
    return (left_signature == right_signature).mean()


def compute_collision_probability(left, right):
    """Return the fraction of permutations for which both texts select the same ordered pair of 1-character k-mers."""

    def number_occurrences(text):
        counts = Counter()
        return [
            (counts.update(character), character, counts[character])[1:]
            for character in text + "##"
        ]

    def select_pair(elements, permutation):
        lowest_ranked = sorted(elements, key=permutation.index)[:2]
        return [
            character
            for character, occurrence in elements
            if (character, occurrence) in lowest_ranked
        ]

    kmers = number_occurrences(left), number_occurrences(right)
    permutations = list(itertools.permutations({*kmers[0], *kmers[1]}))
    return sum(
        select_pair(kmers[0], perm) == select_pair(kmers[1], perm)
        for perm in permutations
    ) / len(permutations)


@pytest.mark.parametrize(
    "one, other",
    [("abcd", "dcba"), ("abcd", "abdc"), ("aab", "abb"), ("aaaa", "a"), ("ab", "cd")],
)
def test_slot_collision_rate_matches_theoretical_probability(one, other):
    sketch = OrderMinHash(kmer_bytes=1, n_slots=1024)
    assert likeness(one, other, sketch) == pytest.approx(
        compute_collision_probability(one, other), abs=0.06
    )


def test_signatures_are_independent_of_arrival_cutoff(monkeypatch):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(make_random_words(random.Random(n), n)) for n in (3, 30, 300)),
        ]
    )
    monkeypatch.setattr(fingerprints, "_SPARE_ARRIVALS", 0)
    batch_signatures = OrderMinHash().signatures(texts)
    monkeypatch.setattr(fingerprints, "_SPARE_ARRIVALS", 10**9)
    assert all(
        (OrderMinHash().signatures(texts[n : n + 1]) == batch_signatures[n]).all()
        for n in range(len(texts))
    )


@pytest.mark.parametrize("block_kmers", [37, 1000])
def test_occurrence_numbering_is_independent_of_block_size(monkeypatch, block_kmers):
    texts = pa.array(
        [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            " ".join(make_random_words(random.Random(1), 500)),
        ]
    )
    expected = OrderMinHash().signatures(texts)
    monkeypatch.setattr(fingerprints, "_BLOCK_KMERS", block_kmers)
    assert (OrderMinHash().signatures(texts) == expected).all()


@pytest.mark.parametrize("kmer_bytes", [5, 8, 19])
def test_similarity_decreases_with_edits_reordering_and_repetition(kmer_bytes):
    rng = random.Random(7)
    sketch = OrderMinHash(kmer_bytes, n_slots=1024)
    words = make_random_words(rng, 2000)
    similarities = [
        likeness(" ".join(words), " ".join(apply_random_edits(rng, words, n)), sketch)
        for n in (0, 20, 100, 400, 2000)
    ]
    assert (
        similarities == sorted(set(similarities), reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.01
    )
    assert likeness(
        " ".join(words), " ".join(words[1000:] + words[:1000]), sketch
    ) == pytest.approx(0.5, abs=0.1)
    assert likeness(" ".join(words), " ".join(words * 2), sketch) == pytest.approx(
        0.25, abs=0.1
    )


def test_peak_memory_is_bounded_for_long_text():
    texts = pa.array([random.Random(2).randbytes(2**21).hex()])
    assert (
        measure_peak_memory(lambda: OrderMinHash().signatures(texts))
        < 25 * texts.nbytes
    )


def test_fingerprint_depends_only_on_text(spark):
    sketch = OrderMinHash()
    rows = [(doc_id, text) for text in EDGE_CASE_TEXTS for doc_id in (1, 1, None)]
    result = add_fingerprints(
        with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA)), sketch
    )
    text_fingerprints = {
        (row.text or "", bytes(row.fingerprint)) for row in result.collect()
    }
    assert (
        len(text_fingerprints)
        == len({fp for _, fp in text_fingerprints})
        == len(EDGE_CASE_TEXTS) - 1
    )
    similarity_df = result.select(
        "text",
        sketch.likeness(F.col("fingerprint"), F.lit(dict(text_fingerprints)["one"])),
    )
    assert all(
        (score == 1) == (text == "one") and score >= 0
        for text, score in similarity_df.collect()
    )
    assert_extra_columns_preserved(result)
