"""Tests for language identification: Kneser-Ney probabilities, plus accuracy and rejection on held-out texts."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quotewell.llm import kneser_ney
from quotewell.llm.kneser_ney import (
    KneserNey,
    _estimate_discount,
    character_bits,
    iter_ngram_blocks,
)
from quotewell.llm.languages import drop_rejected, fit_languages, identify_languages
from tests.builders import make_df
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)

LABELLED_DOCS_SCHEMA = f"{DOCS_SCHEMA}, lang string"

# Syllables for each synthetic language.
SYLLABLES = {
    "ka": "ka ki ku ta to mi na ra",
    "st": "str ung ach ein ber ter ich",
    "ру": "пр ов ст ен ка ло ни",
}


def generate_text(rng, syllables, n_words):
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def ngrams(texts, order):
    keys, counts = zip(*iter_ngram_blocks(pa.array(texts), order))
    return np.concatenate(keys), sum(counts)


@pytest.fixture(scope="module")
def models(spark):
    rng = random.Random(10)
    rows = [
        (n, generate_text(rng, SYLLABLES[lang], 60), lang)
        for n in range(300)
        for lang in SYLLABLES
    ]
    unusable_rows = [
        (0, generate_text(rng, "zzy qwx vvh", 60), None),
        (None, None, "none"),
        (1, "123", "digits"),
    ] * 9
    return fit_languages(
        with_conflicting_columns(
            make_df(spark, rows + unusable_rows, LABELLED_DOCS_SCHEMA)
        ),
        documents_per_language=200,
    )


def test_probabilities_match_interpolated_formula_and_sum_to_one():
    text, order = "abra cadabra abba cab", 3
    padded = f"  {text} "
    tables = {
        order: Counter(
            padded[end - order : end] for end in range(order, len(padded) + 1)
        )
    }
    for length in (2, 1):
        tables[length] = Counter(gram[1:] for gram in tables[length + 1])

    def compute_probability(gram):
        if not gram:
            return 2.0 ** -character_bits(order)
        table = tables[len(gram)]
        context_counts = [
            count for other, count in table.items() if other[:-1] == gram[:-1]
        ]
        discount = _estimate_discount(np.array(list(table.values())))
        backoff_prob = compute_probability(gram[1:])
        if not context_counts:
            return backoff_prob
        return (
            max(table[gram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        ) / sum(context_counts)

    model = KneserNey(*np.unique(ngrams([text], order)[0], return_counts=True), order)
    keys = ngrams(["...Abrax, 12 CAB"], order)[0]
    normalized = "  abrax cab "
    assert model.probabilities(keys) == pytest.approx(
        [compute_probability(normalized[n : n + 3]) for n in range(10)], rel=1e-5
    )
    context_bits = 2 * character_bits(order)
    continuation_keys = (
        np.arange(2 ** character_bits(order)) << context_bits
        | keys[2] % 2**context_bits
    )
    assert model.probabilities(continuation_keys).sum() == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 4])
@pytest.mark.parametrize("block_characters", [1, 7])
def test_ngrams_and_predictions_are_independent_of_block_size(
    models, monkeypatch, order, block_characters
):
    texts = [*EDGE_CASE_TEXTS[:-2], "kata" + " 12, 34" * 9 + " mina", "einber strung"]
    expected_ngrams = ngrams(texts, order)
    predictions = models.judge(pa.array(texts)).to_pylist()
    monkeypatch.setattr(kneser_ney, "_BLOCK_CHARACTERS", block_characters)
    assert all(map(np.array_equal, ngrams(texts, order), expected_ngrams))
    assert models.judge(pa.array(texts)).to_pylist() == [
        pytest.approx(prediction) for prediction in predictions
    ]


def test_held_out_texts_are_classified_correctly_and_not_rejected(spark, models):
    rng = random.Random(11)
    rows = [
        (n, generate_text(rng, SYLLABLES[lang], n % 50 + 2), lang)
        for n in range(200)
        for lang in SYLLABLES
    ]
    rows.append(
        (
            0,
            generate_text(rng, SYLLABLES["ka"], 50_000).upper().replace(" ", "!! "),
            "ka",
        )
    )
    for row in identify_languages(
        make_df(spark, rows, LABELLED_DOCS_SCHEMA), models
    ).collect():
        assert (row.lang_pred, row.rejected) == (
            row.lang,
            False,
        ) and 0.5 < row.score <= 1


def test_rejects_unknown_languages_and_noise(spark, models):
    rng = random.Random(12)
    texts = [
        generate_text(rng, syllables, 40)
        for syllables in ("zzy qwx vvh", "日 本 語", "a b c e g h i k m n o r s t u")
    ]
    assert set(models.models) == set(SYLLABLES)
    assert all(
        row.rejected and row.lang_pred in SYLLABLES
        for row in identify_languages(make_documents_df(spark, texts), models).collect()
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, models):
    texts = [*EDGE_CASE_TEXTS, "12 + 3 = 15", "́\U0001f319", "ⅷ ½", "ß"]
    for row in identify_languages(make_documents_df(spark, texts), models).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            row.lang_pred != "und",
            row.score > 0,
            row.cross_entropy is not None,
        ) == (has_letter,) * 3
        assert has_letter or row.rejected


def test_drop_rejected_preserves_duplicates_null_ids_and_extra_columns(spark, models):
    docs = with_conflicting_columns(
        make_df(
            spark, [(1, "kata"), (1, "kata"), (None, "einber"), (2, None)], DOCS_SCHEMA
        )
    )
    accepted_df = drop_rejected(docs, models)
    assert [row[:2] for row in accepted_df.collect()] == [
        (1, "kata"),
        (1, "kata"),
        (None, "einber"),
    ]
    assert accepted_df.columns == docs.columns
    assert_extra_columns_preserved(accepted_df)


def test_without_labels_language_is_undetermined_and_valid_text_is_not_rejected(spark):
    docs = make_df(
        spark, [(1, "some words", None), (2, "", None)], LABELLED_DOCS_SCHEMA
    )
    predictions_df = identify_languages(docs, fit_languages(docs))
    assert [(row.lang_pred, row.rejected) for row in predictions_df.collect()] == [
        ("und", False),
        ("und", True),
    ]
