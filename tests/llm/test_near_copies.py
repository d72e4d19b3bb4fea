"""Tests for near-duplicate grouping, checked against an all-pairs comparison, and for the underlying SetSketch."""

import random

import numpy as np
import pytest

from quotewell.llm import near_copies
from quotewell.llm.near_copies import (
    Likeness,
    drop_near_duplicates,
    group_near_duplicates,
)
from quotewell.llm.set_sketch import JointLikelihood, SetSketch
from quotewell.settings import TASK_ROWS
from tests.builders import make_df
from tests.compare import assert_same_rows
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

SKETCH = SetSketch()


def sketches(*hash_sets):
    return SKETCH.registers(
        np.concatenate(hash_sets), np.array([len(hash_set) for hash_set in hash_sets])
    )


def hashes(*shape):
    return np.random.default_rng(shape).integers(0, 2**64, shape, np.uint64)


@pytest.mark.parametrize("sizes", [(1, 2), (0, 40), (30, 5000)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    left, right = (hashes(size) for size in sizes)
    assert (
        SKETCH.union(*sketches(left, right)) == sketches(np.concatenate([right, left]))
    ).all()


@pytest.mark.parametrize("n_common", [0, 100, 180, 200])
def test_maximum_likelihood_estimate_is_close_to_true_similarity(n_common):
    hash_pool = hashes(100, 410 - n_common)
    similarity = n_common / (410 - n_common)
    sizes = np.repeat([[200], [210]], 100, axis=1)
    likelihood = JointLikelihood(
        SKETCH, sketches(*hash_pool[:, :200]), sketches(*hash_pool[:, -210:]), sizes
    )
    assert np.abs(likelihood.estimate() - similarity).max() < 0.1
    assert abs(likelihood.estimate().mean() - similarity) < 0.01
    assert (likelihood.may_reach(0.78, 1e-6) == (similarity >= 0.78)).all()


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_match_all_pairs_comparison(spark, configure, monkeypatch, percent):
    configure(TASK_ROWS.key, 2000)
    monkeypatch.setattr(near_copies, "_BLOCK_NODES", 8)
    rng = random.Random(percent)
    original = make_random_words(rng, 150)
    shared_prefix = make_random_words(rng, 100)
    edit_chain = [make_random_words(rng, 200)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], rng.randint(1, 4)))
    variant = apply_random_edits(rng, original, 5)
    boundary_case = make_random_words(rng, 104)
    synthetic_docs = [
        *(
            apply_random_edits(rng, template, rng.randrange(5))
            for template in (original, variant)
            for _ in range(80)
        ),
        *(shared_prefix + make_random_words(rng, rng.randrange(40)) for _ in range(60)),
        *edit_chain,
        *(boundary_case, boundary_case[: percent + 4], boundary_case[-percent - 3 :]),
    ]
    texts = [
        *map(" ".join, synthetic_docs),
        " ".join(original).upper(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        make_documents_df(spark, texts), Likeness(percent / 100)
    )
    assert_same_rows(groups_df, plain.near_copy_groups(list(enumerate(texts)), percent))


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (None, "A B"),
        (6, "a  b"),
        (5, "c"),
        (None, "d"),
        (None, "d"),
        (7, None),
        (8, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make_df(spark, rows, DOCS_SCHEMA))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(5, "a b"), (5, "c"), (None, "d"), (7, None), (8, None)],
    )
    assert_extra_columns_preserved(deduplicated_df)
