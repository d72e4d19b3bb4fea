"""Tests for source mixing, checked against a reference water-filling allocation."""

import random
from collections import Counter

import pytest

from quotewell.llm.mixing import assign_cyclic_weights, mix_sources, plan_mix
from quotewell.settings import BROADCAST_BYTES
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)

SOURCED = f"{DOCS_SCHEMA}, source string"
WEIGHTS = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_nulls_last(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    names = ["", "B", "a", "src10", "src2", "￮", "\U0001f319", None]
    docs = make_df(spark, [(0, "", name) for name in names[::-1] * 2], SOURCED)
    assert_same_rows(
        assign_cyclic_weights(docs, (3, 1, 2)), zip(names, [3.0, 1.0, 2.0] * 3)
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = make_df(
        spark,
        [
            (n, "w", source)
            for source, size in zip("abc", (10, 30, 160))
            for n in range(size)
        ],
        SOURCED,
    )
    weights = make_df(spark, [("a", 2.0), ("b", 1.0), ("c", 3.0)], WEIGHTS)
    totals_df = (
        plan_mix(docs, weights, scale=1.5, max_epochs=2)
        .groupBy("source", "target")
        .sum("copies")
    )
    assert_same_rows(totals_df, [("a", 20.0, 20), ("b", 60.0, 60), ("c", 220.0, 220)])


@pytest.mark.parametrize("scale, max_epochs", [(0.4, 1.5), (1.5, 2), (5, 3)])
def test_each_source_is_within_half_a_document_of_its_target(
    spark, configure, scale, max_epochs
):
    rng = random.Random(8)
    weights = {"hot": 1.0, "small": 5.0, None: 2.0, "other": 2.0}
    texts = [*("w " * rng.randrange(60) for _ in range(1500)), *EDGE_CASE_TEXTS[:-1]]
    rows = [
        (n, text, *rng.choices(list(weights), [10, 1, 4, 4]))
        for n, text in enumerate(texts)
    ]
    docs = make_df(spark, rows, SOURCED)
    source_sizes = Counter()
    sampled_sizes = Counter()
    plan = plan_mix(
        docs, make_df(spark, weights.items(), WEIGHTS), scale, max_epochs
    ).collect()
    for row in plan:
        source_sizes[row.source] += len(plain.split_words(row.text))
        sampled_sizes[row.source] += row["size"] * row.copies
    targets = plain.compute_mixture_targets(source_sizes, weights, scale, max_epochs)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            and abs(sampled_sizes[row.source] - row.target) <= 30
        )
    if scale == 1.5:
        configure(BROADCAST_BYTES.key, 0)
        assert_same_rows(
            plan_mix(
                docs.repartition(5),
                make_df(spark, weights.items(), WEIGHTS),
                scale,
                max_epochs,
            ),
            plan,
        )


def test_upsampling_preserves_edge_case_rows_and_conflicting_columns(spark):
    eligible_rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark, [*eligible_rows, (3, "", "empty"), (4, "d", "unweighted")], SOURCED
        )
    )
    mixed_df = mix_sources(
        docs,
        make_df(spark, [("x", 1.0), (None, 1.0), ("empty", 1.0)], WEIGHTS),
        scale=9,
        max_epochs=2,
    )
    assert_same_rows(mixed_df.select("doc_id", "text", "source"), eligible_rows * 2)
    assert mixed_df.columns == docs.columns
    assert_extra_columns_preserved(mixed_df)
