"""Test embedding deduplication against a brute-force cosine similarity matrix."""

import math

import numpy as np
import pyarrow as pa

from quotewell.llm.embeddings import GraphSearchConfig, group_similar_vectors
from quotewell.llm.vector_shards import Shard, build_shard_index
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.builders import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors():
    """Generate random vectors, a dense cluster (a third of all rows), loose clusters, duplicates and a long chain."""
    rng = np.random.default_rng(2)

    def make_cluster(size, noise):
        return rng.standard_normal(24) + noise * rng.standard_normal((size, 24))

    angles = np.arange(15) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), ((0, 0), (0, 22))
    )
    loose_clusters = [make_cluster(size, 0.23) for size in [2] * 100 + [10, 30, 100]]
    return rng.permutation(
        np.vstack(
            [
                rng.standard_normal((2000, 24)),
                make_cluster(1200, 0.05),
                make_cluster(50, 0),
                *loose_clusters,
                chain,
            ]
        )
    )


def test_edge_counts_and_components_match_brute_force(spark):
    vectors = make_clustered_vectors()
    ids = [7 * index - 100 for index in range(len(vectors))]
    result = group_similar_vectors(
        make_df(spark, zip(ids, vectors.tolist()), VECTORS_SCHEMA),
        search=GraphSearchConfig(min_shards=3),
    )
    assert_same_rows(
        result.drop("audited_recall"), plain.vector_groups(ids, vectors, 0.95)
    )
    assert result.filter("audited_recall < 0.98").isEmpty()


def test_audit_increases_beam_width_until_target_recall_is_met():
    vectors = np.random.default_rng(3).standard_normal((4000, 48))
    int_columns = {
        name: np.arange(len(vectors)) for name in ("shard", "dimensions", "row", "draw")
    }
    shard = Shard(
        build_shard_index(
            pa.table({**int_columns, "embedding": vectors.tolist()}),
            0.95,
            degree=4,
            beam=16,
        ),
        0.95,
    )
    assert shard.audit(shard.units, 2, recall=0.0)[1] < 0.7
    beam_width, recall = shard.audit(shard.units, 2, recall=0.95)
    queries, nodes = shard.near_nodes(shard.units, beam_width)
    assert 2 < beam_width < 1000 and recall >= 0.95
    assert np.sum(shard.nodes[queries] == nodes) >= 0.9 * len(vectors)


def test_isolates_invalid_vectors_and_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark,
):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    bad_id_rows = [
        (30, [5.0]),
        (30, [5.0]),
        (None, [2.0]),
        (None, [-2.0]),
        (None, [-3.0]),
    ]
    result = group_similar_vectors(
        with_conflicting_columns(
            make_df(
                spark,
                [*enumerate(invalid_vectors), *valid_rows, *bad_id_rows],
                VECTORS_SCHEMA,
            )
        )
    )
    expected = [
        *(
            (vec_id, 0, vec_id, True)
            for vec_id in (*range(len(invalid_vectors)), 22, 23)
        ),
        *[(20, 1, 20, True), (21, 1, 20, False)],
        *[
            (30, 2, 30, True),
            (30, 2, 30, False),
            (None, 2, 30, False),
            (None, 1, None, True),
            (None, 1, None, False),
        ],
    ]
    assert_same_rows(result.drop("audited_recall"), expected)
