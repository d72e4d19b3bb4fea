"""Compare correlation search, connected components and nearest neighbours with brute-force results."""

import random
import statistics
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from quotewell.operators.components import connected_components
from quotewell.operators.correlation import CorrelationSearch
from quotewell.operators.nearest import NeighbourSearch
from tests.builders import make_df
from tests.compare import assert_same_rows

VALUES_SCHEMA = "coin_name string, period bigint, value double"
ITEMS_SCHEMA = "group int, name string, vector array<double>"


def make_series_with_gaps():
    rng = random.Random(6)
    factors = [[rng.gauss(0, 1) for _ in range(80)] for _ in range(4)]
    series = {
        f"coin-{n:02d}": {
            t: x + rng.gauss(0, 0.5)
            for t, x in enumerate(factors[n % 4])
            if rng.random() < 0.8
        }
        for n in range(30)
    }
    series["constant"] = dict.fromkeys(range(80), 0.1)
    series["constant where shared"] = dict.fromkeys(range(80), 0.1) | {500: 7.0}
    series["wild elsewhere"] = dict(enumerate(factors[0])) | dict.fromkeys(
        range(600, 700), 1e12
    )
    return series


def make_values_df(spark, series):
    return make_df(
        spark,
        [(coin, t, x) for coin, points in series.items() for t, x in points.items()],
        VALUES_SCHEMA,
    )


def make_unit_vectors(count, seed, shape="walks"):
    """Generate mean-centred unit vectors. Pure noise is the worst case, as it has no structure to index."""
    noise = np.random.default_rng(seed).normal(size=(count, 24))
    vectors = noise.cumsum(axis=1) if shape == "walks" else noise
    centred = vectors - vectors.mean(axis=1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=1, keepdims=True)


@pytest.mark.parametrize("block_series", [4, 1000])
def test_correlation_uses_only_shared_periods(spark, block_series):
    series, expected = make_series_with_gaps(), []
    for a, b in combinations(sorted(series), 2):
        shared_periods = sorted(series[a].keys() & series[b].keys())
        x, y = ([series[coin][t] for t in shared_periods] for coin in (a, b))
        if (
            len(shared_periods) >= 48
            and len(set(x)) > 1
            and len(set(y)) > 1
            and statistics.correlation(x, y) >= 0.8
        ):
            expected.append((a, b, len(shared_periods), statistics.correlation(x, y)))
    assert any(b == "wild elsewhere" for _, b, _, _ in expected)
    assert_same_rows(
        CorrelationSearch(0.8, 48, block_series).pairs(make_values_df(spark, series)),
        expected,
    )


def test_links_identical_series_without_enumerating_all_pairs(spark):
    series = {f"copy-{n:03d}": {t: float(t % 7) for t in range(50)} for n in range(200)}
    edges_df = CorrelationSearch(0.8, 48, block_series=50).links(
        make_values_df(spark, series)
    )
    assert edges_df.count() <= 4 * len(series)
    assert_same_rows(
        connected_components(edges_df),
        [(name, "copy-000") for name in list(series)[1:]],
    )


def test_connected_components_handles_long_chains(spark):
    rng = random.Random(7)
    nodes = rng.sample(range(1000), 150)
    chains = [nodes[:100], nodes[100:148], nodes[148:]]
    edges = [edge for chain in chains for edge in pairwise(chain)] + [
        (2000, 2000),
        (nodes[100], nodes[147]),
    ]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "node int, parent int")), expected
    )


@pytest.mark.parametrize(
    "shape, n_copies, shard_rows",
    [("walks", 500, 10), ("walks", 500, 2000), ("noise", 0, 2000)],
)
def test_neighbour_search_has_high_recall(spark, shape, n_copies, shard_rows):
    vectors = make_unit_vectors(1500, 8, shape)
    groups = np.arange(1500) % 6
    vectors[:n_copies] = vectors[0]
    items_df = make_df(
        spark,
        [(n % 6, str(n), vector) for n, vector in enumerate(vectors.tolist())],
        ITEMS_SCHEMA,
    )
    similarity = np.where(groups[:, None] == groups, -np.inf, vectors @ vectors.T)
    fifth_best = np.sort(similarity, axis=1)[:, -5]

    ranks_by_item, n_hits = defaultdict(dict), 0
    for row in NeighbourSearch(5, shard_rows=shard_rows).run(items_df).collect():
        assert row.similarity == pytest.approx(
            similarity[int(row.name), int(row.match_name)]
        )
        ranks_by_item[row.name][row.match_name] = row.place
        n_hits += row.similarity >= fifth_best[int(row.name)] - 1e-9
    assert len(ranks_by_item) == 1500 and all(
        sorted(ranks.values()) == [1, 2, 3, 4, 5] for ranks in ranks_by_item.values()
    )
    assert n_hits >= 0.9 * 5 * 1500


@pytest.mark.parametrize(
    "groups, n_matches", [([], 0), ([0, 0], 0), ([0] * 300 + [1, 1], 300 * 2 + 2 * 5)]
)
def test_returns_all_candidates_when_fewer_than_k(spark, groups, n_matches):
    vectors = make_unit_vectors(len(groups), seed=9).tolist()
    items_df = make_df(
        spark,
        [(group, str(n), vectors[n]) for n, group in enumerate(groups)],
        ITEMS_SCHEMA,
    )
    assert NeighbourSearch(5).run(items_df).count() == n_matches


def test_outlier_periods_and_disjoint_time_ranges_add_no_replication(spark):
    def count_replicas(search, series):
        tile_sizes_df = search._over_tiles(
            make_values_df(spark, series),
            lambda tile: pa.table({"n": [len(tile)]}),
            "n long",
        )
        return sum(n for (n,) in tile_sizes_df.collect())

    base_series = {
        f"coin-{n}": {100 * (n % 2) + t: float(t * n % 7 + t) for t in range(60)}
        for n in range(40)
    }
    series_with_outlier = base_series | {
        "coin-0": {**base_series["coin-0"], -490_000: 1.0}
    }
    assert count_replicas(CorrelationSearch(0.8, 48), series_with_outlier) == 40
    assert (
        count_replicas(CorrelationSearch(0.8, 48, block_series=10), series_with_outlier)
        == 2 * 40
    )
