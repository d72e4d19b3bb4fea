"""Tests for clustering and anomaly scoring on synthetic market data with known ground truth."""

import math
import random

import numpy as np
import pytest
from quotewell.jobs.catalog import load_sql
from quotewell.models.anomalies import score_hourly_anomalies
from quotewell.models.clusters import cluster_coins
from tests.builders import at, make_df
from tests.compare import collect_sorted_rows

TRAITS_SCHEMA = (
    "coin_name string, typical_move double, up_share double, flat_share double"
)
PER_HOUR = 4


def make_synthetic_market():
    """Generate prices with injected anomalies for a pegged coin and ten coins tracking a market that crashes in hour 90."""
    rng, n_quotes = random.Random(20), 120 * PER_HOUR
    market_returns = [
        rng.gauss(0, 0.004) - 0.25 * (n == 90 * PER_HOUR) for n in range(n_quotes)
    ]
    prices = {
        f"coin-{i}": np.exp(
            np.cumsum([x + rng.gauss(0, 0.003) for x in market_returns])
        )
        for i in range(10)
    }
    prices["pegged"] = np.array([1 + rng.gauss(0, 0.0002) for _ in range(n_quotes)])
    prices["coin-0"][20 * PER_HOUR + 1] *= 10
    prices["coin-1"][30 * PER_HOUR :] *= 1.3
    prices["coin-2"][40 * PER_HOUR : 41 * PER_HOUR] = math.nan
    prices["coin-3"][50 * PER_HOUR : 51 * PER_HOUR] = prices["coin-3"][
        50 * PER_HOUR - 1
    ]
    prices["pegged"][118 * PER_HOUR :] *= 0.9
    return [
        (at(hours=n / PER_HOUR), coin, float(x))
        for coin, series in prices.items()
        for n, x in enumerate(series)
    ]


def test_flags_injected_anomalies_but_not_market_wide_crash(spark):
    scores = score_hourly_anomalies(make_df(spark, make_synthetic_market()))
    assert scores.count() == 11 * 120
    assert collect_sorted_rows(
        scores.filter("finding != 'normal'").select(
            "coin_name", "hour_start", "finding"
        )
    ) == [
        ("coin-0", at(hours=20), "feed_fault"),
        ("coin-1", at(hours=30), "abnormal_move"),
        ("coin-2", at(hours=40), "feed_fault"),
        ("coin-3", at(hours=50), "feed_fault"),
        ("pegged", at(hours=118), "broken_peg"),
        ("pegged", at(hours=119), "broken_peg"),
    ]


@pytest.mark.parametrize("n_distinct", [1, 2, 4, 5])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, n_distinct):
    features_df = make_df(
        spark,
        [(str(n), float(min(n, n_distinct - 1)), 0.5, 0.0) for n in range(40)],
        TRAITS_SCHEMA,
    )
    assert {row.cluster_no for row in cluster_coins(features_df).collect()} == set(
        range(min(n_distinct, 4))
    )


def test_new_coin_price_jump_is_never_classified_as_normal(spark):
    new_coin_rows = [
        (at(hours=hour), "young", price)
        for hour, price in enumerate([1.0, 1.01, 101.0, 101.5])
    ]

    def collect_findings(rows):
        return [
            row.finding
            for row in score_hourly_anomalies(make_df(spark, rows))
            .filter("coin_name = 'young'")
            .orderBy("hour_start")
            .collect()
        ]

    assert collect_findings(make_synthetic_market() + new_coin_rows) == [
        "unscored",
        "normal",
        "abnormal_move",
        "normal",
    ]
    assert collect_findings(new_coin_rows) == ["unscored"] * 4
