"""Compare operators that depend on many preceding rows with sequential reference implementations."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotewell.functions.times import DAY, HOUR, MINUTE
from quotewell.operators.sliding import with_trailing_range
from quotewell.operators.smoothing import with_decayed_averages
from quotewell.operators.swings import ReversalDetector, SwingState, find_turning_points
from quotewell.settings import TASK_ROWS
from tests.builders import (
    at,
    group_by_coin,
    make_df,
    make_edge_case_prices,
    make_random_walk,
    filter_usable_rows,
)
from tests.compare import assert_same_rows

ROWS = filter_usable_rows(make_edge_case_prices())

# Between 100 and 105.2, a rise can reach the reversal threshold but a fall cannot.
NEAR_REVERSALS = st.integers(88, 112) | st.sampled_from(
    [99.9, 100, 100.1, 105.05, 105.1, 105.2, 105.3, 110.4]
)


@pytest.fixture(params=[5, 10_000], ids="at most {} rows per slice".format)
def prices(request, spark, configure):
    configure(TASK_ROWS.key, request.param)
    return make_df(spark, ROWS)


def reference_trailing_ranges(rows, span):
    for coin, series in group_by_coin(rows).items():
        for ts, price in series:
            window_prices = [
                other_price
                for other_ts, other_price in series
                if ts - span <= other_ts <= ts
            ]
            yield coin, ts, price, max(window_prices), min(window_prices), len(
                window_prices
            )


def reference_decayed_averages(series, half_life):
    (previous_ts, average), averages = series[0], []
    for ts, price in series:
        weight = 0.5 ** ((ts - previous_ts) / half_life)
        previous_ts = ts
        average = weight * average + (1 - weight) * price
        averages.append(average)
    return averages


def reference_turning_points(series):
    highest = lowest = series[0]
    for ts, price in series:
        if highest and price <= 0.95 * highest[1]:
            yield highest[0], "peak", highest[1], ts
            highest, lowest = None, (ts, price)
        elif lowest and price >= 1.05 * lowest[1]:
            yield lowest[0], "trough", lowest[1], ts
            highest, lowest = (ts, price), None
        elif highest and price > highest[1]:
            highest = ts, price
        elif lowest and price < lowest[1]:
            lowest = ts, price


@pytest.mark.parametrize("span", [HOUR, DAY])
def test_trailing_range_bounds_are_inclusive(prices, span):
    assert_same_rows(
        with_trailing_range(prices, span), reference_trailing_ranges(ROWS, span)
    )


def test_trailing_range_with_many_sparse_series(spark):
    rng = random.Random(5)
    rows = [
        row
        for n in range(200)
        for row in make_random_walk(rng, str(n), (at(hours=12 * k) for k in range(8)))
    ]
    assert_same_rows(
        with_trailing_range(make_df(spark, rows), DAY),
        reference_trailing_ranges(rows, DAY),
    )


def test_decayed_averages(prices):
    expected = [
        (ts, coin, price, fast, slow)
        for coin, series in group_by_coin(ROWS).items()
        for (ts, price), fast, slow in zip(
            series,
            reference_decayed_averages(series, 10 * MINUTE),
            reference_decayed_averages(series, DAY),
        )
    ]
    assert_same_rows(
        with_decayed_averages(prices, {"fast": 10 * MINUTE, "slow": DAY}), expected
    )


def test_decayed_average_of_constant_price_is_exact(spark):
    rows = [(at(seconds=37 * n * n), "pegged", 0.1) for n in range(200)]
    assert (
        with_decayed_averages(make_df(spark, rows), {"average": HOUR})
        .filter("average != 0.1D")
        .isEmpty()
    )


def test_turning_points(prices):
    expected = [
        (coin, *point)
        for coin, series in group_by_coin(ROWS).items()
        for point in reference_turning_points(series)
    ]
    assert_same_rows(find_turning_points(prices, 5.0), expected)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    *(
        st.lists(NEAR_REVERSALS, min_size=min_size, max_size=10)
        for min_size in (0, 1, 1)
    )
)
def test_slice_outline_preserves_subsequent_turning_points(
    prefix, slice_prices, suffix
):
    points = list(enumerate(map(float, prefix + slice_prices + suffix)))
    slice_points = points[len(prefix) : -len(suffix)]
    suffix_points = points[-len(suffix) :]
    detector = ReversalDetector(0.95, 1.05)
    entry_state, _ = detector.follow(SwingState(), points[: len(prefix)])
    outline = [
        slice_points[index] for index in detector.outline(np.array(slice_prices, float))
    ]
    full_state, outline_state = (
        detector.follow(entry_state, segment)[0] for segment in (slice_points, outline)
    )
    assert (
        detector.follow(full_state, suffix_points)[1]
        == detector.follow(outline_state, suffix_points)[1]
    )


def test_outline_of_large_slice_stays_small():
    noise = np.random.default_rng(6).standard_normal(100_000)
    oscillating = np.tile([100, 105.1], 50_000)
    for prices in (
        oscillating,
        oscillating + noise / 100,
        np.exp(np.cumsum(noise / 500)),
        np.geomspace(1, 1e9, 100_000),
    ):
        assert len(ReversalDetector(0.95, 1.05).outline(prices)) < 40
        assert len(ReversalDetector(0.95, 1.05).outline(prices[::-1])) < 40
