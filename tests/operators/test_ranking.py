"""Tests for latest-point selection and exact medians, checked against sort-based Python references."""

import random
import statistics

import pytest

from quotewell.operators.ranking import (
    compute_exact_medians,
    get_latest_points,
    get_latest_points_as_of,
)
from quotewell.settings import TASK_ROWS
from tests.builders import at, group_by_coin, make_df, make_edge_case_prices
from tests.compare import assert_same_rows


def last(points, count):
    return points[max(len(points) - count, 0) :]


@pytest.mark.parametrize("limit", [0, 1, 100, 1001])
def test_latest_points_are_numbered_oldest_first(spark, limit):
    rows = [
        *make_edge_case_prices(),
        *((at(seconds=n), "dense", float(n)) for n in range(1200)),
    ]
    expected = [
        (ts, coin, price, point_no)
        for coin, series in group_by_coin(rows).items()
        for point_no, (ts, price) in enumerate(last(series, limit), 1)
    ]
    assert_same_rows(get_latest_points(make_df(spark, rows), limit), expected)


def test_rejects_negative_limit(spark):
    with pytest.raises(ValueError, match="negative"):
        get_latest_points(make_df(spark, []), -1)


@pytest.mark.parametrize("task_rows", [1, 30, 10_000])
def test_latest_points_as_of_applies_per_call_limit(spark, configure, task_rows):
    configure(TASK_ROWS.key, task_rows)
    rng = random.Random(3)
    rows = make_edge_case_prices()
    limits = [None, 0, 1, 127, 128, 129, 999_999_999]
    calls = [
        (
            call_no,
            rng.choice(["busy", "busy", "gone", "unknown", None]),
            rng.choice(rows)[0],
            rng.choice(limits),
        )
        for call_no in range(120)
    ]
    series, expected = group_by_coin(rows), []
    for call_no, coin, ts, limit in calls:
        points = last([point for point in series[coin] if point[0] <= ts], limit or 0)
        expected += [
            (call_no, point_no, *point) for point_no, point in enumerate(points, 1)
        ] or [(call_no, None, None, None)]
    calls_df = make_df(
        spark, calls, "call_no int, coin_name string, asked_at timestamp, n_wanted int"
    )
    result_df = get_latest_points_as_of(
        calls_df, make_df(spark, rows), "asked_at", "n_wanted"
    )
    assert_same_rows(
        result_df.select("call_no", "point_no", "ts", "price_usd"), expected
    )


def test_exact_medians_for_groups_spanning_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(4)
    groups = {
        size: [float(rng.randrange(size + 3)) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 901, 2000)
    }
    df = make_df(
        spark,
        [(size, x) for size, values in groups.items() for x in values],
        "size int, x double",
    )
    expected = [(size, statistics.median(values)) for size, values in groups.items()]
    assert_same_rows(compute_exact_medians(df, ["size"], "x"), expected)
