"""Tests for the main report's results on hand-written cases and for its physical plans."""

import math

import pytest

from quotewell.functions.times import HOUR, MINUTE
from quotewell.plans import analysis, charts, dashboard, listings
from quotewell.sources.tables import read_prices
from tests.builders import at, make_df
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

# Each case holds the rows preceding a coin's latest price of 110 and the expected percentage changes.
CASES = {
    "no earlier row": ([], (None, None, None)),
    "exactly an hour before": ([(at(hours=-1), 100.0)], (10.0, None, None)),
    "just inside the hour": (
        [(at(hours=-1, microseconds=1), 100.0)],
        (None, None, None),
    ),
    "stale anchor": ([(at(days=-400), 100.0)], (10.0, 10.0, 10.0)),
    "two anchors": ([(at(days=-7), 100.0), (at(days=-1), 55.0)], (100.0, 100.0, 10.0)),
    "zero anchor": ([(at(hours=-2), 0.0)], (None, None, None)),
    "missing anchors are not skipped": (
        [(at(days=-8), 100.0), (at(days=-2), math.nan), (at(hours=-2), None)],
        (None, None, 10.0),
    ),
}


def test_changes_use_price_as_of_each_horizon(spark):
    rows = [
        (ts, name, price)
        for name, (history, _) in CASES.items()
        for ts, price in [*history, (at(), 110.0)]
    ]
    expected = [(name, at(), 110.0, *changes) for name, (_, changes) in CASES.items()]
    assert_same_rows(analysis.analyze_prices(make_df(spark, rows)), expected)
    assert_same_rows(
        analysis.compute_trailing_changes(make_df(spark, rows)).filter(
            "current_price = 110"
        ),
        expected,
    )


@pytest.mark.parametrize("max_age, change", [(30 * MINUTE, 100.0), (29 * MINUTE, None)])
def test_anchor_max_age_is_inclusive(spark, max_age, change):
    prices_df = make_df(spark, [(at(minutes=-90), "a", 1.0), (at(), "a", 2.0)])
    assert (
        analysis.analyze_prices(prices_df, horizons={"hour": HOUR}, max_age=max_age)
        .first()
        .change_hour_pct
        == change
    )


def test_requested_names_are_literals_and_zero_price_counts_as_found(spark):
    sql_injection = "x' OR '1'='1"
    prices_df = make_df(spark, [(at(), "worthless", 0.0), (at(), "other", 1.0)])
    assert_same_rows(
        analysis.analyze_requested_coins(
            prices_df, ["worthless", sql_injection, sql_injection]
        ),
        [
            ("worthless", True, 0.0, None, None, None),
            (sql_injection, False, 0.0, None, None, None),
        ],
    )


def test_cards_format_report_values(spark):
    prices_df = make_df(
        spark,
        [
            (at(days=-1), "maß", 2469.0),
            (at(hours=-1), "maß", 1000.0),
            (at(), "maß", 1234.5),
        ],
    )
    cards_df = dashboard.build_cards(
        analysis.analyze_prices(
            prices_df.union(make_df(spark, [(at(), "b", math.nan)]))
        )
    )
    assert collect_sorted_rows(cards_df) == [
        *(
            ("b", horizon, "B: N/A", "N/A", "neutral")
            for horizon in ("1h", "24h", "7d")
        ),
        ("maß", "1h", "MASS: $1,234.50", "+23.45%", "positive"),
        ("maß", "24h", "MASS: $1,234.50", "-50.00%", "negative"),
        ("maß", "7d", "MASS: $1,234.50", "N/A", "neutral"),
    ]


def test_point_labels_truncate_fractional_seconds(spark):
    ts = at(hours=13, minutes=5, seconds=59.9)
    labels_df = dashboard.format_point_labels(make_df(spark, [(ts, "a", 1234.125)]))
    assert collect_sorted_rows(labels_df) == [
        ("a", ts, "13:05", "03.03.2025 13:05:59", "1234.13", "1234.1250")
    ]


def test_chart_points_are_sorted_oldest_first(spark):
    prices_df = make_df(spark, [(at(minutes=n), "a", float(n)) for n in (3, 0, 2, 1)])
    assert [
        row.price_usd
        for row in charts.build_coin_series(prices_df, "a", limit=3).collect()
    ] == [1.0, 2.0, 3.0]
    assert [
        row.price_usd for row in charts.build_chart_series(prices_df, limit=3).collect()
    ] == [1.0, 2.0, 3.0]


def test_report_shuffles_only_partial_aggregates(spark, odd_dir):
    plan_lines = get_physical_plan(
        analysis.analyze_prices(read_prices(spark, odd_dir))
    ).splitlines()
    shuffle_inputs = [
        plan_lines[index + 1]
        for index, line in enumerate(plan_lines)
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffle_inputs) == 1 and "partial_max_by" in shuffle_inputs[0]


def test_coin_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "EqualTo(coin_name,busy)" in get_physical_plan(
        analysis.analyze_prices(read_prices(spark, odd_dir), ["busy"])
    )
    assert "EqualTo(coin_name,busy)" in get_physical_plan(
        charts.build_coin_series(read_prices(spark, odd_dir), "busy")
    )


def test_limits_apply_before_shuffle(spark, odd_dir):
    assert "100, Partial" in get_physical_plan(
        charts.build_chart_series(read_prices(spark, odd_dir))
    )
    assert "TakeOrderedAndProject(limit=10" in get_physical_plan(
        listings.get_latest_rows(read_prices(spark, odd_dir))
    )
