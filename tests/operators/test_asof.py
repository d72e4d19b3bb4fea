"""Tests for as-of lookups, checked against a linear scan of each series."""

import random
from datetime import UTC, datetime

import pytest

from quotewell.functions.times import DAY, HOUR, MICROSECOND, MINUTE
from quotewell.operators.asof import (
    PREVIOUS,
    Lookup,
    asof_join,
    chained_asof_join,
    with_lookups,
)
from quotewell.settings import BROADCAST_BYTES, TASK_ROWS
from tests.builders import at, group_by_coin, make_df, make_edge_case_prices
from tests.compare import assert_same_rows

CALLS_SCHEMA = "call_no int, coin_name string, asked_at timestamp"

LOOKUPS = [
    Lookup("now"),
    PREVIOUS,
    Lookup("hour", -HOUR),
    Lookup("week", -7 * DAY),
    Lookup("tomorrow", DAY),
    Lookup("next", MICROSECOND, forward=True),
    Lookup("soon", 10 * MINUTE, forward=True),
    Lookup("since", -HOUR, forward=True),
]


def matches(series, ts):
    results = []
    for lookup in LOOKUPS:
        target_ts = ts + lookup.offset
        if lookup.forward:
            results += next(
                (point for point in series if point[0] >= target_ts), (None, None)
            )
        else:
            results += next(
                (point for point in reversed(series) if point[0] <= target_ts),
                (None, None),
            )
    return results


def make_random_calls(count):
    rng = random.Random(1)
    coins = ["busy", "busy", "gone", "single", "", "unknown", None]
    return [
        (call_no, rng.choice(coins), at(minutes=5 * rng.randrange(-300, 3000)))
        for call_no in range(count)
    ]


@pytest.mark.parametrize("task_rows", [3, 40, 10_000])
def test_with_lookups_matches_linear_scan(spark, configure, task_rows):
    configure(TASK_ROWS.key, task_rows)
    rows = [
        *make_edge_case_prices(),
        *(
            (datetime(1969, 12, 31, 20, tzinfo=UTC) + n * HOUR, "old", n + 1.0)
            for n in range(9)
        ),
    ]
    series = group_by_coin(rows)
    expected = [
        (ts, coin, price, *matches(series[coin], ts)) for ts, coin, price in rows
    ]
    assert_same_rows(with_lookups(make_df(spark, rows), LOOKUPS), expected)


@pytest.mark.parametrize("task_rows", [10, 10_000])
def test_asof_join_matches_across_data_gaps(spark, configure, task_rows):
    configure(TASK_ROWS.key, task_rows)
    rows = make_edge_case_prices()
    calls = make_random_calls(600)
    series = group_by_coin(rows)
    joined_df = asof_join(
        make_df(spark, calls, CALLS_SCHEMA), make_df(spark, rows), LOOKUPS, "asked_at"
    )
    assert_same_rows(
        joined_df,
        [
            (call_no, coin, ts, *matches(series[coin], ts))
            for call_no, coin, ts in calls
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_asof_join_handles_skew_on_single_timestamp(spark, configure, broadcast_bytes):
    configure(TASK_ROWS.key, 50)
    configure(BROADCAST_BYTES.key, broadcast_bytes)
    rows = make_edge_case_prices()
    calls = make_random_calls(50) + [
        (call_no, "busy", at(days=7)) for call_no in range(50, 450)
    ]
    series = group_by_coin(rows)
    joined_df = asof_join(
        make_df(spark, calls, CALLS_SCHEMA), make_df(spark, rows), LOOKUPS, "asked_at"
    )
    assert_same_rows(
        joined_df,
        [
            (call_no, coin, ts, *matches(series[coin], ts))
            for call_no, coin, ts in calls
        ],
    )


def test_asof_join_without_join_keys_uses_single_series(spark):
    rows = [row for row in make_edge_case_prices() if row[1] == "busy"]
    calls = make_random_calls(200)
    series = group_by_coin(rows)["busy"]
    joined_df = asof_join(
        make_df(spark, calls, CALLS_SCHEMA),
        make_df(spark, rows),
        LOOKUPS,
        "asked_at",
        keys=[],
    )
    assert_same_rows(
        joined_df,
        [(call_no, coin, ts, *matches(series, ts)) for call_no, coin, ts in calls],
    )


def test_asof_join_keeps_left_rows_when_prices_are_empty(spark):
    joined_df = asof_join(
        make_df(spark, [(1, "a", at())], CALLS_SCHEMA),
        make_df(spark, []),
        [Lookup("now")],
        "asked_at",
    )
    assert_same_rows(joined_df, [(1, "a", at(), None, None)])


def test_lookup_rejects_invalid_column_name():
    with pytest.raises(ValueError, match="column name"):
        Lookup("1 hour")


@pytest.mark.parametrize(
    "task_rows, n_further_coins", [(300, 0), (10, 20), (10_000, 0)]
)
def test_chained_asof_join_is_independent_of_series_partitioning(
    spark, configure, task_rows, n_further_coins
):
    configure(TASK_ROWS.key, task_rows)
    rows = make_edge_case_prices() + [
        (at(hours=n), f"coin{i}", 1.0)
        for i in range(n_further_coins)
        for n in range(12)
    ]
    series = group_by_coin(rows)
    calls = make_random_calls(300)
    expected = []
    for call_no, coin, ts in calls:
        first_match = matches(series[coin], ts)[:2]
        expected.append(
            (
                call_no,
                coin,
                ts,
                *first_match,
                *matches(series[coin], first_match[0] or ts)[2:8],
            )
        )
    joined_df = chained_asof_join(
        make_df(spark, calls, CALLS_SCHEMA),
        make_df(spark, rows),
        LOOKUPS[0],
        LOOKUPS[1:4],
        "asked_at",
    )
    assert_same_rows(joined_df, expected)
