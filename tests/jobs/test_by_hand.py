"""Test jobs on small inputs against hand-computed results."""

import math
from datetime import UTC, date, datetime

import pytest

from quotewell.jobs import collection, ingestion, markets, replays, reports
from tests.builders import at, message, make_quote_message
from tests.compare import assert_same_rows
from tests.odd_tables import write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, tables))


def make_hourly_prices(coin, prices):
    return [(at(hours=hour), coin, float(price)) for hour, price in enumerate(prices)]


def make_request(request_id, requested_at, endpoint, coin=None):
    return request_id, requested_at, endpoint, coin, None


def test_max_drawdown(run):
    rows = (
        make_hourly_prices("a", [10, 20, 20, 15, 5, 5, 19, 20])
        + make_hourly_prices("rising", [1, 2])
        + make_hourly_prices("down", [4, 0, 3])
    )
    expected = [
        ("a", 75.0, at(hours=1), at(hours=4), at(hours=7)),
        ("rising", 0.0, None, None, None),
        ("down", 25.0, at(), at(hours=2), None),
    ]
    assert_same_rows(run(markets.max_drawdown, price_history=rows), expected)


def test_moving_average_crossovers(run):
    # Hour 24 sets the initial trend, the averages are equal at hour 25, and they cross at hours 26 and 27.
    rows = make_hourly_prices("a", [100] * 24 + [124, 76, 76, 148])
    expected = [
        ("a", at(hours=26), "down", 96.0, 99.0),
        ("a", at(hours=27), "up", 104.0, 101.0),
    ]
    assert_same_rows(
        run(markets.moving_average_crossovers, price_history=rows), expected
    )


def test_relative_strength_index(run):
    # Gains of 42 and losses of 14 average to 3 and 1. A further loss of 26 makes both averages 39 / 14.
    rows = make_hourly_prices("a", [100] * 13 + [142, 128, 102]) + make_hourly_prices(
        "flat", [5] * 15
    )
    expected = [
        ("a", at(hours=14), 128.0, 75.0),
        ("a", at(hours=15), 102.0, 50.0),
        ("flat", at(hours=14), 5.0, None),
    ]
    assert_same_rows(run(markets.relative_strength_index, price_history=rows), expected)


def test_time_weighted_daily_price(run):
    rows = [
        (at(hours=12), "a", 10.0),
        (at(hours=21), "a", 30.0),
        (at(days=2, hours=1), "a", 99.0),
    ]
    expected = [
        ("a", date(2025, 3, day), *stats)
        for day, *stats in [(3, 43200.0, 15.0), (4, 86400.0, 30.0), (5, 3600.0, 30.0)]
    ]
    assert_same_rows(
        run(markets.time_weighted_daily_price, price_history=rows), expected
    )


def test_market_index_hourly(run):
    rows = (
        make_hourly_prices("a", [1, 2, 6])
        + make_hourly_prices("b", [4, 2, 2])
        + make_hourly_prices("c", [2, 3])
    )
    expected = [(at(hours=1), 3, 2, 1, 1.5, 150.0), (at(hours=2), 2, 1, 0, 2.0, 300.0)]
    assert_same_rows(run(markets.market_index_hourly, price_history=rows), expected)


def test_top_movers(run):
    prices_by_coin = {
        "b": [9, 9, 2, 3],
        "a": [9, 9, 4, 6],
        "c": [9, 9, 1, 3],
        "d": [9, 9, 4, 1],
        "flat": [1] * 4,
        "gone": [1, 9],
    }
    rows = [
        row
        for coin, prices in prices_by_coin.items()
        for row in make_hourly_prices(coin, prices)
    ]
    expected = [
        ("gainer", 1, "c", 200.0),
        ("gainer", 2, "a", 50.0),
        ("gainer", 3, "b", 50.0),
        ("loser", 1, "d", -75.0),
    ]
    assert_same_rows(
        run(markets.top_movers, price_history=rows), [("1h", *row) for row in expected]
    )


def test_chart_downsample_handles_extreme_time_range(run):
    far_future = datetime(9999, 12, 31, tzinfo=UTC)
    rows = [
        *make_hourly_prices("a", [3, 1, 7, 1, 7]),
        (far_future, "a", 2.0),
        *make_hourly_prices("b", [1, 2, 3]),
    ]
    expected = [
        ("a", at(hours=1), 0, 1.0),
        ("a", at(hours=2), 0, 7.0),
        ("a", far_future, 49, 2.0),
    ]
    expected += [
        ("b", at(), 0, 1.0),
        ("b", at(hours=1), 24, 2.0),
        ("b", at(hours=2), 49, 3.0),
    ]
    assert_same_rows(run(reports.chart_downsample, price_history=rows), expected)


def test_collector_outages(run):
    responses = [
        (200, '{"a": {}}'),
        (429, "{}"),
        (None, None),
        (200, "{}"),
        (200, '{"a": 1}'),
        (500, '{"a": 1}'),
    ]
    polls = [
        (i, 7, at(minutes=i), "usd", *response) for i, response in enumerate(responses)
    ]
    expected = [
        (1, 7, at(minutes=1), 3, 1, at(minutes=4)),
        (5, 7, at(minutes=5), 1, 0, None),
    ]
    assert_same_rows(
        run(collection.collector_outages, price_snapshots=polls + polls[:2]), expected
    )


def test_tracked_coverage(run):
    responses = [
        (200, '{"a": {"usd": 1}, "new": {"usd": 2}}'),
        (200, '{"a": {"usd": "1"}}'),
        (200, "{}"),
        (500, '{"b": 1}'),
    ]
    polls = [(i, 7, at(), "usd", *response) for i, response in enumerate(responses)]
    result = run(
        collection.tracked_coverage,
        price_snapshots=polls,
        tracked_coins=[(7, 1, "a"), (7, 2, "b"), (7, 3, "a")],
    )
    assert_same_rows(
        result,
        [(7, "a", True, 3, 2, 1), (7, "b", True, 3, 0, 0), (7, "new", False, 3, 1, 1)],
    )


def test_ingest_reconciliation(run):
    stored_prices = make_hourly_prices("a", [9, 1, 2, 3]) + [(at(hours=5), "a", None)]
    messages = [
        make_quote_message("a", price, offset, at(hours=hour))
        for offset, (hour, price) in enumerate(
            [(1, 1), (1, 8), (2, 7), (4, 4), (5, 5), (6, 6)]
        )
    ]
    discrepancies = [
        (2, "price_differs", 7.0, 2.0),
        (3, "not_in_log", None, 3.0),
        (4, "not_stored", 4.0, None),
        (5, "price_differs", 5.0, None),
    ]
    result = run(
        ingestion.ingest_reconciliation,
        price_history=stored_prices,
        price_messages=messages,
    )
    assert_same_rows(
        result, [(at(hours=hour), "a", *rest) for hour, *rest in discrepancies]
    )


SESSION_PRICES = [
    (at(hours=-1), "a", 100.0),
    (at(seconds=5), "a", 110.0),
    (at(seconds=20), "a", math.nan),
]
SESSIONS = [
    (1, "a", at(), None, "Asia/Kathmandu"),
    (2, "unknown", at(seconds=20), at(seconds=29), "Nowhere"),
    (3, "a", at(), at(seconds=-1), None),
]


def test_session_push_replay(run):
    pushes = [
        (1, 0, True, 100.0, None),
        (1, 10, True, 110.0, 10.0),
        (1, 20, True, None, None),
        (2, 20, False, 0.0, None),
    ]
    result = run(
        replays.session_push_replay,
        price_history=SESSION_PRICES,
        live_sessions=SESSIONS,
    )
    assert_same_rows(
        result,
        [
            (session, at(seconds=second), *rest, None, None)
            for session, second, *rest in pushes
        ],
    )


def test_session_staleness(run):
    result = run(
        replays.session_staleness, price_history=SESSION_PRICES, live_sessions=SESSIONS
    )
    assert_same_rows(
        result, [(1, "a", 3, 3, 3605 / 3, 3600.0), (2, "unknown", 1, 0, None, None)]
    )


def test_session_final_chart(run):
    expected = [
        (1, 1, "history", at(hours=-1), 100.0, "04:45"),
        (1, 2, "push", at(), 100.0, "05:45"),
        (1, 3, "push", at(seconds=10), 110.0, "05:45"),
        (1, 4, "push", at(seconds=20), None, "05:45"),
        (2, 1, "push", at(seconds=20), 0.0, "00:00"),
        (3, 1, "history", at(hours=-1), 100.0, "23:00"),
    ]
    assert_same_rows(
        run(
            replays.session_final_chart,
            price_history=SESSION_PRICES,
            live_sessions=SESSIONS,
        ),
        expected,
    )


def test_service_load_hourly(run):
    # The last session is open in both hours, but its only push falls into the earlier one.
    sessions = [*SESSIONS, (4, "a", at(seconds=-2), at(seconds=3), None)]
    requests = [
        make_request(1, at(seconds=19), "analysis", "a"),
        make_request(2, at(seconds=30), "analysis", "a"),
        make_request(3, at(hours=5), "coins"),
    ]
    result = run(
        replays.service_load_hourly,
        price_history=SESSION_PRICES,
        live_sessions=sessions,
        api_requests=requests,
    )
    assert_same_rows(
        result,
        [(at(hours=-1), 0, 1, 1, 1), (at(), 2, 4, 2, 5), (at(hours=5), 1, 0, 0, 0)],
    )


def test_serve_coins_requests(run):
    prices = [
        (at(hours=hour), coin, 1.0)
        for hour, coin in [(1, "m"), (3, "a"), (3, "z"), (9, "later")]
    ]
    requests = [make_request(10 + hour, at(hours=hour), "coins") for hour in range(5)]
    expected = [
        (10, 0, 10, 0, None),
        (11, 1, 11, 1, "m"),
        (12, 0, 11, 1, None),
        (14, 0, 13, 3, None),
    ]
    expected += [(13, 1, 13, 3, "a"), (13, 2, 13, 3, "m"), (13, 3, 13, 3, "z")]
    assert_same_rows(
        run(replays.serve_coins_requests, price_history=prices, api_requests=requests),
        expected,
    )


def test_ingest_batch_preview_is_incremental_and_idempotent(spark, tmp_path):
    messages = [
        message("a", "garbled", 0, at(hours=1)),
        make_quote_message("a", 1.0, 1, at(hours=2)),
        make_quote_message("a", 2.0, 2, at(hours=7)),
    ]
    messages += [make_quote_message("late", 3.0, 3, at())] * 2
    for n_messages in (1, 5, 5):
        input_dir = write_tables(tmp_path, {"price_messages": messages[:n_messages]})
        previews_df = ingestion.ingest_batch_preview(
            spark, input_dir, output=str(tmp_path / "job")
        )
    expected = [
        (at(), 1, at(hours=2), "a", 1.0, 2, 1, at(hours=2), at(hours=2)),
        (at(hours=6), 1, at(hours=7), "a", 2.0, 2, 0, at(), at(hours=7)),
        (at(hours=6), 2, at(), "late", 3.0, 2, 0, at(), at(hours=7)),
    ]
    assert_same_rows(previews_df, expected)
