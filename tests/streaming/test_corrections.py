"""Tests for how individual late, corrected or duplicate records affect previously written results."""

import random

import pytest

from quotewell.functions.times import DAY, HOUR, MINUTE
from quotewell.operators.asof import Lookup, with_lookups
from quotewell.schemas import MESSAGES_SCHEMA, PRICE_KEY, PRICES_SCHEMA
from quotewell.sources.keyed_table import KeyedTable
from quotewell.streaming.alerts import MoveAlerts
from quotewell.streaming.live import LiveAnalysis, LiveChart
from quotewell.streaming.lookback import HourIndex
from quotewell.streaming.windows import (
    Candles,
    FeedSpells,
    IngestHealth,
    SlidingAverage,
)
from tests.builders import (
    at,
    make_df,
    make_edge_case_prices,
    make_quote_message,
    filter_usable_rows,
)
from tests.compare import assert_same_rows, collect_sorted_rows


def collect_results_per_batch(job, batches, schema=MESSAGES_SCHEMA):
    """Return the output after each batch, applying each twice to simulate a crash before the checkpoint commit."""
    results = []
    for batch_id, rows in enumerate(batches):
        for _ in range(2):
            job.prepare()
            job.apply(make_df(job.spark, rows, schema), f"load-{batch_id}")
        results.append(collect_sorted_rows(job.read()))
    return results


def test_live_analysis_updates_when_anchor_price_changes(spark, destination):
    history_df = make_df(
        spark, [(at(days=-30), "a", 50.0), (at(minutes=30), "a", 100.0)]
    )
    batches = [
        [make_quote_message("a", 200.0, 5, at(minutes=80))],
        [make_quote_message("a", 200.0, 6, at(minutes=120))],
        [
            make_quote_message("a", 400.0, 7, at(minutes=45)),
            make_quote_message("a", 1.0, 0, at(minutes=30)),
        ],
        [make_quote_message("a", 160.0, 1, at(minutes=45))],
    ]
    results = collect_results_per_batch(
        LiveAnalysis(spark, destination, history_df, {"1h": HOUR}), batches
    )
    assert [change for [(_, _, _, change)] in results] == [300.0, 100.0, -50.0, 25.0]


def test_live_chart_orders_late_point_by_event_time(spark, destination):
    job = LiveChart(spark, destination, make_df(spark, [(at(), "idle", 1.0)]), limit=2)
    first = [
        make_quote_message("a", 1.0, 0, at()),
        make_quote_message("a", 3.0, 1, at(hours=2)),
    ]
    late = [make_quote_message("a", 2.0, 2, at(hours=1))]
    assert collect_results_per_batch(job, [first, late])[-1] == [
        ("a", 1, at(hours=1), 2.0),
        ("a", 2, at(hours=2), 3.0),
        ("idle", 1, at(), 1.0),
    ]
    assert {row.coin_name for row in job.series.read_changed().collect()} == {"a"}


def test_correction_can_delete_candle(spark, destination):
    results = collect_results_per_batch(
        Candles(spark, destination),
        [
            [make_quote_message("a", 2.0, 9, at())],
            [make_quote_message("a", 0.0, 1, at())],
        ],
    )
    assert results == [[("a", at(), 2.0, 2.0, 2.0, 2.0, 1)], []]


def test_late_quote_merges_two_sessions(spark, destination):
    first = [
        make_quote_message("a", 1.0, 0, at()),
        make_quote_message("a", 1.0, 1, at(hours=1)),
    ]
    late = [make_quote_message("a", 1.0, 2, at(minutes=30))]
    assert collect_results_per_batch(FeedSpells(spark, destination), [first, late]) == [
        [("a", at(), at(), 1), ("a", at(hours=1), at(hours=1), 1)],
        [("a", at(), at(hours=1), 3)],
    ]


def test_late_price_retracts_alert_dated_days_later(spark, destination):
    first = [(at(), "a", 100.0), (at(days=5), "a", 106.0)]
    late = [(at(days=2), "a", 103.0)]
    results = collect_results_per_batch(
        MoveAlerts(spark, destination), [first, late], PRICES_SCHEMA
    )
    assert results == [[("a", at(days=5), "up", 106.0, 6.0)], []]


def test_redelivered_record_only_increments_delivery_count(spark, destination):
    results = collect_results_per_batch(
        IngestHealth(spark, destination), [[make_quote_message("a", 1.0, 0, at())]] * 2
    )
    assert results == [[(0, at(), 1, 1, 0)], [(0, at(), 2, 1, 0)]]


def test_sliding_average_does_not_double_count_retried_batch(spark, destination):
    batches = [[(at(), "a", 1.0)], [(at(minutes=1), "a", 4.0)]]
    windows = collect_results_per_batch(
        SlidingAverage(spark, destination), batches, PRICES_SCHEMA
    )[-1]
    assert windows == [("a", at(minutes=start), 2, 2.5) for start in (-45, -30, -15, 0)]


@pytest.mark.parametrize("seed", range(2))
def test_index_finds_all_affected_rows_with_limited_recomputation(
    spark, destination, seed
):
    rows = filter_usable_rows(make_edge_case_prices(seed))
    late_rows = random.Random(seed).sample(rows, 12)
    lookups = [
        Lookup("minutes", -10 * MINUTE),
        Lookup("hour", -HOUR),
        Lookup("day", -DAY),
    ]
    before, after = (
        set(collect_sorted_rows(with_lookups(make_df(spark, input_rows), lookups)))
        for input_rows in (set(rows) - set(late_rows), rows)
    )

    index = HourIndex(
        KeyedTable(spark, destination, PRICES_SCHEMA, PRICE_KEY),
        [-lookup.offset for lookup in lookups],
    )
    index.prices.insert(make_df(spark, rows), "all")
    index.update("all")
    context_df, span = index.around_arrivals(make_df(spark, late_rows))
    recomputed_df = (
        with_lookups(context_df, lookups)
        .filter("affected")
        .filter(span.holds("ts"))
        .drop("affected")
    )

    assert after - before <= set(collect_sorted_rows(recomputed_df)) <= after
    assert recomputed_df.count() < len(rows) / 3
    assert_same_rows(recomputed_df, recomputed_df.distinct())


def test_only_late_rows_trigger_full_index_scan(spark, destination, monkeypatch):
    rows = [
        (at(hours=hour), "a", 100.0 + 6 * (hour % 5 == 0)) for hour in range(24 * 12)
    ]
    late_row = rows.pop(20)
    job, spans = MoveAlerts(spark, destination), []
    job.apply(make_df(spark, rows[:-3]), "history")
    original_read = job.index.hours.read
    monkeypatch.setattr(
        job.index.hours,
        "read",
        lambda span=None: spans.append(span) or original_read(span),
    )
    job.apply(make_df(spark, rows[-3:]), "in-order")
    assert (
        all(span and len(span.days) == 1 for span in spans)
        and job.index.recent.read().count() < 60
    )
    job.apply(make_df(spark, [late_row]), "late")
    assert None in spans

    single_batch_job = MoveAlerts(spark, f"{destination}-at-once")
    single_batch_job.apply(make_df(spark, [*rows, late_row]), "all")
    assert_same_rows(job.read(), single_batch_job.read())


def test_closed_sessions_are_not_rewritten(spark, destination):
    job = FeedSpells(spark, destination)
    job.apply(
        make_df(
            spark,
            [make_quote_message("a", 1.0, day, at(days=day)) for day in range(4)],
            MESSAGES_SCHEMA,
        ),
        "history",
    )
    files_before = set(job.read().inputFiles())
    job.apply(
        make_df(
            spark,
            [make_quote_message("a", 1.0, 9, at(days=3, minutes=5))],
            MESSAGES_SCHEMA,
        ),
        "in-order",
    )
    assert len(files_before & set(job.read().inputFiles())) == 3
    assert collect_sorted_rows(job.read())[-1] == (
        "a",
        at(days=3),
        at(days=3, minutes=5),
        2,
    )
