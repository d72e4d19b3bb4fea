"""Approximate results stay within their error bounds of the exact values."""

import math
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from quotewell.functions.times import HOUR
from quotewell.jobs import markets, monitoring
from quotewell.jobs.catalog import load_sql
from quotewell.plans import sketches
from quotewell.schemas import REQUESTS_SCHEMA
from tests.builders import at, group_by_coin, make_df
from tests.compare import collect_sorted_rows, run_sql
from tests.odd_tables import write_tables


def assert_quantiles(result_df, exact_values, probabilities):
    rows = collect_sorted_rows(result_df)
    assert {row[0] for row in rows} == exact_values.keys()
    for key, count, *estimates in rows:
        values = sorted(exact_values[key])
        assert count == len(values) and estimates == sorted(estimates)
        for probability, estimate in zip(probabilities, estimates, strict=True):
            min_rank = math.floor((probability - 0.005) * count) - 1
            max_rank = math.ceil((probability + 0.005) * count)
            assert (
                values[max(min_rank, 0)] <= estimate <= values[min(max_rank, count - 1)]
            )


def test_price_change_quantiles(spark, larger_data_dir):
    changes = defaultdict(list)
    query = f"WITH prices AS ({load_sql('shared/usable_prices')}) FROM ({load_sql('shared/changes_of_prices')})"
    for coin, _, _, change, *_ in collect_sorted_rows(
        run_sql(larger_data_dir, f"{query} WHERE change_1h_pct IS NOT NULL")
    ):
        changes[coin].append(change)
    assert_quantiles(
        markets.approx_change_quantiles(spark, larger_data_dir),
        changes,
        [0.05, 0.5, 0.95],
    )


def test_poll_interval_quantiles(spark, larger_data_dir):
    intervals = defaultdict(list)
    for series in group_by_coin(
        collect_sorted_rows(run_sql(larger_data_dir, "FROM price_history"))
    ).values():
        for (previous_ts, _), (ts, _) in pairwise(series):
            intervals[ts.date()].append((ts - previous_ts).total_seconds())
    assert_quantiles(
        monitoring.approx_poll_interval_quantiles(spark, larger_data_dir),
        intervals,
        [0.5, 0.9, 0.99],
    )


def test_active_coins_over_clock_hours_with_gaps(spark, tmp_path):
    rng = random.Random(17)
    hours = sorted(rng.sample(range(500), 120))
    coins = {
        hour: {"", *(str(20 * hour + rng.randrange(900)) for _ in range(hour % 7 * 80))}
        for hour in hours
    }
    rows = [
        (at(hours=hour, minutes=9), coin, None)
        for hour in hours
        for coin in coins[hour]
    ]
    result_rows = collect_sorted_rows(
        monitoring.approx_active_coins(
            spark, write_tables(tmp_path, {"price_history": rows})
        )
    )

    assert [(row[0] - at()) // HOUR for row in result_rows] == hours
    for hour, (_, n_rows, *estimates) in zip(hours, result_rows):
        exact_counts = [
            len(set().union(*(coins.get(hour - lag, ()) for lag in range(span))))
            for span in (1, 24, 168)
        ]
        assert n_rows == exact_counts[0] and estimates == pytest.approx(
            exact_counts, rel=0.03
        )


def test_finds_frequent_coins_when_cardinality_exceeds_sketch_capacity(spark):
    names = (
        ["hot"] * 10_000
        + [""] * 300
        + ["near"] * 149
        + [f"rare-{n}" for n in range(19_551)]
    )
    random.Random(18).shuffle(names)
    requests = [
        (request_id, at(), "analysis", name, None)
        for request_id, name in enumerate([*names, None])
    ]
    frequent_coins = sketches.find_frequent_coins(
        make_df(spark, requests, REQUESTS_SCHEMA)
    ).collect()
    assert {row.n_total for row in frequent_coins} == {30_000}
    assert {row.coin_name: row.n_estimate for row in frequent_coins} == pytest.approx(
        {"hot": 10_000, "": 300}, abs=75
    )


def test_similar_days_recall_against_brute_force(spark, larger_data_dir):
    closes_by_coin_day = defaultdict(list)
    for coin, hour_start, close in collect_sorted_rows(
        run_sql(larger_data_dir, load_sql("shared/hourly_closes"))
    ):
        closes_by_coin_day[coin, hour_start.date()].append(close)
    coin_days = [
        key
        for key, closes in closes_by_coin_day.items()
        if len(closes) == 24 and len(set(closes)) > 1
    ]
    dates = np.array([day for _, day in coin_days])
    index_by_key = {key: n for n, key in enumerate(coin_days)}
    similarity = np.where(
        dates[:, None] == dates,
        -np.inf,
        np.corrcoef([closes_by_coin_day[key] for key in coin_days]),
    )
    fifth_best = np.sort(similarity, axis=1)[:, -5]

    matches = markets.approx_similar_days(spark, larger_data_dir).collect()
    n_hits = 0
    for coin, day, _, match_coin, match_day, score in matches:
        assert score == pytest.approx(
            similarity[index_by_key[coin, day], index_by_key[match_coin, match_day]]
        )
        n_hits += score >= fifth_best[index_by_key[coin, day]] - 1e-9
    assert len(matches) == 5 * len(coin_days) and n_hits >= 0.9 * len(matches)
