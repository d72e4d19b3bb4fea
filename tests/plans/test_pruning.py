"""Reports and replays scan only the date partitions and shuffle only the prices they need."""

import random
import re
from datetime import timedelta

import pytest

from quotewell.functions.times import DAY, HOUR, MINUTE
from quotewell.jobs import reports
from quotewell.operators.reach import prune_prices_for_lookups
from quotewell.plans import charts, listings
from quotewell.schemas import PRICE_KEY, PRICES_SCHEMA
from quotewell.sources.day_table import DatePartitionedTable
from quotewell.sources.keyed_table import KeyedTable
from quotewell.sources.spans import Span
from quotewell.sources.tables import read_dated_prices
from tests.builders import (
    at,
    group_by_coin,
    make_df,
    make_edge_case_prices,
    filter_usable_rows,
)
from tests.compare import assert_same_rows, get_physical_plan, collect_sorted_rows

ROWS = filter_usable_rows(make_edge_case_prices())
LOOKUP_REQUESTS_SCHEMA = "coin_name string, ts timestamp, n_wanted int"


@pytest.fixture(scope="module", params=["loaded", "ingested"])
def dated_dir(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("dated")
    if request.param == "loaded":
        DatePartitionedTable(spark, f"{data_dir}/price_history.parquet").load(
            make_df(spark, ROWS)
        )
    else:
        KeyedTable(
            spark, f"{data_dir}/price_history.parquet", PRICES_SCHEMA, PRICE_KEY
        ).insert(make_df(spark, ROWS), "all")
    return str(data_dir)


def get_partition_filter_start(df):
    return re.search(r"PartitionFilters: \[[^\]]*>= ([-\d]+)", get_physical_plan(df))[1]


def test_latest_prices_scans_only_latest_partition(spark, dated_dir):
    latest_df = reports.latest_prices(spark, dated_dir)
    assert get_partition_filter_start(latest_df) == "2025-03-11"
    assert_same_rows(latest_df, listings.get_latest_rows(make_df(spark, ROWS)))


@pytest.mark.parametrize(
    "coin, limit, first_day",
    [("busy", 200, "2025-03-10"), ("gone", 5, None), ("unknown", 5, None)],
)
def test_coin_history_scans_only_required_partitions(
    spark, dated_dir, coin, limit, first_day
):
    history_df = reports.history_one_coin(spark, dated_dir, coin, limit)
    assert first_day is None or get_partition_filter_start(history_df) == first_day
    assert_same_rows(
        history_df,
        charts.build_chart_series(
            make_df(spark, [row for row in ROWS if row[1] == coin]), limit
        ).drop("coin_name"),
    )


def test_span_prunes_date_partitions(spark, dated_dir):
    span = Span.of(make_df(spark, [(at(days=7, hours=23), "a", 1.0)])).widened(
        after=2 * HOUR
    )
    pruned_df = span.cut(read_dated_prices(spark, dated_dir))
    assert get_partition_filter_start(pruned_df) == "2025-03-10"
    assert_same_rows(
        pruned_df,
        [
            row
            for row in ROWS
            if at(days=7, hours=23) <= row[0] < at(days=8, minutes=70)
        ],
    )


@pytest.mark.parametrize("lookbacks", [[], [10 * MINUTE, DAY]], ids=len)
def test_lookup_pruning_keeps_required_rows_and_drops_most_others(spark, lookbacks):
    rng = random.Random(5)
    series = group_by_coin(ROWS)
    lookups = [
        (coin, at(hours=rng.uniform(0, 220)), n)
        for coin in ("busy", "gone", None)
        for n in (0, 1, 1, 9)
    ]
    required_rows = set()
    for coin, request_ts, limit in lookups:
        for price_ts, _ in [
            point for point in reversed(series[coin]) if point[0] <= request_ts
        ][:limit]:
            for lookback in (timedelta(0), *lookbacks):
                required_rows.update(
                    [
                        (ts, coin, price)
                        for ts, price in series[coin]
                        if ts <= price_ts - lookback
                    ][-1:]
                )
    retained_rows = collect_sorted_rows(
        prune_prices_for_lookups(
            make_df(spark, ROWS),
            make_df(spark, lookups, LOOKUP_REQUESTS_SCHEMA),
            lookbacks,
        )
    )
    assert (
        required_rows <= set(retained_rows)
        and len(retained_rows) == len(set(retained_rows)) < len(ROWS) / 8
    )
    assert {coin for _, coin, _ in retained_rows} == {"busy", "gone"}
