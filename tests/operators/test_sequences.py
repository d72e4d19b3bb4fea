"""Lag/lead values, running aggregates and runs are independent of how a series is sliced."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F

from quotewell.operators.sequences import (
    find_equal_value_runs,
    with_bounded_window_columns,
    with_previous,
    with_running_aggregates,
)
from quotewell.operators.slices import Series
from quotewell.settings import TASK_ROWS
from tests.builders import make_df
from tests.compare import assert_same_rows

RNG = random.Random(2)
LOGS = {
    "mixed": [
        (position, RNG.choice([1, 1, 1, 2, 3]))
        for position in sorted(RNG.sample(range(-90, 200), 150))
    ],
    "constant": [(position, 5) for position in range(40)],
    "single": [(7, 1)],
}


@pytest.fixture(params=[1, 7, 1000], ids="slices of {}".format)
def series(request, spark, configure):
    configure(TASK_ROWS.key, request.param)
    rows = [
        (name, position, value, value)
        for name, log in LOGS.items()
        for position, value in log
    ]
    df = make_df(
        spark, rows, "name string, position bigint, value bigint, weight bigint"
    )
    return Series.by_position(df, ["name"], "position", n_rows=10**6)


def value_at(log, index):
    return log[index][1] if 0 <= index < len(log) else None


def test_previous_value(series):
    expected = [
        (name, row[0], value_at(log, n - 1))
        for name, log in LOGS.items()
        for n, row in enumerate(log)
    ]
    assert_same_rows(
        with_previous(series, "value").select("name", "position", "previous_value"),
        expected,
    )


def test_bounded_window_supports_lag_and_lead(series):
    def build_lag_lead_columns(window):
        return {
            "back": F.lag("value", 3).over(window),
            "ahead": F.lead("value", 2).over(window),
        }

    expected = [
        (name, row[0], value_at(log, n - 3), value_at(log, n + 2))
        for name, log in LOGS.items()
        for n, row in enumerate(log)
    ]
    assert_same_rows(
        with_bounded_window_columns(series, build_lag_lead_columns, 3, 2).select(
            "name", "position", "back", "ahead"
        ),
        expected,
    )


def test_running_aggregates(series):
    expected = []
    for name, log in LOGS.items():
        positions, values = zip(*log)
        expected += [
            (name, *row)
            for row in zip(positions, accumulate(values), accumulate(values, max))
        ]
    aggregates_df = with_running_aggregates(
        series, total=(F.sum, F.col("value")), peak=(F.max, F.col("value"))
    )
    assert_same_rows(
        aggregates_df.select("name", "position", "total", "peak"), expected
    )


def test_runs_of_equal_values(series):
    expected = []
    for name, log in LOGS.items():
        runs = [
            (value, [row[0] for row in rows])
            for value, rows in groupby(log, key=lambda row: row[1])
        ]
        next_positions = [positions[0] for _, positions in runs[1:]] + [None]
        for (value, positions), next_position in zip(runs, next_positions):
            length = len(positions)
            expected.append(
                (
                    name,
                    value,
                    positions[0],
                    positions[-1],
                    next_position,
                    length,
                    length * value,
                )
            )
    runs_df = find_equal_value_runs(series, "value", summed=["weight"])
    assert_same_rows(
        runs_df.select(
            "name",
            "value",
            "first_position",
            "last_position",
            "next_position",
            "n_rows",
            "weight",
        ),
        expected,
    )
