"""Tests for arithmetic on timestamps, prices, bitmaps and arrays."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from quotewell.functions.arrays import standardize
from quotewell.functions.bits import bit_mask, word_index
from quotewell.functions.prices import percent_change
from quotewell.functions.times import (
    DAY,
    HOUR,
    floor_div,
    period_start,
    shift_timestamp,
    utc_date,
)
from tests.builders import make_df
from tests.compare import assert_same_rows, collect_sorted_rows


def test_floor_div_is_exact_and_rounds_down(spark):
    numbers = [-11, -10, -1, 0, 9, 2**62 + 9]
    df = make_df(spark, [(number,) for number in numbers], "n bigint")
    assert_same_rows(
        df.select("n", floor_div(F.col("n"), 10)),
        [(number, number // 10) for number in numbers],
    )


def test_periods_align_to_utc_before_epoch(spark):
    df = make_df(spark, [(datetime(1969, 12, 31, 0, 10, tzinfo=UTC),)], "ts timestamp")
    assert collect_sorted_rows(df.select(period_start("ts", HOUR), utc_date("ts"))) == [
        (datetime(1969, 12, 31, tzinfo=UTC), date(1969, 12, 31))
    ]


def test_shift_timestamp_uses_24_hour_days_across_dst(spark):
    noon = datetime(2025, 3, 9, 12, tzinfo=UTC)
    assert collect_sorted_rows(
        make_df(spark, [(noon,)], "ts timestamp").select(shift_timestamp("ts", -DAY))
    ) == [(noon - DAY,)]


def test_percent_change_requires_finite_prices_and_nonzero_divisor(spark):
    cases = [
        (110.0, 100.0, 10.0),
        (0.0, 4.0, -100.0),
        (1.0, -2.0, -150.0),
        (1.0, 0.0, None),
        (1.0, None, None),
        (math.nan, 1.0, None),
        (1.0, math.inf, None),
    ]
    pairs = make_df(spark, [case[:2] for case in cases], "new double, old double")
    assert_same_rows(
        pairs.select("*", percent_change(F.col("new"), F.col("old"))), cases
    )


def test_bitmap_counts_distinct_values(spark):
    numbers = [-65, -64, -1, 0, 0, 63, 63, 64, 2**40]
    df = make_df(spark, [(number,) for number in numbers], "n bigint")
    bitmaps = df.groupBy(word_index(F.col("n"))).agg(
        F.bit_or(bit_mask(F.col("n"))).alias("bits")
    )
    assert bitmaps.agg(F.sum(F.bit_count("bits"))).first()[0] == len(set(numbers))


@pytest.mark.parametrize("scale", [1e-300, 1.0, 1e300])
def test_standardize_is_scale_invariant(spark, scale):
    df = make_df(spark, [([scale, 2 * scale, 3 * scale],)], "numbers array<double>")
    assert df.select(standardize(F.col("numbers"))).first()[0] == pytest.approx(
        [-(0.5**0.5), 0, 0.5**0.5]
    )
