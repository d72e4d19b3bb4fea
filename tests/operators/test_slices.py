"""Slice sizes stay bounded regardless of data skew across coins and time."""

from pyspark.sql import functions as F

from quotewell.operators.slices import SLICE_COL, Series, Slicing
from quotewell.settings import TASK_ROWS


def make_ticks_df(spark, coin_expr, n_rows, interval_micros):
    return spark.range(n_rows).selectExpr(
        f"{coin_expr} AS coin_name",
        f"timestamp_micros(id * {interval_micros}) AS ts",
        "id",
    )


def get_max_slice_rows(series):
    return (
        series.rows.groupBy(*series.keys, SLICE_COL)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def test_splits_only_hot_keys(spark):
    ticks_df = make_ticks_df(
        spark, "if(id % 3 = 0, 'hot', string(id % 400))", 90_000, 10_000_000
    )
    series = Series.by_time(ticks_df)
    n_slices = dict(
        series.rows.groupBy("coin_name").agg(F.count_distinct(SLICE_COL)).collect()
    )
    assert get_max_slice_rows(series) <= 90_000 / 16
    assert n_slices.pop("hot") > 5
    assert set(n_slices.values()) == {1}


def test_detects_and_splits_bursts(spark, configure):
    configure(TASK_ROWS.key, 200)
    ticks_df = make_ticks_df(spark, "'a'", 5_000, 20_000).union(
        make_ticks_df(spark, "'a'", 500, 3_600_000_001)
    )
    assert get_max_slice_rows(Series.by_time(ticks_df)) <= 200


def test_splits_hot_keys_beyond_limit_on_per_key_widths(spark, configure):
    configure(TASK_ROWS.key, 50)
    assert (
        get_max_slice_rows(
            Series.by_time(
                make_ticks_df(spark, "string(int(sqrt(id % 1600)))", 40_000, 100_000)
            )
        )
        <= 50
    )


def test_splits_equal_timestamps_by_tiebreaker(spark, configure):
    configure(TASK_ROWS.key, 100)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    same_ts_df = make_ticks_df(spark, "'a'", 4_000, 0)
    assert not Slicing.measure(same_ts_df).fits
    assert get_max_slice_rows(Series.by_time(same_ts_df, ties=["id"])) < 2_000


def test_slicing_handles_empty_input(spark):
    assert Series.by_time(make_ticks_df(spark, "'a'", 0, 1)).rows.isEmpty()
