"""Data quality checks for stored prices: invalid values, gaps, stale feeds and spikes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from quotewell.functions.bits import bit_mask, word_index
from quotewell.functions.prices import (
    filter_finite_prices,
    is_finite,
    is_valid_price,
    filter_valid_prices,
)
from quotewell.functions.times import (
    DAY,
    HOUR,
    POLL_INTERVAL,
    floor_div,
    period_index,
    seconds_between,
    utc_date,
)
from quotewell.operators.sequences import (
    find_equal_value_runs,
    with_bounded_window_columns,
    with_previous,
)
from quotewell.operators.slices import COIN_KEY, SLICE_COL, Series
from quotewell.settings import TASK_ROWS


def compute_daily_quality(prices: DataFrame) -> DataFrame:
    """Compute row counts by price category and the fraction of polling slots with a valid price, per coin and day.

    Slots are tracked in a bitmap, which gives an exact distinct count without shuffling one row per slot.
    """
    price = F.col("price_usd")
    slot = period_index("ts", POLL_INTERVAL)
    conditions = {
        "n_rows": F.lit(True),
        "n_null": price.isNull(),
        "n_not_finite": ~is_finite(price),
        "n_not_positive": is_finite(price) & (price <= 0),
        "n_usable": is_valid_price(price),
    }
    bitmaps = prices.groupBy(
        "coin_name", utc_date("ts").alias("price_date"), word_index(slot)
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
        F.bit_or(F.when(is_valid_price(price), bit_mask(slot)).otherwise(0)).alias(
            "slots"
        ),
    )
    return bitmaps.groupBy("coin_name", "price_date").agg(
        *(F.sum(name).alias(name) for name in conditions),
        (F.sum(F.bit_count("slots")) / (DAY // POLL_INTERVAL)).alias("coverage"),
    )


def find_gaps(prices: DataFrame, threshold: timedelta = HOUR) -> DataFrame:
    """Find gaps longer than `threshold` between each coin's consecutive valid prices.

    Such a gap cannot fit within a period of that length, so only each period's first and last prices are shuffled.
    """
    periods = (
        filter_valid_prices(prices)
        .groupBy("coin_name", period_index("ts", threshold).alias("period"))
        .agg(
            F.min("ts").alias("gap_end"),
            F.min_by("price_usd", "ts").alias("price_after"),
            F.max("ts").alias("last_ts"),
            F.max_by("price_usd", "ts").alias("last_price"),
        )
    )
    # A small threshold can produce as many periods as rows, so each coin's periods are also split into slices.
    sliced = periods.withColumn(
        SLICE_COL, floor_div(F.col("period"), TASK_ROWS.of(prices.sparkSession))
    )
    return (
        with_previous(Series(sliced, COIN_KEY, ["gap_end"]), "last_ts", "last_price")
        .withColumnsRenamed(
            {"previous_last_ts": "gap_start", "previous_last_price": "price_before"}
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(F.col("gap_seconds") > threshold.total_seconds())
        .select(
            "coin_name",
            "gap_start",
            "gap_end",
            "gap_seconds",
            "price_before",
            "price_after",
        )
    )


def find_constant_price_runs(prices: DataFrame) -> DataFrame:
    """Find the intervals in which a coin's price was unchanged, considering only finite prices."""
    return find_equal_value_runs(
        Series.by_time(filter_finite_prices(prices)), "price_usd"
    ).selectExpr(
        "coin_name",
        "first_ts AS valid_from",
        "next_ts AS valid_to",
        "last_ts AS last_seen",
        "price_usd",
        "n_rows",
    )


def detect_spikes(prices: DataFrame, factor: float = 1.5, radius: int = 5) -> DataFrame:
    """Find prices that differ from their centered rolling median by a ratio greater than `factor`.

    The window covers the current row and `radius` valid rows on each side. Windows with fewer than `radius`
    rows are skipped. The lower median is used when the row count is even.
    """

    def build_neighbor_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"near_{n}": F.lag("price_usd", n - radius).over(window)
            for n in range(2 * radius + 1)
        }

    price = F.col("price_usd")
    neighbor_cols = [f"near_{n}" for n in range(2 * radius + 1)]
    # The median lies between the window's min and max, so most rows can be filtered out before sorting.
    candidates = (
        with_bounded_window_columns(
            Series.by_time(filter_valid_prices(prices)),
            build_neighbor_columns,
            radius,
            radius,
        )
        .filter(
            (price > factor * F.least(*neighbor_cols))
            | (F.greatest(*neighbor_cols) > factor * price)
        )
        .withColumn("near", F.sort_array(F.array_compact(F.array(*neighbor_cols))))
    )
    median = F.get("near", floor_div(F.size("near") - 1, 2).cast("int"))
    return (
        candidates.filter(F.size("near") >= radius)
        .select("coin_name", "ts", "price_usd", median.alias("median_price"))
        .filter(
            (price > factor * F.col("median_price"))
            | (F.col("median_price") > factor * price)
        )
    )
