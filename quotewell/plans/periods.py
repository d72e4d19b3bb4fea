"""Valid prices aggregated by calendar period.

Each coin has at most one row per period, regardless of quote frequency. Windows partitioned only by coin are
therefore safe on these DataFrames, which is why the hourly indicators are built on them.
"""

from collections.abc import Mapping
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.prices import filter_valid_prices
from quotewell.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    micros,
    micros_between,
    period_index,
    period_start,
    shift_timestamp,
    period_index_to_timestamp,
    utc_date,
)
from quotewell.operators.asof import PREVIOUS, with_lookups

RESOLUTIONS = {"5m": 5 * MINUTE, "1h": HOUR, "1d": DAY}


def build_candles(prices: DataFrame, interval: timedelta) -> DataFrame:
    """Build OHLC candles with quote counts per coin and period."""
    return (
        filter_valid_prices(prices)
        .groupBy("coin_name", period_start("ts", interval).alias("period_start"))
        .agg(
            F.min_by("price_usd", "ts").alias("open_price"),
            F.max("price_usd").alias("high_price"),
            F.min("price_usd").alias("low_price"),
            F.max_by("price_usd", "ts").alias("close_price"),
            F.count("*").alias("n_quotes"),
        )
    )


def build_multi_resolution_candles(
    prices: DataFrame, resolutions: Mapping[str, timedelta] = RESOLUTIONS
) -> DataFrame:
    """Build candles at multiple resolutions in one scan by rolling up from a common base resolution."""
    base_candles = build_candles(
        prices, gcd(*map(micros, resolutions.values())) * MICROSECOND
    )
    periods = [
        F.struct(
            F.lit(label).alias("resolution"),
            period_start("start", interval).alias("period_start"),
        )
        for label, interval in resolutions.items()
    ]
    return (
        base_candles.withColumnRenamed("period_start", "start")
        .select("*", F.inline(F.array(*periods)))
        .groupBy("coin_name", "resolution", "period_start")
        .agg(
            F.min_by("open_price", "start").alias("open_price"),
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            F.max_by("close_price", "start").alias("close_price"),
            F.sum("n_quotes").alias("n_quotes"),
        )
    )


def compute_hourly_closes(prices: DataFrame) -> DataFrame:
    """Compute the `close_price` for each coin and `hour_start`."""
    return build_candles(prices, HOUR).select(
        "coin_name", F.col("period_start").alias("hour_start"), "close_price"
    )


def compute_hourly_ratios(prices: DataFrame) -> DataFrame:
    """Compute the `ratio` of each hourly close to the previous hour's close, where both exist."""
    coin_window = Window.partitionBy("coin_name").orderBy("hour_start")
    is_consecutive = F.lag("hour_start").over(coin_window) == shift_timestamp(
        "hour_start", -HOUR
    )
    ratio = F.when(
        is_consecutive, F.col("close_price") / F.lag("close_price").over(coin_window)
    )
    return (
        compute_hourly_closes(prices)
        .select("coin_name", "hour_start", ratio.alias("ratio"))
        .filter("ratio IS NOT NULL")
    )


def compute_time_weighted_means(prices: DataFrame) -> DataFrame:
    """Compute each coin's daily time-weighted average price (TWAP), weighting by the time until the next quote."""
    price_intervals = _steps(prices)
    days = F.sequence(
        period_index("previous_ts", DAY),
        period_index(shift_timestamp("ts", -MICROSECOND), DAY),
    )
    day_start = period_index_to_timestamp(F.col("day"), DAY)
    duration_micros = micros_between(
        F.greatest("previous_ts", day_start),
        F.least("ts", shift_timestamp(day_start, DAY)),
    )
    weight = duration_micros / micros(DAY)
    return (
        price_intervals.withColumn("day", F.explode(days))
        .groupBy("coin_name", utc_date(day_start).alias("price_date"))
        .agg(
            (F.sum(duration_micros) / micros(SECOND)).alias("covered_seconds"),
            (F.sum(weight * F.col("previous_price")) / F.sum(weight)).alias(
                "mean_price"
            ),
        )
    )


def compute_realized_volatility(prices: DataFrame) -> DataFrame:
    """Compute each coin's daily realized volatility: the root sum of squares of quote-to-quote log returns."""
    log_return = F.log(F.col("price_usd") / F.col("previous_price"))
    return (
        _steps(prices)
        .groupBy("coin_name", utc_date("ts").alias("price_date"))
        .agg(
            F.count("*").alias("n_moves"),
            F.sqrt(F.sum(log_return * log_return)).alias("volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def _steps(prices: DataFrame) -> DataFrame:
    """Pair each valid price row with the coin's previous valid row, dropping the first row per coin."""
    return with_lookups(filter_valid_prices(prices), [PREVIOUS]).filter(
        "previous_ts IS NOT NULL"
    )
