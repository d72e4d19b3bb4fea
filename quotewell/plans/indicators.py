"""Per-coin trend and risk indicators, computed from finite, positive prices."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.prices import filter_valid_prices
from quotewell.functions.times import DAY, MINUTE
from quotewell.operators.joins import join_summary
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.operators.sliding import with_trailing_range
from quotewell.operators.smoothing import with_decayed_averages, with_recurrences
from quotewell.operators.swings import find_turning_points
from quotewell.plans.periods import compute_hourly_closes

HALF_LIVES = {"ema_fast": 10 * MINUTE, "ema_slow": DAY}

# Moving averages with a ratio in this range are treated as equal, so rounding noise cannot trigger a crossover.
_FLAT_RATIO_BOUNDS = (0.999999, 1.000001)


def compute_trailing_range(prices: DataFrame, lookback: timedelta = DAY) -> DataFrame:
    """Compute `high`, `low` and `n_quotes` over the `lookback` window ending at each price row."""
    return with_trailing_range(filter_valid_prices(prices), lookback)


def compute_decayed_averages(
    prices: DataFrame, half_lives: Mapping[str, timedelta] = HALF_LIVES
) -> DataFrame:
    """Compute one time-decayed average per named half-life at each price row."""
    return with_decayed_averages(filter_valid_prices(prices), half_lives).select(
        "coin_name", "ts", *half_lives
    )


def detect_swings(prices: DataFrame, reversal_pct: float = 5.0) -> DataFrame:
    """Find the peaks and troughs confirmed by a subsequent reversal of `reversal_pct`."""
    return find_turning_points(filter_valid_prices(prices), reversal_pct)


def detect_crossovers(
    prices: DataFrame, fast_periods: int = 6, slow_periods: int = 24
) -> DataFrame:
    """Find the hours in which the fast and slow simple moving averages of hourly closes cross."""
    coin_window = Window.partitionBy("coin_name").orderBy("hour_start")
    ratio = F.col("fast_mean") / F.col("slow_mean")
    return (
        compute_hourly_closes(prices)
        .withColumns(
            {
                "close_no": F.row_number().over(coin_window),
                "fast_mean": F.avg("close_price").over(
                    coin_window.rowsBetween(1 - fast_periods, 0)
                ),
                "slow_mean": F.avg("close_price").over(
                    coin_window.rowsBetween(1 - slow_periods, 0)
                ),
            }
        )
        .withColumn(
            "direction",
            F.when(ratio < _FLAT_RATIO_BOUNDS[0], "down").when(
                ratio > _FLAT_RATIO_BOUNDS[1], "up"
            ),
        )
        .filter((F.col("close_no") >= slow_periods) & F.isnotnull("direction"))
        .withColumn("earlier_direction", F.lag("direction").over(coin_window))
        .filter("direction != earlier_direction")
        .select("coin_name", "hour_start", "direction", "fast_mean", "slow_mean")
    )


def compute_rsi(prices: DataFrame, periods: int = 14) -> DataFrame:
    """Compute Wilder's relative strength index (RSI) on hourly closes."""
    coin_window = Window.partitionBy("coin_name").orderBy("hour_start")
    changes = compute_hourly_closes(prices).withColumns(
        {
            "move_no": F.row_number().over(coin_window) - 1,
            "move": F.col("close_price") - F.lag("close_price").over(coin_window),
        }
    )

    def compute_contribution(change: Column) -> Column:
        """Return a close's contribution to the smoothed average, seeded with the mean over the first `periods` changes."""
        positive_change = F.greatest(change, F.lit(0.0))
        running_sum = F.sum(positive_change).over(
            coin_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            F.when(F.col("move_no") == periods, running_sum).otherwise(positive_change)
            / periods
        )

    contributions = changes.withColumns(
        {
            "up": compute_contribution(F.col("move")),
            "down": compute_contribution(-F.col("move")),
        }
    )
    decay = F.lit((periods - 1) / periods)
    smoothed = with_recurrences(
        contributions.filter(F.col("move_no") >= periods),
        "hour_start",
        gain=(decay, F.col("up")),
        loss=(decay, F.col("down")),
    )
    rsi = 100 * F.try_divide("gain", F.col("gain") + F.col("loss"))
    return smoothed.select("coin_name", "hour_start", "close_price", rsi.alias("rsi"))


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each coin's maximum drawdown, with its peak, trough and recovery timestamps."""
    valid_prices = filter_valid_prices(prices)
    price = F.col("price_usd")
    drawdown_pct = (F.col("peak") - price) / F.col("peak") * 100
    max_drawdown_agg = F.min(
        F.struct((-drawdown_pct).alias("rank"), F.col("ts").alias("trough_ts"), "peak")
    )
    max_drawdowns = (
        with_running_aggregates(Series.by_time(valid_prices), peak=(F.max, price))
        .groupBy("coin_name")
        .agg(max_drawdown_agg.alias("fall"))
        .select(
            "coin_name",
            F.abs("fall.rank").alias("drawdown_pct"),
            "fall.trough_ts",
            "fall.peak",
        )
    )
    drawdown_times = (
        join_summary(valid_prices, max_drawdowns)
        .filter(price >= F.col("peak"))
        .groupBy("coin_name", "drawdown_pct", "trough_ts")
        .agg(
            F.min("ts").alias("peak_ts"),
            F.min(F.when(F.col("ts") > F.col("trough_ts"), F.col("ts"))).alias(
                "recovered_ts"
            ),
        )
    )
    has_drawdown = F.col("drawdown_pct") > 0
    return drawdown_times.select(
        "coin_name",
        "drawdown_pct",
        *(
            F.when(has_drawdown, F.col(name)).alias(name)
            for name in ("peak_ts", "trough_ts", "recovered_ts")
        ),
    )
