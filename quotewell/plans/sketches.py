"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.prices import filter_valid_prices
from quotewell.functions.times import (
    HOUR,
    floor_div,
    period_index,
    period_start,
    seconds_between,
    utc_date,
)
from quotewell.operators.asof import PREVIOUS, with_lookups
from quotewell.plans.analysis import compute_trailing_changes

HOURLY_SUMMARIES_SCHEMA = "hour_start timestamp, n_rows bigint, coins binary"
ACTIVITY_SPANS = {"coins_1h": 1, "coins_24h": 24, "coins_7d": 168}

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# 2^14 registers: about 8 KB per sketch and a standard error under 1 percent.
_REGISTER_BITS = 14


def estimate_change_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the p5, p50 and p95 of each coin's 1-hour price changes."""
    changes = compute_trailing_changes(
        filter_valid_prices(prices), {"1h": HOUR}
    ).filter("change_1h_pct IS NOT NULL")
    return changes.groupBy("coin_name").agg(
        F.count("*").alias("n_changes"),
        *_build_quantile_columns(F.col("change_1h_pct"), p05=0.05, p50=0.5, p95=0.95),
    )


def estimate_poll_interval_quantiles(prices: DataFrame) -> DataFrame:
    """Estimate the daily p50, p90 and p99 of the seconds between consecutive rows of the same coin."""
    intervals = with_lookups(prices, [PREVIOUS]).filter("previous_ts IS NOT NULL")
    return intervals.groupBy(utc_date("ts").alias("price_date")).agg(
        F.count("*").alias("n_intervals"),
        *_build_quantile_columns(
            seconds_between("previous_ts", "ts"), p50=0.5, p90=0.9, p99=0.99
        ),
    )


def build_hourly_coin_sketches(prices: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of coin names for each hour."""
    # Hash the names because the sketch ignores empty strings.
    return prices.groupBy(period_start("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("coin_name"), _REGISTER_BITS).alias("coins"),
    )


def estimate_active_coins(
    sketches: DataFrame, window_hours: Mapping[str, int] = ACTIVITY_SPANS
) -> DataFrame:
    """Estimate distinct coin counts over trailing windows ending with each hour, using only the hourly sketches."""
    max_hours = max(window_hours.values())
    hourly = sketches.withColumn("hour_no", period_index("hour_start", HOUR))
    block_id = floor_div(F.col("hour_no"), max_hours)
    # Replicate each sketch into the next block of hours so that blocks can be processed independently.
    replicated = hourly.withColumn("block", F.explode(F.array(block_id, block_id + 1)))
    window = Window.partitionBy("block").orderBy("hour_no")
    estimates = {
        name: F.hll_sketch_estimate(
            F.hll_union_agg("coins").over(window.rangeBetween(1 - n_hours, 0))
        )
        for name, n_hours in window_hours.items()
    }
    return (
        replicated.withColumns(estimates)
        .filter(F.col("block") == block_id)
        .select("hour_start", "n_rows", *window_hours)
    )


def find_frequent_coins(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all coins with at least `min_share` of an endpoint's requests. Coins below half that share are excluded.

    A frequent-items sketch with 20 / `min_share` counters has an error below `min_share` / 4.
    """
    if not 0.0001 <= min_share <= 1:
        raise ValueError(f"the share must lie between 0.0001 and 1, but is {min_share}")
    top_k = F.call_function(
        "approx_top_k",
        F.col("coin_name"),
        F.lit(int(2 / min_share) + 1),
        F.lit(int(20 / min_share)),
    )
    return (
        requests.filter("coin_name IS NOT NULL")
        .groupBy("endpoint")
        .agg(F.count("*").alias("n_total"), top_k.alias("top"))
        .select("endpoint", "n_total", F.inline("top").alias("coin_name", "n_estimate"))
        .filter(F.col("n_estimate") >= 0.75 * min_share * F.col("n_total"))
        .select("endpoint", "coin_name", "n_total", "n_estimate")
    )


def _build_quantile_columns(value: Column, **quantiles: float) -> list[Column]:
    estimates = F.percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
