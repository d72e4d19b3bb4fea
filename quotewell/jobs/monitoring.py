"""Jobs that monitor the data quality of the price history and the load on the read service."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotewell.functions.times import HOUR
from quotewell.plans import quality, sketches
from quotewell.sources.tables import read_prices, read_table
from quotewell.workspace import resolve_output_dir


def history_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid price counts and polling coverage per coin and day."""
    return quality.compute_daily_quality(read_prices(spark, data_dir))


def feed_gaps(
    spark: SparkSession, data_dir: str, longer_than: timedelta = HOUR
) -> DataFrame:
    """Find feed outages long enough to make a coin's 1-hour change use a stale anchor price."""
    return quality.find_gaps(read_prices(spark, data_dir), longer_than)


def unchanged_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse each coin's series into constant-price runs, so a frozen feed appears as one long interval."""
    return quality.find_constant_price_runs(read_prices(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str, factor: float = 1.5) -> DataFrame:
    """Detect isolated outliers relative to the median of neighbouring quotes, which are likely feed errors."""
    return quality.detect_spikes(read_prices(spark, data_dir), factor)


def approx_poll_interval_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the observed interval between a coin's consecutive quotes."""
    return sketches.estimate_poll_interval_quantiles(read_prices(spark, data_dir))


def approx_active_coins(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write hourly sketches, and use them to estimate distinct coin counts per hour, day and week."""
    output_dir = resolve_output_dir(spark, "hourly-summaries", output)
    sketches.build_hourly_coin_sketches(read_prices(spark, data_dir)).write.parquet(
        output_dir
    )
    return sketches.estimate_active_coins(
        spark.read.schema(sketches.HOURLY_SUMMARIES_SCHEMA).parquet(output_dir)
    )


def approx_popular_coins(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Estimate the most requested coins in bounded memory, to identify responses worth precomputing."""
    return sketches.find_frequent_coins(
        read_table(spark, data_dir, "api_requests"), share
    )
