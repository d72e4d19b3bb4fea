"""Per-coin technical indicators and market-wide comparisons, computed over finite, positive prices."""

from pyspark.sql import DataFrame, SparkSession

from quotewell.jobs.reports import MAIN_COIN
from quotewell.operators.correlation import CorrelationSearch
from quotewell.operators.nearest import NeighbourSearch
from quotewell.plans import indicators, market, periods, sketches
from quotewell.sources.tables import read_prices


def candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build OHLC candles per coin at five-minute, hourly and daily resolution."""
    return periods.build_multi_resolution_candles(read_prices(spark, data_dir))


def time_weighted_daily_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP), which avoids bias from polling bursts."""
    return periods.compute_time_weighted_means(read_prices(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's daily realized volatility from quote-to-quote returns."""
    return periods.compute_realized_volatility(read_prices(spark, data_dir))


def rolling_24h_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price with its trailing 24-hour high and low."""
    range_df = indicators.compute_trailing_range(read_prices(spark, data_dir))
    return range_df.withColumnsRenamed({"high": "high_24h", "low": "low_24h"})


def moving_average_crossovers(
    spark: SparkSession, data_dir: str, fast: int = 6, slow: int = 24
) -> DataFrame:
    """Detect crossovers of each coin's fast and slow moving averages of hourly closes, which signal a new trend."""
    return indicators.detect_crossovers(read_prices(spark, data_dir), fast, slow)


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fast and slow exponential moving averages per coin, decaying by elapsed time rather than row count."""
    return indicators.compute_decayed_averages(read_prices(spark, data_dir))


def relative_strength_index(
    spark: SparkSession, data_dir: str, n_periods: int = 14
) -> DataFrame:
    """Compute the relative strength index (RSI) of recent hourly gains and losses, from 0 to 100."""
    return indicators.compute_rsi(read_prices(spark, data_dir), n_periods)


def trend_swings(
    spark: SparkSession, data_dir: str, reversal_pct: float = 5.0
) -> DataFrame:
    """Detect the swing highs and lows that split each series into uptrends and downtrends."""
    return indicators.detect_swings(read_prices(spark, data_dir), reversal_pct)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each coin's maximum drawdown and when the price recovered."""
    return indicators.compute_max_drawdowns(read_prices(spark, data_dir))


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each coin's 1-hour change, as a measure of risk."""
    return sketches.estimate_change_quantiles(read_prices(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top gainers and losers over each horizon among actively quoted coins."""
    return market.get_top_movers(read_prices(spark, data_dir), count)


def market_index_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts of advancing and declining coins, and a market index that tracks the median return."""
    return market.compute_hourly_index(read_prices(spark, data_dir))


def price_in_base_coin(
    spark: SparkSession, data_dir: str, base: str = MAIN_COIN
) -> DataFrame:
    """Convert each price to units of a base coin, factoring out movements common to both coins."""
    return market.convert_to_base_coin(read_prices(spark, data_dir), base)


def correlated_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_hours: int = 48
) -> DataFrame:
    """Find all pairs of coins with highly correlated hourly returns."""
    return market.find_correlated_pairs(
        read_prices(spark, data_dir), CorrelationSearch(threshold, min_hours)
    )


def comovement_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.8, min_hours: int = 48
) -> DataFrame:
    """Group coins into the connected components formed by highly correlated pairs."""
    return market.find_correlated_groups(
        read_prices(spark, data_dir), CorrelationSearch(threshold, min_hours)
    )


def approx_similar_days(
    spark: SparkSession, data_dir: str, n_matches: int = 5
) -> DataFrame:
    """Find each daily chart's approximate nearest neighbours by shape, searching other days across all coins."""
    return market.find_similar_days(
        read_prices(spark, data_dir), NeighbourSearch(n_matches)
    )
