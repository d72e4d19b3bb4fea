"""Streaming jobs that process all available input and stop. Rerun a job with the same `output` to resume it."""

from pyspark.sql import DataFrame, SparkSession

from quotewell.sources.tables import read_dated_prices, read_prices, stream_table
from quotewell.streaming.alerts import MoveAlerts
from quotewell.streaming.live import LiveAnalysis, LiveChart
from quotewell.streaming.requests import NextQuotes, union_requests_and_prices
from quotewell.streaming.windows import (
    Candles,
    FeedSpells,
    IngestHealth,
    SlidingAverage,
)
from quotewell.workspace import resolve_output_dir


def live_analysis_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update the main report from the message stream, starting from the price history."""
    job = LiveAnalysis(
        spark,
        resolve_output_dir(spark, "live-analysis", output),
        read_dated_prices(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "price_messages"))


def live_chart_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally update each coin's 100-point chart from the message stream, starting from the price history."""
    job = LiveChart(
        spark,
        resolve_output_dir(spark, "live-chart", output),
        read_prices(spark, data_dir),
    )
    return job.catch_up(stream_table(spark, data_dir, "price_messages"))


def stream_minute_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build one-minute OHLC candles directly from the message stream."""
    job = Candles(spark, resolve_output_dir(spark, "minute-candles", output))
    candles_df = job.catch_up(stream_table(spark, data_dir, "price_messages"))
    return candles_df.withColumnRenamed("period_start", "minute_start")


def stream_sliding_average(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each coin's mean price over one-hour windows that slide every 15 minutes."""
    job = SlidingAverage(spark, resolve_output_dir(spark, "sliding-average", output))
    return job.catch_up(stream_table(spark, data_dir, "price_history"))


def stream_move_alerts(
    spark: SparkSession,
    data_dir: str,
    threshold_pct: float = 5.0,
    output: str | None = None,
) -> DataFrame:
    """Emit one alert each time a coin's 1-hour change crosses the threshold, for both gains and losses."""
    job = MoveAlerts(
        spark, resolve_output_dir(spark, "move-alerts", output), threshold_pct
    )
    alerts_df = job.catch_up(stream_table(spark, data_dir, "price_history"))
    return alerts_df.withColumnRenamed("change_pct", "change_1h_pct")


def stream_feed_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Group each coin's quotes into session windows separated by gaps of more than 30 minutes."""
    job = FeedSpells(spark, resolve_output_dir(spark, "feed-spells", output))
    return job.catch_up(stream_table(spark, data_dir, "price_messages"))


def stream_ingest_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor volume, redeliveries and rejected records per log partition in ten-minute windows."""
    job = IngestHealth(spark, resolve_output_dir(spark, "ingest-health", output))
    return job.catch_up(stream_table(spark, data_dir, "price_messages"))


def stream_request_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join analysis requests to subsequent prices to measure how soon each response became stale."""
    requests_df, prices_df = (
        stream_table(spark, data_dir, name)
        for name in ("api_requests", "price_history")
    )
    job = NextQuotes(spark, resolve_output_dir(spark, "next-quotes", output))
    return job.catch_up(union_requests_and_prices(requests_df, prices_df))
