"""Jobs that replay logged requests and dashboard sessions to reconstruct the read service's expected responses."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from quotewell.functions.times import POLL_INTERVAL
from quotewell.plans import load, serving
from quotewell.sources.tables import read_dated_prices, read_table


def serve_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the response to each analysis request from the prices as of the request time."""
    return serving.build_analysis_responses(
        read_table(spark, data_dir, "api_requests"), _read_dated_prices(spark, data_dir)
    )


def serve_history_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested number of points for each history request, rejecting invalid limits."""
    return serving.build_history_responses(
        read_table(spark, data_dir, "api_requests"), _read_dated_prices(spark, data_dir)
    )


def serve_latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows as of each latest-prices request."""
    return serving.build_latest_responses(
        read_table(spark, data_dir, "api_requests"), _read_dated_prices(spark, data_dir)
    )


def serve_coins_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coin menu as of each coin-list request, emitting each version in full only once."""
    return serving.build_coin_list_responses(
        read_table(spark, data_dir, "api_requests"), _read_dated_prices(spark, data_dir)
    )


def session_push_replay(
    spark: SparkSession, data_dir: str, every: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Reconstruct every analysis update pushed to each dashboard session while it was open."""
    return serving.build_session_pushes(
        read_table(spark, data_dir, "live_sessions"),
        _read_dated_prices(spark, data_dir),
        every,
    )


def session_staleness(
    spark: SparkSession, data_dir: str, every: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Measure price staleness per dashboard session, and how many pushes delivered a new price."""
    return serving.compute_session_staleness(
        read_table(spark, data_dir, "live_sessions"),
        _read_dated_prices(spark, data_dir),
        every,
    )


def session_final_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each session's final chart, labelled in the viewer's time zone."""
    return serving.build_session_charts(
        read_table(spark, data_dir, "live_sessions"),
        _read_dated_prices(spark, data_dir),
    )


def service_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly requests, pushes and open sessions, and the analyses needed if viewers shared results."""
    requests_df, sessions_df = (
        read_table(spark, data_dir, name) for name in ("api_requests", "live_sessions")
    )
    return load.compute_hourly_load(
        requests_df, sessions_df, _read_dated_prices(spark, data_dir)
    )


def _read_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read prices with their date column, so that partitions no request needs can be pruned."""
    return read_dated_prices(spark, data_dir)
