"""Reports built from the price table for API clients and dashboards."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import HOUR
from quotewell.plans import analysis, charts, dashboard, listings
from quotewell.plans.analysis import HORIZONS, Horizons
from quotewell.plans.batches import final_attempts, first_writes
from quotewell.plans.charts import CHART_POINTS
from quotewell.sources.tables import read_latest_prices, read_prices, read_table
from quotewell.workspace import resolve_output_dir

# The most frequently quoted coin, used as the default for jobs that require one.
MAIN_COIN = "quorlith"


def analysis_all_coins(
    spark: SparkSession,
    data_dir: str,
    coins: Sequence[str] | None = None,
    horizons: Horizons = HORIZONS,
) -> DataFrame:
    """Build the main report: each coin's current price and its change over 1 hour, 24 hours and 7 days."""
    return analysis.analyze_prices(read_prices(spark, data_dir), coins, horizons)


def analysis_one_coin(
    spark: SparkSession, data_dir: str, coin: str = MAIN_COIN
) -> DataFrame:
    """Build the main report for one coin, returning a row even if the coin is not in the price table."""
    return analysis.analyze_requested_coins(read_prices(spark, data_dir), [coin])


def analysis_fresh_anchors(
    spark: SparkSession, data_dir: str, max_age: timedelta = HOUR
) -> DataFrame:
    """Build the main report, omitting changes whose anchor price is stale because of an outage."""
    return analysis.analyze_prices(read_prices(spark, data_dir), max_age=max_age).drop(
        "latest_ts"
    )


def analysis_json_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the main report as client-facing JSON documents, and parse them back as a round-trip check."""
    output_dir = resolve_output_dir(spark, "analysis-documents", output)
    dashboard.to_json_documents(
        analysis.analyze_prices(read_prices(spark, data_dir))
    ).write.text(output_dir)
    return dashboard.parse_json_documents(
        spark.read.schema("json_text string").text(output_dir)
    )


def anchors_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anchor (baseline) row for each percent change and its staleness, in long format."""
    return analysis.get_anchor_rows(read_prices(spark, data_dir))


def anchors_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each coin's current price and its three anchor (baseline) prices, in wide format."""
    return analysis.get_anchor_prices(read_prices(spark, data_dir))


def trailing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the main report as of each stored row's timestamp."""
    return analysis.compute_trailing_changes(read_prices(spark, data_dir))


def analysis_hourly_ticks(
    spark: SparkSession, data_dir: str, step: timedelta = HOUR
) -> DataFrame:
    """Build the main report at fixed intervals to align coins polled at different times."""
    return analysis.analyze_at_intervals(read_prices(spark, data_dir), step)


def latest_prices(
    spark: SparkSession, data_dir: str, count: int = listings.LATEST_ROWS_LIMIT
) -> DataFrame:
    """Return the latest rows across the whole table as a quick freshness check."""
    return listings.get_latest_rows(read_latest_prices(spark, data_dir, count), count)


def latest_per_coin(
    spark: SparkSession, data_dir: str, stale_after: timedelta = HOUR
) -> DataFrame:
    """Return each coin's latest price, flagged as stale if its feed lags behind the others."""
    return listings.compute_feed_freshness(read_prices(spark, data_dir), stale_after)


def coin_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted, labelled list of stored coins for the dashboard menu."""
    return listings.build_coin_menu(read_prices(spark, data_dir))


def tracked_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the price table to coins that a collector still tracks."""
    return listings.filter_tracked_coins(
        read_prices(spark, data_dir), read_table(spark, data_dir, "tracked_coins")
    )


def history_last_100(
    spark: SparkSession, data_dir: str, limit: int = CHART_POINTS
) -> DataFrame:
    """Return each coin's latest points in chronological order for plotting."""
    return charts.build_chart_series(read_prices(spark, data_dir), limit)


def history_one_coin(
    spark: SparkSession, data_dir: str, coin: str = MAIN_COIN, limit: int = CHART_POINTS
) -> DataFrame:
    """Return the latest points for one coin, which the dashboard loads when a viewer selects it."""
    return charts.build_coin_series(
        read_latest_prices(spark, data_dir, limit, F.col("coin_name") == coin),
        coin,
        limit,
    )


def chart_bounds(
    spark: SparkSession, data_dir: str, limit: int = CHART_POINTS
) -> DataFrame:
    """Compute the time and price axis bounds for each coin's chart."""
    return charts.compute_axis_bounds(history_last_100(spark, data_dir, limit))


def chart_append_trim(
    spark: SparkSession, data_dir: str, limit: int = CHART_POINTS
) -> DataFrame:
    """Append the staged batches to each coin's chart and trim it to the latest `limit` points."""
    new_points_df = first_writes(
        final_attempts(read_table(spark, data_dir, "sink_batches"))
    )
    return charts.append_and_trim(
        history_last_100(spark, data_dir, limit), new_points_df, limit
    )


def chart_downsample(
    spark: SparkSession, data_dir: str, n_buckets: int = CHART_POINTS // 2
) -> DataFrame:
    """Downsample each coin's full history to one chart, preserving each bucket's high and low."""
    return charts.downsample(read_prices(spark, data_dir), n_buckets)


def dashboard_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the main report for the dashboard: a header and three colour-coded change cards per coin."""
    return dashboard.build_cards(analysis_all_coins(spark, data_dir))


def dashboard_chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the axis labels and tooltips for every point in each coin's chart."""
    return dashboard.format_point_labels(history_last_100(spark, data_dir))
