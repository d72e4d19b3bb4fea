"""Jobs that convert price API responses to messages and report on collector health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.prices import finite_or_null
from quotewell.plans import listings, snapshots
from quotewell.plans.analysis import analyze_prices, get_change_column_names
from quotewell.plans.messages import TOPIC, validate_messages
from quotewell.schemas import SNAPSHOTS_SCHEMA
from quotewell.sources.json_lines import read_records, write_records
from quotewell.sources.tables import read_table, stream_table
from quotewell.streaming.collector import Collector
from quotewell.streaming.ingest import Ingest
from quotewell.workspace import resolve_output_dir


def collector_id_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comma-separated list of coin ids for each collector's price request."""
    return listings.build_request_id_lists(read_table(spark, data_dir, "tracked_coins"))


def collector_publish(
    spark: SparkSession, data_dir: str, topic: str = TOPIC, output: str | None = None
) -> DataFrame:
    """Stream the landed snapshots to a topic, one keyed message per coin, and return the published messages."""
    collector = Collector(spark, resolve_output_dir(spark, "collector", output), topic)
    published = collector.catch_up(stream_table(spark, data_dir, "price_snapshots"))
    return validate_messages(published).select(
        F.col("msg_offset").alias("snapshot_id"),
        "coin_name",
        "topic",
        "ts",
        F.col("msg_value").cast("string").alias("value_text"),
        finite_or_null(F.col("price")).alias("price_usd"),
    )


def snapshots_to_analysis(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: publish snapshots, ingest them into a price table, and build the main report.

    Reruns with the same `output` are incremental and process only new snapshots.
    """
    output_dir = resolve_output_dir(spark, "chain", output)
    collector = Collector(spark, f"{output_dir}/collector")
    collector.catch_up(stream_table(spark, data_dir, "price_snapshots"))
    prices = Ingest(spark, f"{output_dir}/ingest").catch_up(collector.subscribe())
    counts = prices.groupBy("coin_name").agg(F.count("*").alias("n_prices"))
    report = analyze_prices(prices).join(counts, "coin_name")
    return report.select(
        "coin_name",
        "n_prices",
        "latest_ts",
        "current_price",
        *get_change_column_names(),
    )


def snapshot_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the snapshots as JSON Lines, then flatten those files to one price per poll, coin and currency."""
    output_dir = resolve_output_dir(spark, "landed-snapshots", output)
    write_records(read_table(spark, data_dir, "price_snapshots"), output_dir)
    return snapshots.extract_quotes(read_records(spark, output_dir, SNAPSHOTS_SCHEMA))


def snapshot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the outcome of each poll, with the number of coins requested and returned."""
    return snapshots.classify_poll_outcomes(
        read_table(spark, data_dir, "price_snapshots"),
        read_table(spark, data_dir, "tracked_coins"),
    )


def tracked_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each collector's tracked coins with the API responses to find stale ids and untracked coins."""
    return snapshots.compute_coin_coverage(
        read_table(spark, data_dir, "price_snapshots"),
        read_table(spark, data_dir, "tracked_coins"),
    )


def collector_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each collector's runs of consecutive failed polls, with rate-limited counts and recovery times."""
    return snapshots.find_outages(read_table(spark, data_dir, "price_snapshots"))


def implied_currency_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily USD exchange rates from coins quoted in several currencies at once."""
    return snapshots.compute_implied_rates(
        read_table(spark, data_dir, "price_snapshots")
    )
