"""Message log audits: key conflicts, missing offsets, late records and reconciliation with the price table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import seconds_between
from quotewell.operators.extent import time_extent
from quotewell.operators.sequences import with_previous, with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.plans.messages import decode, deduplicate_by_price_key
from quotewell.schemas import LOG_POSITION, PRICE_KEY


def find_key_conflicts(messages: DataFrame) -> DataFrame:
    """Find (ts, coin_name) keys with multiple valid records, along with the price that ingestion keeps."""
    return (
        decode(messages)
        .distinct()
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("n_messages"),
            F.count_distinct("price_usd").alias("n_prices"),
            F.min_by("price_usd", F.struct(*LOG_POSITION)).alias("kept_price"),
            F.min("price_usd").alias("min_price"),
            F.max("price_usd").alias("max_price"),
        )
        .filter("n_messages > 1")
    )


def find_missing_offsets(messages: DataFrame) -> DataFrame:
    """Find offset gaps between consecutive received records in each log partition."""
    return (
        with_previous(_build_partition_series(messages), "msg_offset", "ts")
        .filter("msg_offset > previous_msg_offset + 1")
        .selectExpr(
            "msg_partition",
            "previous_msg_offset + 1 AS first_missing",
            "msg_offset - 1 AS last_missing",
            "msg_offset - previous_msg_offset - 1 AS n_missing",
            "previous_ts AS ts_before",
            "ts AS ts_after",
        )
    )


def compute_lateness(messages: DataFrame) -> DataFrame:
    """Summarize record lateness per log partition, relative to the running maximum timestamp in offset order."""
    lateness_seconds = seconds_between("ts", "newest_ts")
    return (
        with_running_aggregates(
            _build_partition_series(messages), newest_ts=(F.max, F.col("ts"))
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(lateness_seconds > 0).alias("n_late"),
            F.count_if(lateness_seconds > 10).alias("n_over_10s"),
            F.count_if(lateness_seconds > 3600).alias("n_over_1h"),
            F.max(lateness_seconds).alias("max_late_seconds"),
        )
    )


def reconcile(messages: DataFrame, prices: DataFrame) -> DataFrame:
    """Find keys where the log and price table differ, from the log's first timestamp through the table's last."""
    in_overlap = F.col("ts").between(
        time_extent(messages).first, time_extent(prices).last
    )
    log_prices = deduplicate_by_price_key(decode(messages.filter(in_overlap))).select(
        *PRICE_KEY, F.col("price_usd").alias("log_price")
    )
    stored_prices = prices.filter(in_overlap).select(
        *PRICE_KEY,
        F.col("price_usd").alias("stored_price"),
        F.lit(True).alias("is_stored")
    )
    finding = (
        F.when(F.isnull("is_stored"), "not_stored")
        .when(F.isnull("log_price"), "not_in_log")
        .when(~F.equal_null("log_price", "stored_price"), "price_differs")
    )
    return (
        log_prices.join(stored_prices, list(PRICE_KEY), "full")
        .select(*PRICE_KEY, finding.alias("finding"), "log_price", "stored_price")
        .filter("finding IS NOT NULL")
    )


def _build_partition_series(messages: DataFrame) -> Series:
    records = messages.select(*LOG_POSITION, "ts").distinct()
    return Series.by_position(
        records, ["msg_partition"], "msg_offset", messages.count()
    )
