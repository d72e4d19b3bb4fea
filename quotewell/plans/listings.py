"""Price table listings: latest rows, available coins and coins tracked by collectors."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.text import capitalized
from quotewell.functions.times import HOUR, floor_div, seconds_between
from quotewell.operators.joins import join_summary
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.plans.analysis import get_latest_prices

# Number of rows returned for a latest-prices request.
LATEST_ROWS_LIMIT = 10

_IDS_PER_CHUNK = 4096


def get_latest_rows(prices: DataFrame, limit: int = LATEST_ROWS_LIMIT) -> DataFrame:
    """Return the latest `limit` rows across all coins, numbered from 1. Ties are broken by coin name."""
    sort_cols = [F.desc("ts"), F.asc("coin_name")]
    row_no = F.row_number().over(Window.orderBy(*sort_cols))
    return (
        prices.orderBy(*sort_cols)
        .limit(limit)
        .select(row_no.alias("row_no"), "ts", "coin_name", "price_usd")
    )


def compute_feed_freshness(
    prices: DataFrame, stale_after: timedelta = HOUR
) -> DataFrame:
    """Return each coin's latest row, its lag behind the table's latest timestamp and a staleness flag."""
    lag_seconds = seconds_between("latest_ts", prices.agg(F.max("ts")).scalar())
    return (
        get_latest_prices(prices)
        .withColumn("behind_seconds", lag_seconds)
        .withColumn("is_stale", F.col("behind_seconds") > stale_after.total_seconds())
    )


def build_coin_menu(prices: DataFrame) -> DataFrame:
    """List all stored coins with their menu labels, numbered in name order."""
    coin_names = Series.by_range(
        prices.select("coin_name").distinct(), [], ["coin_name"]
    )
    return with_running_aggregates(coin_names, list_no=(F.sum, F.lit(1))).select(
        "coin_name", "list_no", capitalized(F.col("coin_name")).alias("label")
    )


def filter_tracked_coins(prices: DataFrame, tracked: DataFrame) -> DataFrame:
    """Filter prices to coins tracked by at least one collector."""
    return join_summary(
        prices, tracked.select("coin_name").distinct(), how="semi"
    ).select(*prices.columns)


def build_request_id_lists(tracked: DataFrame) -> DataFrame:
    """Build the comma-separated list of coin IDs for each collector's price request.

    IDs are concatenated in chunks first, so the full list is only ever held in memory as text.
    """

    def concat_ordered(order_col: str, value_col: str) -> Column:
        sorted_structs = F.sort_array(F.collect_list(F.struct(order_col, value_col)))
        return F.array_join(sorted_structs[value_col], ",").alias("ids_text")

    id_lists = (
        tracked.groupBy(
            "collector_id", floor_div(F.col("list_pos"), _IDS_PER_CHUNK).alias("piece")
        )
        .agg(concat_ordered("list_pos", "coin_name"))
        .groupBy("collector_id")
        .agg(concat_ordered("piece", "ids_text"))
    )
    counts = tracked.groupBy("collector_id").agg(
        F.count("*").alias("n_ids"), F.count_distinct("coin_name").alias("n_distinct")
    )
    return id_lists.join(counts, "collector_id")
