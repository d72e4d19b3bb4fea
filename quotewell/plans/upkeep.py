"""Price table maintenance: upsert corrections and downsample old data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import DAY, HOUR, period_index, shift_timestamp
from quotewell.operators.extent import time_extent
from quotewell.schemas import PRICE_KEY
from quotewell.workspace import checkpoint_dataframe


def upsert_prices(target: DataFrame, staged: DataFrame) -> DataFrame:
    """Return `target` with the `staged` prices upserted and an `outcome` for each key.

    Target rows outside the staged time range bypass the join to avoid shuffling them.
    """
    staged = checkpoint_dataframe(
        staged.select(*PRICE_KEY, F.col("price_usd").alias("staged_price"))
    )
    in_range = F.col("ts").between(*time_extent(staged))
    outcome = (
        F.when(F.isnull("is_stored"), "inserted")
        .when(
            F.isnull("staged_price") | F.equal_null("staged_price", "price_usd"), "kept"
        )
        .otherwise("updated")
    )
    merged = (
        target.filter(in_range)
        .withColumn("is_stored", F.lit(True))
        .join(staged, list(PRICE_KEY), "full")
        .select(
            *PRICE_KEY,
            F.coalesce("staged_price", "price_usd").alias("price_usd"),
            outcome.alias("outcome")
        )
    )
    out_of_range = target.filter(~in_range | in_range.isNull())
    return merged.unionByName(
        out_of_range.select(*PRICE_KEY, "price_usd", F.lit("kept").alias("outcome"))
    )


def downsample_old_prices(
    prices: DataFrame, raw_retention: timedelta = 7 * DAY
) -> DataFrame:
    """Keep the table's last `raw_retention` at full resolution, and each coin's latest row per hour before that."""
    cutoff = shift_timestamp(time_extent(prices).last, -raw_retention)
    recent = prices.filter(F.col("ts") > cutoff).select(
        *PRICE_KEY, "price_usd", F.lit("full").alias("tier")
    )
    hourly = (
        prices.filter(F.col("ts") <= cutoff)
        .groupBy("coin_name", period_index("ts", HOUR))
        .agg(F.max("ts").alias("ts"), F.max_by("price_usd", "ts").alias("price_usd"))
        .select(*PRICE_KEY, "price_usd", F.lit("hourly").alias("tier"))
    )
    return recent.unionByName(hourly)


def summarize_daily_partitions(table: DataFrame) -> DataFrame:
    """Compute row counts, null counts and time ranges per day and coin for a table partitioned by `price_date`."""
    return table.groupBy("price_date", "coin_name").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.isnull("price_usd")).alias("n_null_prices"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
