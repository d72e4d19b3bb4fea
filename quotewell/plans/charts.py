"""Time series for price charts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.prices import finite_or_null, filter_valid_prices
from quotewell.functions.times import micros_between
from quotewell.operators.joins import join_summary
from quotewell.operators.ranking import get_latest_points
from quotewell.settings import TASK_ROWS
from quotewell.workspace import checkpoint_dataframe

# Number of points per chart, and the default limit for history requests.
CHART_POINTS = 100


def build_chart_series(prices: DataFrame, limit: int = CHART_POINTS) -> DataFrame:
    """Return the latest `limit` points per coin, sorted and numbered chronologically."""
    points = get_latest_points(prices, limit).select(
        "coin_name", "point_no", "ts", "price_usd"
    )
    return points.sortWithinPartitions("coin_name", "point_no")


def build_coin_series(
    prices: DataFrame, coin: str, limit: int = CHART_POINTS
) -> DataFrame:
    """Return one coin's chart series, or no rows if it is unknown. The coin filter is pushed down to the scan."""
    coin_prices = prices.filter(F.col("coin_name") == coin)
    # A top-k sends the top rows of every input partition to a single task, so it only suits small limits.
    if limit < 0 or limit**2 > TASK_ROWS.of(prices.sparkSession):
        return (
            build_chart_series(coin_prices, limit).drop("coin_name").orderBy("point_no")
        )
    point_no = F.row_number().over(Window.orderBy("ts")).alias("point_no")
    return (
        coin_prices.orderBy(F.desc("ts"))
        .limit(limit)
        .select(point_no, "ts", "price_usd")
    )


def compute_axis_bounds(series: DataFrame) -> DataFrame:
    """Compute the time range and finite price range of each coin's chart."""
    price = finite_or_null(F.col("price_usd"))
    return series.groupBy("coin_name").agg(
        F.count("*").alias("n_points"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    )


def append_and_trim(
    series: DataFrame, points: DataFrame, limit: int = CHART_POINTS
) -> DataFrame:
    """Append `points` newer than each coin's last timestamp in `series`, then keep the latest `limit` per coin."""
    existing_points = checkpoint_dataframe(
        series.select("coin_name", "ts", "price_usd", F.lit(False).alias("is_new"))
    )
    end_times = existing_points.groupBy("coin_name").agg(F.max("ts").alias("end_ts"))
    new_points = (
        join_summary(points, end_times, how="left")
        .filter("end_ts IS NULL OR ts > end_ts")
        .select("coin_name", "ts", "price_usd", F.lit(True).alias("is_new"))
    )
    return get_latest_points(existing_points.unionByName(new_points), limit).select(
        "coin_name", "point_no", "ts", "price_usd", "is_new"
    )


def downsample(prices: DataFrame, n_buckets: int = CHART_POINTS // 2) -> DataFrame:
    """Keep each coin's min and max price rows per equal-width time bucket, breaking ties by earliest timestamp."""
    if n_buckets < 1:
        raise ValueError(f"at least one bucket is needed, not {n_buckets}")
    valid_prices = filter_valid_prices(prices)
    time_ranges = valid_prices.groupBy("coin_name").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    # Cast to decimal because the product would overflow 64 bits for time ranges spanning centuries.
    scaled_offset = micros_between("first_ts", "ts").cast("decimal(20, 0)") * n_buckets
    bucket_no = F.call_function(
        "div", scaled_offset, micros_between("first_ts", "last_ts") + 1
    )
    keys = ["coin_name", "bucket_no"]
    bucketed = join_summary(valid_prices, time_ranges).select(
        *valid_prices.columns, bucket_no.cast("int").alias("bucket_no")
    )
    # Finding the extremes and then their timestamps is faster than one struct aggregation, which requires a sort.
    extremes = bucketed.groupBy(*keys).agg(
        F.min("price_usd").alias("low"), F.max("price_usd").alias("high")
    )
    return (
        join_summary(bucketed, extremes, keys)
        .filter("price_usd = low OR price_usd = high")
        .groupBy(*keys, "price_usd")
        .agg(F.min("ts").alias("ts"))
        .select("coin_name", "ts", "bucket_no", "price_usd")
    )
