"""Cross-coin market analytics, computed from finite, positive prices."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.arrays import standardize
from quotewell.functions.prices import filter_valid_prices
from quotewell.functions.times import DAY, HOUR, period_index, shift_timestamp, utc_date
from quotewell.operators.asof import Lookup, asof_join
from quotewell.operators.components import connected_components
from quotewell.operators.correlation import CorrelationSearch
from quotewell.operators.joins import join_summary
from quotewell.operators.nearest import NeighbourSearch
from quotewell.operators.ranking import compute_exact_medians
from quotewell.plans.analysis import analyze_prices
from quotewell.plans.dashboard import unpivot_changes
from quotewell.plans.periods import compute_hourly_closes, compute_hourly_ratios
from quotewell.workspace import checkpoint_dataframe


def get_top_movers(
    prices: DataFrame, limit: int = 10, max_lag: timedelta = HOUR
) -> DataFrame:
    """Return the top gainers and losers per horizon, among coins quoted within `max_lag` of the latest price."""
    valid_prices = filter_valid_prices(prices)
    active_coins = analyze_prices(valid_prices).filter(
        F.col("latest_ts")
        >= shift_timestamp(valid_prices.agg(F.max("ts")).scalar(), -max_lag)
    )
    change = F.col("change_pct")
    rank_window = Window.partitionBy("horizon", "side").orderBy(
        F.abs(change).desc(), "coin_name"
    )
    return (
        unpivot_changes(active_coins)
        .filter(change != 0)
        .withColumn("side", F.when(change > 0, "gainer").otherwise("loser"))
        .select(
            "horizon",
            "side",
            F.row_number().over(rank_window).alias("place"),
            "coin_name",
            "change_pct",
        )
        .filter(F.col("place") <= limit)
    )


def compute_hourly_index(prices: DataFrame) -> DataFrame:
    """Compute hourly advance/decline counts and a base-100 index that compounds the median price ratio."""
    ratios = checkpoint_dataframe(compute_hourly_ratios(prices).drop("coin_name"))
    breadth = ratios.groupBy("hour_start").agg(
        F.count("*").alias("n_coins"),
        F.count_if(F.col("ratio") > 1).alias("n_up"),
        F.count_if(F.col("ratio") < 1).alias("n_down"),
    )
    # An unpartitioned window is safe here because there is only one row per hour.
    cumulative_window = Window.orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        breadth.join(
            compute_exact_medians(ratios, ["hour_start"], "ratio"), "hour_start"
        )
        .withColumnRenamed("median", "median_ratio")
        .withColumn(
            "index_level", 100 * F.product("median_ratio").over(cumulative_window)
        )
    )


def convert_to_base_coin(prices: DataFrame, base_coin: str) -> DataFrame:
    """Convert all other coins' prices to units of `base_coin`, using its latest price as of each timestamp."""
    valid_prices = filter_valid_prices(prices)
    is_base = F.col("coin_name") == base_coin
    with_base_price = asof_join(
        valid_prices.filter(~is_base),
        valid_prices.filter(is_base),
        [Lookup("base")],
        keys=[],
    )
    return with_base_price.selectExpr(
        "coin_name", "ts", "base_ts", "price_usd / base_price AS price_in_base"
    )


def find_correlated_pairs(prices: DataFrame, search: CorrelationSearch) -> DataFrame:
    """Find coin pairs whose hourly returns are strongly correlated over their overlapping hours."""
    return search.pairs(_compute_hourly_returns(prices)).withColumnRenamed(
        "n_periods", "n_hours"
    )


def find_correlated_groups(prices: DataFrame, search: CorrelationSearch) -> DataFrame:
    """Assign each coin to its connected component of strong correlations, labelled by the minimum coin name."""
    components = connected_components(
        search.links(_compute_hourly_returns(prices))
    ).withColumnRenamed("node", "coin_name")
    group_sizes = components.groupBy(F.col("parent").alias("group_name")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    coin_groups = (
        filter_valid_prices(prices)
        .select("coin_name")
        .distinct()
        .join(components, "coin_name", "left")
        .select("coin_name", F.coalesce("parent", "coin_name").alias("group_name"))
    )
    with_group_size = join_summary(coin_groups, group_sizes, ["group_name"], "left")
    return with_group_size.select("coin_name", "group_name", "group_size").fillna(
        {"group_size": 1}
    )


def find_similar_days(prices: DataFrame, search: NeighbourSearch) -> DataFrame:
    """For each coin's full day of hourly closes, find the most similar days of any coin on other dates.

    Closes are centred and scaled to unit length, so their dot product equals their correlation.
    """
    closes = F.col("closes")
    daily_series = (
        compute_hourly_closes(prices)
        .groupBy(
            F.col("coin_name").alias("name"), utc_date("hour_start").alias("group")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("hour_start", "close_price")))[
                "close_price"
            ].alias("closes")
        )
        .filter(
            (F.size(closes) == DAY // HOUR)
            & (F.array_min(closes) < F.array_max(closes))
        )
    )
    return search.run(
        daily_series.select("group", "name", standardize(closes).alias("vector"))
    ).selectExpr(
        "name AS coin_name",
        "group AS price_date",
        "place",
        "match_name AS match_coin",
        "match_group AS match_date",
        "similarity",
    )


def _compute_hourly_returns(prices: DataFrame) -> DataFrame:
    return compute_hourly_ratios(prices).select(
        "coin_name",
        period_index("hour_start", HOUR).alias("period"),
        (F.col("ratio") - 1).alias("value"),
    )
