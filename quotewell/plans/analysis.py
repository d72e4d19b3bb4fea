"""Current price and percent change over fixed horizons for each coin.

Each change compares the coin's latest row with its anchor: the last row at or before the target time
(latest timestamp minus the horizon), regardless of staleness. Null, NaN and infinite prices are treated as
missing, but their rows can still be the latest row or an anchor. Input prices must be unique on (ts, coin_name).
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.prices import finite_or_null, percent_change
from quotewell.functions.times import (
    DAY,
    HOUR,
    MICROSECOND,
    micros,
    period_index,
    period_start,
    seconds_between,
    shift_timestamp,
)
from quotewell.operators.asof import (
    Lookup,
    asof_join,
    chained_asof_join,
    lookups_from_match,
    with_lookups,
)
from quotewell.operators.grids import explode_ticks
from quotewell.operators.joins import join_summary
from quotewell.operators.reach import prune_prices_for_lookups
from quotewell.workspace import checkpoint_dataframe

Horizons = Mapping[str, timedelta]

# Horizons of the main report, keyed by the label used in its column names.
HORIZONS: Horizons = {"1h": HOUR, "24h": DAY, "7d": 7 * DAY}

LATEST_LOOKUP = Lookup("latest")


def get_change_column_names(horizons: Horizons = HORIZONS) -> list[str]:
    return [f"change_{label}_pct" for label in horizons]


def get_latest_prices(prices: DataFrame) -> DataFrame:
    """Return each coin's `latest_ts` and the corresponding `price_usd`."""
    return prices.groupBy("coin_name").agg(
        F.max("ts").alias("latest_ts"), F.max_by("price_usd", "ts").alias("price_usd")
    )


def analyze_prices(
    prices: DataFrame,
    coins: Sequence[str] | None = None,
    horizons: Horizons = HORIZONS,
    max_age: timedelta | None = None,
) -> DataFrame:
    """Return `latest_ts`, `current_price` and the change per horizon, optionally filtered to `coins`.

    If `max_age` is set, anchors more than `max_age` before their target time are treated as missing.
    """
    if coins is not None:
        prices = prices.filter(F.col("coin_name").isin(list(coins)))
    return get_latest_with_anchors(prices, horizons, max_age).select(
        "coin_name", "latest_ts", *figures(horizons)
    )


def analyze_requested_coins(
    prices: DataFrame, coins: Sequence[str], horizons: Horizons = HORIZONS
) -> DataFrame:
    """Return one analysis row per distinct requested coin, with `found` set to false for unknown coins."""
    coin_names = F.explode(F.array_distinct(F.lit(list(coins)).cast("array<string>")))
    requested = prices.sparkSession.range(1, numPartitions=1).select(
        coin_names.alias("coin_name")
    )
    results = requested.join(
        analyze_prices(prices, coins, horizons), "coin_name", "left"
    )
    return results.select("coin_name", *build_response_columns(horizons))


def build_response_columns(horizons: Horizons = HORIZONS) -> list[Column | str]:
    """Build the analysis response columns. Unknown coins get price 0; `found` distinguishes this from a real 0."""
    found = F.col("latest_ts").isNotNull()
    price = F.when(found, F.col("current_price")).otherwise(0.0)
    return [
        found.alias("found"),
        price.alias("current_price"),
        *get_change_column_names(horizons),
    ]


def get_anchor_prices(prices: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Return each coin's `current_price` and its anchor prices as `price_<horizon>` columns."""
    return get_latest_with_anchors(prices, horizons).select(
        "coin_name",
        finite_or_null(F.col("price_usd")).alias("current_price"),
        *(
            finite_or_null(F.col(f"anchor_{label}_price")).alias(f"price_{label}")
            for label in horizons
        ),
    )


def get_anchor_rows(prices: DataFrame, horizons: Horizons = HORIZONS) -> DataFrame:
    """Return one row per coin and horizon that has an anchor, including the anchor's age at the target time."""
    anchor_structs = [
        F.struct(
            F.lit(label).alias("horizon"),
            shift_timestamp("latest_ts", lookup.offset).alias("target_ts"),
            F.col(lookup.ts).alias("anchor_ts"),
            finite_or_null(F.col(lookup.price)).alias("anchor_price"),
        )
        for label, lookup in zip(horizons, build_anchor_lookups(horizons))
    ]
    return (
        get_latest_with_anchors(prices, horizons)
        .select("coin_name", F.inline(F.array(*anchor_structs)))
        .filter("anchor_ts IS NOT NULL")
        .withColumn("age_seconds", seconds_between("anchor_ts", "target_ts"))
    )


def compute_trailing_changes(
    prices: DataFrame, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Compute the point-in-time analysis for every price row."""
    return with_lookups(prices, build_anchor_lookups(horizons)).select(
        "coin_name", "ts", *figures(horizons)
    )


def analyze_as_of(
    requests: DataFrame, prices: DataFrame, ts_col: str, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Add the analysis for each request's `coin_name`, using prices at or before its `ts_col` timestamp."""
    pruned_prices = prune_prices_for_lookups(
        prices,
        requests.selectExpr("coin_name", f"{ts_col} AS ts", "1 AS n_wanted"),
        horizons.values(),
    )
    matches = chained_asof_join(
        requests, pruned_prices, LATEST_LOOKUP, build_anchor_lookups(horizons), ts_col
    )
    return _with_analysis_columns(matches, requests.columns, horizons)


def analyze_at_intervals(
    prices: DataFrame, step: timedelta = HOUR, horizons: Horizons = HORIZONS
) -> DataFrame:
    """Compute the analysis at every multiple of `step`, from the start of a coin's first period to its last row."""
    # Only the last row between two ticks can match a tick in the as-of join.
    closes = checkpoint_dataframe(
        prices.groupBy(
            "coin_name",
            period_index(shift_timestamp("ts", -MICROSECOND), step).alias("period"),
        ).agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("ts"),
            F.max_by("price_usd", "ts").alias("price_usd"),
        )
    )
    time_ranges = closes.groupBy("coin_name").agg(
        F.min("first_ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    ticks = explode_ticks(
        time_ranges, "tick_ts", period_start("first_ts", step), F.col("last_ts"), step
    )
    latest_matches = asof_join(
        checkpoint_dataframe(ticks.select("coin_name", "tick_ts")),
        closes,
        [LATEST_LOOKUP],
        "tick_ts",
    )
    matches = lookups_from_match(
        latest_matches, prices, LATEST_LOOKUP, build_anchor_lookups(horizons), "tick_ts"
    )
    return _with_analysis_columns(
        matches, ["coin_name", "tick_ts"], horizons
    ).withColumnRenamed(LATEST_LOOKUP.ts, "price_ts")


def _with_analysis_columns(
    matches: DataFrame, columns: Sequence[str], horizons: Horizons
) -> DataFrame:
    """Derive the analysis columns from the results of `LATEST_LOOKUP` and its anchor lookups."""
    return matches.withColumnRenamed(LATEST_LOOKUP.price, "price_usd").select(
        *columns, LATEST_LOOKUP.ts, *figures(horizons)
    )


def build_anchor_lookups(horizons: Horizons) -> list[Lookup]:
    return [
        Lookup(f"anchor_{label}", -duration) for label, duration in horizons.items()
    ]


def build_change_columns(horizons: Horizons) -> list[Column]:
    """Build the percent change columns from `price_usd` and the anchor lookup results."""
    return [
        percent_change(F.col("price_usd"), F.col(lookup.price)).alias(name)
        for name, lookup in zip(
            get_change_column_names(horizons), build_anchor_lookups(horizons)
        )
    ]


def figures(horizons: Horizons) -> list[Column]:
    """Build `current_price` and the percent change columns from `price_usd` and the anchor lookup results."""
    return [
        finite_or_null(F.col("price_usd")).alias("current_price"),
        *build_change_columns(horizons),
    ]


def get_latest_with_anchors(
    prices: DataFrame,
    horizons: Horizons,
    max_age: timedelta | None = None,
    latest: DataFrame | None = None,
) -> DataFrame:
    """Return each coin's `latest_ts`, `price_usd` and anchors. Only aggregates are shuffled, not price rows.

    The first scan finds the latest timestamps and is skipped if `latest` is given. The second finds the anchors.
    Extra columns in `latest` are passed through.
    """
    latest = get_latest_prices(prices).drop("price_usd") if latest is None else latest
    anchor_aggs = []
    for lookup in build_anchor_lookups(horizons):
        age = f"unix_micros(latest_ts) + {micros(lookup.offset)} - unix_micros(ts)"
        is_eligible = (
            f"{age} >= 0"
            if max_age is None
            else f"{age} BETWEEN 0 AND {micros(max_age)}"
        )
        anchor_aggs += [
            F.expr(f"max(ts) FILTER (WHERE {is_eligible}) AS {lookup.ts}"),
            F.expr(
                f"max_by(price_usd, ts) FILTER (WHERE {is_eligible}) AS {lookup.price}"
            ),
        ]
    return (
        join_summary(prices, latest)
        .groupBy(*latest.columns)
        .agg(F.max_by("price_usd", "ts").alias("price_usd"), *anchor_aggs)
    )
