"""Point-in-time responses for logged API requests and dashboard sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.prices import finite_or_null
from quotewell.functions.text import format_timestamp, resolve_time_zone
from quotewell.functions.times import (
    MINUTE,
    POLL_INTERVAL,
    floor_div,
    micros,
    micros_between,
    seconds_between,
)
from quotewell.operators.asof import asof_join
from quotewell.operators.grids import explode_ticks
from quotewell.operators.joins import salted_join
from quotewell.operators.ranking import get_latest_points_as_of
from quotewell.operators.reach import prune_prices_for_lookups
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.plans.analysis import (
    LATEST_LOOKUP,
    analyze_as_of,
    build_response_columns,
)
from quotewell.plans.charts import CHART_POINTS
from quotewell.plans.dashboard import CLOCK_PATTERN
from quotewell.plans.listings import LATEST_ROWS_LIMIT
from quotewell.workspace import checkpoint_dataframe


def filter_by_endpoint(requests: DataFrame, endpoint: str) -> DataFrame:
    return requests.filter(F.col("endpoint") == endpoint)


def build_analysis_responses(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Build one response per `analysis` request. Unknown coins get a not-found response."""
    responses = analyze_as_of(
        filter_by_endpoint(requests, "analysis"), prices, "requested_at"
    )
    return responses.select("request_id", "coin_name", *build_response_columns())


def build_history_responses(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the points for each `history` request, or one row with `point_no` 0 if it is rejected or has no data."""
    limit_text = F.col("limit_text")
    limit = F.when(limit_text.isNull(), CHART_POINTS).when(
        limit_text.rlike(r"\A[0-9]{1,9}\z"), limit_text.try_cast("int")
    )
    lookups = filter_by_endpoint(requests, "history").select(
        "request_id", "coin_name", "requested_at", limit.alias("n_wanted")
    )
    status = (
        F.when(F.isnull("n_wanted"), "rejected")
        .when(F.isnull("point_no"), "empty")
        .otherwise("ok")
    )
    pruned_prices = prune_prices_for_lookups(
        prices, lookups.withColumnRenamed("requested_at", "ts")
    )
    return get_latest_points_as_of(
        lookups, pruned_prices, "requested_at", "n_wanted"
    ).select(
        "request_id",
        F.coalesce("point_no", F.lit(0)).alias("point_no"),
        status.alias("status"),
        "ts",
        "price_usd",
    )


def build_latest_responses(
    requests: DataFrame, prices: DataFrame, limit: int = LATEST_ROWS_LIMIT
) -> DataFrame:
    """Return the most recent rows across all coins for each `latest` request, breaking ties by coin name."""
    lookups = filter_by_endpoint(requests, "latest").select(
        "request_id", "requested_at", F.lit(limit).alias("n_wanted")
    )
    pruned_prices = prune_prices_for_lookups(
        prices, lookups.withColumnRenamed("requested_at", "ts"), keys=[], period=MINUTE
    )
    points = get_latest_points_as_of(
        lookups,
        pruned_prices,
        "requested_at",
        "n_wanted",
        keys=[],
        ties=[F.desc("coin_name")],
    )
    return points.filter("point_no IS NOT NULL").select(
        "request_id",
        (F.col("n_points") - F.col("point_no") + 1).alias("row_no"),
        "ts",
        "coin_name",
        "price_usd",
    )


def build_coin_list_responses(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Build the sorted coin list for each `coins` request, emitting each version of the list only once.

    The first request for a version gets one row per coin, with `list_no` starting at 1. Later requests and
    empty lists get a single row with `list_no` 0. `same_as` references the request that holds the full list.
    """
    coin_requests = filter_by_endpoint(requests, "coins").select(
        "request_id", "requested_at"
    )
    first_seen = prices.groupBy("coin_name").agg(F.min("ts").alias("requested_at"))
    # First-seen rows have a null request_id, so they sort before requests with the same timestamp.
    order_by = ["requested_at", "request_id", "coin_name"]
    timeline = Series.by_range(
        first_seen.unionByName(coin_requests, allowMissingColumns=True), [], order_by
    )
    # Coins are never removed from the list, so its length identifies its version.
    timeline = checkpoint_dataframe(
        with_running_aggregates(
            timeline, n_coins=(F.sum, F.isnotnull("coin_name").cast("long"))
        )
    )
    versioned_requests = timeline.filter("request_id IS NOT NULL").select(
        "request_id", "requested_at", "n_coins"
    )
    first_request_id = F.min_by(
        "request_id", F.struct("requested_at", "request_id")
    ).alias("same_as")
    versions = checkpoint_dataframe(
        versioned_requests.groupBy("n_coins").agg(
            first_request_id, F.count("*").alias("n_calls")
        )
    )
    reference_rows = (
        salted_join(
            versioned_requests, versions, ["n_coins"], "inner", n_rows="n_calls"
        )
        .filter("request_id != same_as OR n_coins = 0")
        .selectExpr(
            "request_id",
            "0L AS list_no",
            "same_as",
            "n_coins",
            "string(NULL) AS coin_name",
        )
    )
    coin_rows = _expand_coins_by_version(
        timeline.filter("request_id IS NULL").select("n_coins", "coin_name"), versions
    )
    return reference_rows.union(
        coin_rows.select("same_as", "list_no", "same_as", "n_coins", "coin_name")
    )


def _expand_coins_by_version(first_seen: DataFrame, versions: DataFrame) -> DataFrame:
    """Replicate each coin to every served version that includes it, and rank coins by name within each version."""
    timeline = Series.by_range(
        first_seen.unionByName(versions, allowMissingColumns=True),
        [],
        ["n_coins", "same_as"],
    )
    timeline = checkpoint_dataframe(
        with_running_aggregates(
            timeline, n_served=(F.sum, F.isnotnull("same_as").cast("long"))
        )
    )
    n_versions = versions.count()
    exploded = timeline.filter(
        F.isnull("same_as") & (F.col("n_served") < n_versions)
    ).select(
        "coin_name",
        F.explode(F.sequence(F.col("n_served") + 1, F.lit(n_versions))).alias(
            "n_served"
        ),
    )
    ranked = with_running_aggregates(
        Series.by_range(exploded, ["n_served"], ["coin_name"]),
        list_no=(F.sum, F.lit(1)),
    )
    served_versions = timeline.filter("same_as IS NOT NULL").select(
        "n_served", "same_as", "n_coins"
    )
    return salted_join(ranked, served_versions, ["n_served"], "inner", n_rows="n_coins")


def build_session_pushes(
    sessions: DataFrame, prices: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Build the analysis pushed to each session when it opens and at every `interval` until it ends."""
    responses = analyze_as_of(
        _generate_push_times(sessions, prices, interval), prices, "pushed_at"
    )
    return responses.select("session_id", "pushed_at", *build_response_columns())


def compute_session_staleness(
    sessions: DataFrame, prices: DataFrame, interval: timedelta = POLL_INTERVAL
) -> DataFrame:
    """Compute the number of distinct price rows shown and their age at push time, for each session with pushes."""
    age = seconds_between(LATEST_LOOKUP.ts, "pushed_at")
    pushes = _generate_push_times(sessions, prices, interval)
    pruned_prices = prune_prices_for_lookups(
        prices, pushes.selectExpr("coin_name", "pushed_at AS ts", "1 AS n_wanted")
    )
    return (
        asof_join(pushes, pruned_prices, [LATEST_LOOKUP], "pushed_at")
        .groupBy("session_id", "coin_name")
        .agg(
            F.count("*").alias("n_pushes"),
            F.count_distinct(LATEST_LOOKUP.ts).alias("n_prices_shown"),
            F.avg(age).alias("mean_age_seconds"),
            F.max(age).alias("max_age_seconds"),
        )
    )


def build_session_charts(
    sessions: DataFrame,
    prices: DataFrame,
    interval: timedelta = POLL_INTERVAL,
    limit: int = CHART_POINTS,
) -> DataFrame:
    """Build each session's final chart: its initial history, then pushed prices, trimmed to the last `limit` points.

    Pushes and history rows that would be trimmed are never generated.
    """
    n_sent = F.greatest(
        floor_div(micros_between("opened_at", "ended_at"), micros(interval)) + 1,
        F.lit(0),
    )
    charts = checkpoint_dataframe(
        with_session_end(sessions, prices).select(
            "session_id",
            "coin_name",
            "opened_at",
            resolve_time_zone(sessions.sparkSession, F.col("viewer_zone")).alias(
                "zone"
            ),
            F.greatest(n_sent - limit, F.lit(0)).alias("n_trimmed"),
            F.least(n_sent, F.lit(limit)).cast("int").alias("n_pushed"),
        )
    )
    push_time = F.unix_micros("opened_at") + (
        F.col("n_trimmed") + F.col("push_no")
    ) * micros(interval)
    pushes = (
        charts.filter("n_pushed > 0")
        .withColumn("push_no", F.explode(F.sequence(F.lit(0), F.col("n_pushed") - 1)))
        .select(
            "session_id", "zone", "coin_name", F.timestamp_micros(push_time).alias("ts")
        )
    )
    history_requests = charts.withColumn("n_wanted", limit - F.col("n_pushed"))
    history_lookups = history_requests.selectExpr(
        "coin_name", "opened_at AS ts", "n_wanted"
    )
    pruned_prices = prune_prices_for_lookups(
        prices, history_lookups.union(pushes.selectExpr("coin_name", "ts", "1"))
    )
    history_points = (
        get_latest_points_as_of(
            history_requests, pruned_prices, "opened_at", "n_wanted"
        )
        .filter("point_no IS NOT NULL")
        .select(
            "session_id", "zone", F.lit("history").alias("origin"), "ts", "price_usd"
        )
    )
    pushed_price = F.when(F.isnull(LATEST_LOOKUP.ts), 0.0).otherwise(
        F.col(LATEST_LOOKUP.price)
    )
    pushed_points = asof_join(pushes, pruned_prices, [LATEST_LOOKUP]).select(
        "session_id",
        "zone",
        F.lit("push").alias("origin"),
        "ts",
        pushed_price.alias("price_usd"),
    )
    return history_points.unionByName(pushed_points).select(
        "session_id",
        F.row_number()
        .over(Window.partitionBy("session_id").orderBy("ts", "origin"))
        .alias("point_no"),
        "origin",
        "ts",
        finite_or_null(F.col("price_usd")).alias("price_usd"),
        format_timestamp("ts", CLOCK_PATTERN, F.col("zone")).alias("clock_label"),
    )


def _generate_push_times(
    sessions: DataFrame, prices: DataFrame, interval: timedelta
) -> DataFrame:
    session_ranges = with_session_end(sessions, prices).select(
        "session_id", "coin_name", "opened_at", "ended_at"
    )
    pushes = explode_ticks(
        session_ranges, "pushed_at", F.col("opened_at"), F.col("ended_at"), interval
    )
    return checkpoint_dataframe(pushes.drop("opened_at", "ended_at"))


def with_session_end(sessions: DataFrame, prices: DataFrame) -> DataFrame:
    """Add `ended_at`, using the latest price timestamp for sessions that are still open."""
    return sessions.withColumn(
        "ended_at", F.coalesce("closed_at", prices.agg(F.max("ts")).scalar())
    )
