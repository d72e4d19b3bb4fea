"""Parse raw price API responses and compute polling health metrics.

A poll is successful if its HTTP status is below 400 and its body is a JSON object. Input rows are deduplicated.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.arrays import prevent_inlining
from quotewell.functions.payloads import (
    as_object,
    document_members,
    number_member,
    number_members,
)
from quotewell.functions.prices import is_finite, is_valid_price
from quotewell.functions.times import utc_date
from quotewell.operators.joins import join_summary
from quotewell.operators.ranking import compute_exact_medians
from quotewell.operators.sequences import find_equal_value_runs
from quotewell.operators.slices import Series
from quotewell.plans.messages import TOPIC, TOPIC_PARTITIONS, build_message_columns
from quotewell.workspace import checkpoint_dataframe

_MIN_HTTP_ERROR_STATUS = 400
_HTTP_TOO_MANY_REQUESTS = 429


def parse_polls(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll. `coins` holds the members of the JSON body, or null if the poll was unsuccessful."""
    polls = snapshots.select(
        "snapshot_id", "collector_id", "polled_at", "http_status", "body"
    ).distinct()
    return polls.withColumn(
        "coins", prevent_inlining(_parse_coins_if_successful())
    ).drop("body")


def explode_poll_coins(polls: DataFrame) -> DataFrame:
    """Return one row per successful poll and coin. `quote` is the coin's JSON object, or null for other JSON types."""
    return polls.select(
        "snapshot_id", "collector_id", "polled_at", F.inline("coins")
    ).select(
        "snapshot_id",
        "collector_id",
        "polled_at",
        F.col("name").alias("coin_name"),
        prevent_inlining(as_object(F.col("value"))).alias("quote"),
    )


def to_messages(
    snapshots: DataFrame, topic: str = TOPIC, n_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Build one message per successful poll and coin, keyed by coin and containing all its currencies.

    The snapshot ID is used as the offset, so the output is deterministic across reruns.
    """
    quotes = explode_poll_coins(parse_polls(snapshots)).filter("quote IS NOT NULL")
    return quotes.select(
        *build_message_columns(
            F.col("coin_name"), F.col("quote"), F.col("polled_at"), topic, n_partitions
        ),
        F.col("snapshot_id").alias("msg_offset"),
    )


def extract_quotes(snapshots: DataFrame) -> DataFrame:
    """Return one row per successful poll, coin and currency with a finite price."""
    quotes = _explode_currencies(explode_poll_coins(parse_polls(snapshots))).filter(
        is_finite(F.col("price"))
    )
    return quotes.select(
        "snapshot_id", "coin_name", "currency", "collector_id", "polled_at", "price"
    )


def classify_poll_outcomes(snapshots: DataFrame, tracked_coins: DataFrame) -> DataFrame:
    """Classify each poll's outcome and count the coins requested and received."""
    outcome = (
        F.when(F.isnull("http_status"), "no_answer")
        .when(F.col("http_status") >= _MIN_HTTP_ERROR_STATUS, "http_error")
        .when(F.isnull("coins"), "unreadable")
        .when(_count_received_coins() == 0, "empty")
        .otherwise("ok")
    )
    classified = parse_polls(snapshots).select(
        "snapshot_id",
        "collector_id",
        outcome.alias("outcome"),
        _count_received_coins().alias("n_received"),
    )
    requested_counts = tracked_coins.groupBy("collector_id").agg(
        F.count("*").alias("n_asked")
    )
    joined = join_summary(classified, requested_counts, ["collector_id"], "left")
    return joined.select(*classified.columns, "n_asked").fillna({"n_asked": 0})


def compute_coin_coverage(snapshots: DataFrame, tracked_coins: DataFrame) -> DataFrame:
    """Report, per collector, whether each coin is tracked and how often it was returned and priced in USD."""
    successful_polls = parse_polls(snapshots).filter("coins IS NOT NULL")
    # The outer explode keeps an empty body as one row with a null coin name, so it still counts as a poll.
    coin_counts = checkpoint_dataframe(
        successful_polls.select(
            "collector_id", F.posexplode_outer("coins").alias("place", "coin")
        )
        .withColumn("quote", prevent_inlining(as_object(F.col("coin.value"))))
        .groupBy("collector_id", F.col("coin.name").alias("coin_name"))
        .agg(
            F.count("*").alias("n_returned"),
            F.count_if(is_finite(number_member(F.col("quote"), "usd"))).alias(
                "n_priced"
            ),
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_opened"),
        )
    )
    poll_counts = coin_counts.groupBy("collector_id").agg(
        F.sum("n_opened").alias("n_polls")
    )
    listed_coins = tracked_coins.select(
        "collector_id", "coin_name", F.lit(True).alias("is_listed")
    ).distinct()
    coverage = listed_coins.join(
        coin_counts.dropna(subset="coin_name"), ["collector_id", "coin_name"], "full"
    )
    return (
        join_summary(coverage, poll_counts, ["collector_id"], "left")
        .select(
            "collector_id",
            "coin_name",
            "is_listed",
            "n_polls",
            "n_returned",
            "n_priced",
        )
        .fillna({"is_listed": False, "n_polls": 0, "n_returned": 0, "n_priced": 0})
    )


def find_outages(snapshots: DataFrame) -> DataFrame:
    """Find each collector's runs of consecutive polls that returned no coins, along with the recovery time."""
    polls = parse_polls(snapshots).select(
        "collector_id",
        "polled_at",
        "snapshot_id",
        (_count_received_coins() == 0).alias("failed"),
        F.col("http_status")
        .eqNullSafe(_HTTP_TOO_MANY_REQUESTS)
        .cast("long")
        .alias("n_rate_limited"),
    )
    series = Series.by_time(
        checkpoint_dataframe(polls), ["collector_id"], "polled_at", ties=["snapshot_id"]
    )
    return (
        find_equal_value_runs(series, "failed", summed=["n_rate_limited"])
        .filter("failed")
        .selectExpr(
            "first_snapshot_id",
            "collector_id",
            "first_polled_at AS started_at",
            "n_rows AS n_polls",
            "n_rate_limited",
            "next_polled_at AS recovered_at",
        )
    )


def compute_implied_rates(snapshots: DataFrame) -> DataFrame:
    """Compute daily USD exchange rates from coins quoted in both USD and another currency in the same poll."""
    multi_currency = explode_poll_coins(parse_polls(snapshots)).filter(
        F.col("quote").contains(",")
    )
    with_usd_price = multi_currency.withColumn(
        "dollars", prevent_inlining(number_member(F.col("quote"), "usd"))
    )
    observations = checkpoint_dataframe(
        _explode_currencies(with_usd_price.filter(is_valid_price(F.col("dollars"))))
        .filter((F.col("currency") != "usd") & is_valid_price(F.col("price")))
        .select(
            utc_date("polled_at").alias("rate_date"),
            "currency",
            (F.col("price") / F.col("dollars")).alias("rate"),
        )
    )
    keys = ["rate_date", "currency"]
    rate_stats = observations.groupBy(*keys).agg(
        F.count("*").alias("n_observations"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return rate_stats.join(
        compute_exact_medians(observations, keys, "rate"), keys
    ).select(
        *keys,
        "n_observations",
        F.col("median").alias("median_rate"),
        "min_rate",
        "max_rate",
    )


@cache
def _parse_coins_if_successful() -> Column:
    return F.when(
        F.col("http_status") < _MIN_HTTP_ERROR_STATUS, document_members(F.col("body"))
    )


def _count_received_coins() -> Column:
    return F.coalesce(F.array_size("coins"), F.lit(0)).cast("long")


def _explode_currencies(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "*", F.inline(number_members(F.col("quote"))).alias("currency", "price")
    )
