"""Streaming as-of join of analysis requests with prices."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.prices import filter_finite_prices
from quotewell.functions.times import (
    MICROSECOND,
    MINUTE,
    seconds_between,
    shift_timestamp,
)
from quotewell.operators.asof import Lookup, asof_join
from quotewell.plans.serving import filter_by_endpoint
from quotewell.sources.spans import Span
from quotewell.streaming.job import StreamJob
from quotewell.streaming.received import open_received_prices_table, receiving
from quotewell.workspace import cached

_REQUEST_COLUMNS = ["request_id", "coin_name", "requested_at"]


def union_requests_and_prices(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Union the two streams into a single source for `NextQuotes`, so that one checkpoint covers both."""
    analysis_requests = filter_by_endpoint(requests, "analysis").select(
        *_REQUEST_COLUMNS
    )
    return analysis_requests.unionByName(
        filter_finite_prices(prices), allowMissingColumns=True
    )


class NextQuotes(StreamJob):
    """Matches each request to the next price of its coin within `max_wait`.

    A request is written immediately, even if unmatched, and rematched whenever prices arrive in its time window.
    """

    def __init__(
        self, spark: SparkSession, destination: str, max_wait: timedelta = 10 * MINUTE
    ) -> None:
        super().__init__(spark, destination)
        self.max_wait = max_wait
        self.prices = open_received_prices_table(spark, destination)
        self.matches = self.keyed_table(
            "matches",
            "request_id bigint, coin_name string, requested_at timestamp, next_ts timestamp, next_price double",
            ["request_id"],
            "requested_at",
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        prices = batch.filter("request_id IS NULL").select(
            "ts", "coin_name", "price_usd"
        )
        with cached(
            batch.filter("request_id IS NOT NULL").select(*_REQUEST_COLUMNS)
        ) as new_requests:
            with receiving(self.prices, prices, load_id) as ingested:
                rematch_span = ingested.span.widened(before=self.max_wait)
            span = rematch_span | Span.of(new_requests, "requested_at")
            if span:
                requests = new_requests.unionByName(
                    self.matches.read(rematch_span).select(*_REQUEST_COLUMNS)
                ).distinct()
                quotes = self.prices.read(span.widened(after=self.max_wait))
                self.matches.upsert(self._matched(requests, quotes), load_id, span)

    def read(self) -> DataFrame:
        wait_seconds = seconds_between("requested_at", "next_ts")
        return (
            self.matches.read()
            .withColumn("wait_seconds", wait_seconds)
            .drop("requested_at")
        )

    def _matched(self, requests: DataFrame, quotes: DataFrame) -> DataFrame:
        joined = asof_join(
            requests,
            quotes,
            [Lookup("next", MICROSECOND, forward=True)],
            "requested_at",
        )
        within_max_wait = F.col("next_ts") <= shift_timestamp(
            "requested_at", self.max_wait
        )
        return joined.withColumns(
            {
                name: F.when(within_max_wait, F.col(name))
                for name in ("next_ts", "next_price")
            }
        )
