"""Streaming jobs that maintain each coin's analysis and rolling chart for a live dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import shift_timestamp
from quotewell.operators.joins import Summary
from quotewell.operators.ranking import get_latest_points
from quotewell.plans.analysis import (
    HORIZONS,
    Horizons,
    build_anchor_lookups,
    get_latest_with_anchors,
    get_change_column_names,
    figures,
)
from quotewell.plans.charts import CHART_POINTS
from quotewell.plans.messages import decode, deduplicate_by_price_key
from quotewell.schemas import LOG_POSITION, PRICE_KEY
from quotewell.sources.spans import Span
from quotewell.streaming.ingest import LOGGED_PRICES_SCHEMA, Ingest
from quotewell.streaming.job import SEED, StreamJob
from quotewell.workspace import cached, checkpoint_dataframe


class LiveAnalysis(StreamJob):
    """Ingests messages and maintains one analysis row per coin, recomputed for the coins in each batch.

    Each row stores its anchors (as-of prices). A new anchor is the previous one, a row in the batch, or a stored
    row between the old and new as-of timestamps, so the range scanned is proportional to the elapsed time.
    `history` is read in place, and its rows take precedence over messages.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        history: DataFrame | None = None,
        horizons: Horizons = HORIZONS,
    ) -> None:
        super().__init__(spark, destination)
        self.history, self.horizons = history, horizons
        self.ingest = Ingest(spark, destination)
        self._figures = ["current_price", *get_change_column_names(horizons)]
        self._basis = [
            ("latest_ts", "price_usd"),
            *((lookup.ts, lookup.price) for lookup in build_anchor_lookups(horizons)),
        ]
        columns = [
            "coin_name string",
            *(f"{ts} timestamp, {price} double" for ts, price in self._basis),
            *(f"{name} double" for name in self._figures),
        ]
        self.report = self.state_table("analysis", ", ".join(columns))

    def prepare(self) -> None:
        self.ingest.prepare()
        if self.history is not None and self.report.last_load() is None:
            self.report.initialize(
                get_latest_with_anchors(self.history, self.horizons).select(
                    "*", *figures(self.horizons)
                ),
                SEED,
            )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with self.ingest.storing(batch, load_id) as stored_batch:
            if not stored_batch.span:
                return
            time_bounds = F.min("ts").alias("earliest_ts"), F.max("ts").alias(
                "arrived_ts"
            )
            bounds_with_state = (
                stored_batch.prices.groupBy("coin_name")
                .agg(*time_bounds)
                .join(self.report.read(), "coin_name", "left")
            )
            previous_state = checkpoint_dataframe(
                bounds_with_state.withColumn("passed", self._passed_over())
            )
        span = stored_batch.span | Span.of(
            previous_state.select(F.inline("passed")), "first", through="last"
        )
        batch_range = F.struct(
            F.col("earliest_ts").alias("first"), F.col("arrived_ts").alias("last")
        )
        scan_ranges = Summary(
            previous_state.select(
                "coin_name", F.array_append("passed", batch_range).alias("stretches")
            )
        )
        range_exprs = [
            f"get(stretches, {index})" for index in range(len(self.horizons) + 1)
        ]
        in_any_range = F.expr(
            " OR ".join(
                f"ts BETWEEN {expr}.first AND {expr}.last" for expr in range_exprs
            )
        )
        in_scan_range = span.holds("ts") & in_any_range.eqNullSafe(True)

        def filter_by_scan_range(prices: DataFrame, in_range: bool = True) -> DataFrame:
            return (
                scan_ranges.join(prices)
                .filter(in_scan_range == in_range)
                .drop("stretches")
            )

        stored = filter_by_scan_range(self.ingest.prices.read(span).drop(*LOG_POSITION))
        if self.history is not None:
            historical = filter_by_scan_range(span.cut(self.history))
            stored = historical.unionByName(
                stored.join(historical, list(PRICE_KEY), "anti")
            )
        candidates = stored.unionByName(
            filter_by_scan_range(self._remembered(previous_state), in_range=False)
        )
        latest = previous_state.select(
            "coin_name", F.greatest("arrived_ts", "latest_ts").alias("latest_ts")
        )
        updated_state = get_latest_with_anchors(
            candidates, self.horizons, latest=latest
        ).select("*", *figures(self.horizons))
        self.report.upsert(updated_state, previous_state, load_id)

    def read(self) -> DataFrame:
        return self.report.read().select("coin_name", "latest_ts", *self._figures)

    def _passed_over(self) -> Column:
        """Return the stored time ranges between a coin's old and new as-of timestamps, read for that coin only."""
        ranges = [
            F.struct(
                shift_timestamp("latest_ts", -horizon).alias("first"),
                F.least(shift_timestamp("arrived_ts", -horizon), "latest_ts").alias(
                    "last"
                ),
            )
            for horizon in self.horizons.values()
        ]
        return F.filter(
            F.array(*ranges), lambda _: F.col("arrived_ts") > F.col("latest_ts")
        )

    def _remembered(self, previous_state: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            name for column_pair in self._basis for name in column_pair
        )
        return previous_state.selectExpr(
            "coin_name", f"stack({len(self._basis)}, {stack_args}) AS (ts, price_usd)"
        )


class LiveChart(StreamJob):
    """Maintains each coin's latest chart points from the message stream. The series table is the only state."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        history: DataFrame | None = None,
        limit: int = CHART_POINTS,
    ) -> None:
        super().__init__(spark, destination)
        self.history, self.limit = history, limit
        self.series = self.state_table(
            "series", f"{LOGGED_PRICES_SCHEMA}, point_no int"
        )

    def prepare(self) -> None:
        if self.history is not None and self.series.last_load() is None:
            # Give history rows the lowest possible log position so they take precedence during deduplication.
            min_position = {
                "msg_partition": F.lit(-(2**31)),
                "msg_offset": F.lit(-(2**63)),
            }
            self.series.initialize(
                get_latest_points(self.history, self.limit).withColumns(min_position),
                SEED,
            )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with cached(decode(batch)) as incoming:
            coins = checkpoint_dataframe(incoming.select("coin_name").distinct())
            if not coins.isEmpty():
                stored = (
                    self.series.read().join(coins, "coin_name", "semi").drop("point_no")
                )
                latest_points = get_latest_points(
                    deduplicate_by_price_key(stored.unionByName(incoming)), self.limit
                )
                self.series.upsert(latest_points, coins, load_id)

    def read(self) -> DataFrame:
        return self.series.read().select("coin_name", "point_no", "ts", "price_usd")
