"""Event-time window aggregations that are updated by late data, with no limit on lateness."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewell.functions.bits import bit_mask, word_index
from quotewell.functions.prices import filter_valid_prices
from quotewell.functions.times import (
    HOUR,
    MINUTE,
    micros,
    period_index,
    period_start,
    shift_timestamp,
)
from quotewell.operators.joins import join_summary
from quotewell.plans.messages import validate_messages
from quotewell.plans.periods import build_candles
from quotewell.sources.spans import Span
from quotewell.streaming.ingest import Ingest
from quotewell.streaming.job import StreamJob
from quotewell.workspace import checkpoint_dataframe


class Candles(StreamJob):
    """Ingests messages and rebuilds the candles affected by each batch from the price table."""

    def __init__(
        self, spark: SparkSession, destination: str, length: timedelta = MINUTE
    ) -> None:
        super().__init__(spark, destination)
        self.length = length
        self.ingest = Ingest(spark, destination)
        self.candles = self.keyed_table(
            "candles",
            "coin_name string, period_start timestamp, open_price double, high_price double, "
            "low_price double, close_price double, n_quotes bigint",
            ["coin_name", "period_start"],
            "period_start",
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with self.ingest.storing(batch, load_id) as ingested:
            if not ingested.span:
                return
            join_keys = list(self.candles.key)
            span = ingested.span.widened(self.length, self.length)
            period = period_start("ts", self.length).alias("period_start")
            affected_keys = ingested.prices.select("coin_name", period).distinct()
            prices = join_summary(
                self.ingest.prices.read(span).select("*", period),
                affected_keys,
                join_keys,
                "semi",
            )
            # A correction can remove a candle's only valid price.
            rebuilt = affected_keys.join(
                build_candles(prices, self.length), join_keys, "left"
            )
            self.candles.upsert(rebuilt, load_id, span, remove=F.isnull("n_quotes"))

    def read(self) -> DataFrame:
        return self.candles.read()


class SlidingAverage(StreamJob):
    """Maintains each coin's mean price per sliding window. Assumes exactly-once delivery of price rows."""

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        length: timedelta = HOUR,
        slide: timedelta = 15 * MINUTE,
    ) -> None:
        super().__init__(spark, destination)
        if length % slide:
            raise ValueError(f"the slide {slide} must divide the length {length}")
        self.length, self.slide = length, slide
        self.windows = self.keyed_table(
            "windows",
            "coin_name string, window_start timestamp, n_quotes bigint, mean_price double",
            ["coin_name", "window_start"],
            "window_start",
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        # Pre-aggregate per slide so that only partial sums, not raw prices, are copied into overlapping windows.
        panes = (
            filter_valid_prices(batch)
            .groupBy("coin_name", period_start("ts", self.slide).alias("pane"))
            .agg(F.count("*").alias("n_quotes"), F.sum("price_usd").alias("total"))
        )
        window = F.window(
            "pane",
            f"{micros(self.length)} microseconds",
            f"{micros(self.slide)} microseconds",
        )
        batch_aggregates = checkpoint_dataframe(
            panes.groupBy("coin_name", window["start"].alias("window_start")).agg(
                F.sum("n_quotes").alias("n_quotes"),
                (F.sum("total") / F.sum("n_quotes")).alias("mean_price"),
            )
        )
        if span := Span.of(batch_aggregates, "window_start"):
            self.windows.upsert(batch_aggregates, load_id, span, self._pooled)

    def read(self) -> DataFrame:
        return self.windows.read()

    @staticmethod
    def _pooled(old: Column, new: Column) -> Column:
        count = old.n_quotes + new.n_quotes
        total = old.n_quotes * old.mean_price + new.n_quotes * new.mean_price
        return F.struct(count.alias("n_quotes"), (total / count).alias("mean_price"))


class FeedSpells(StreamJob):
    """Ingests messages and sessionizes each coin's quotes, splitting on gaps longer than `max_pause`."""

    def __init__(
        self, spark: SparkSession, destination: str, max_pause: timedelta = 30 * MINUTE
    ) -> None:
        super().__init__(spark, destination)
        self.max_pause = max_pause
        self.ingest = Ingest(spark, destination)
        schema = (
            "coin_name string, first_ts timestamp, last_ts timestamp, n_quotes bigint"
        )
        # Partition by end time so that the sessions a batch can extend or merge are the table's newest rows.
        self.spells = self.keyed_table(
            "spells", schema, ["coin_name", "last_ts"], "last_ts"
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with self.ingest.storing(batch, load_id) as ingested:
            if not ingested.span or self.spells.has_finished(load_id):
                return
        # Quotes in the same `max_pause` period always share a session, so pre-aggregating bounds the rows per coin.
        partial_sessions = checkpoint_dataframe(
            self.ingest.prices.read_added(load_id, ingested.span)
            .groupBy("coin_name", period_index("ts", self.max_pause).alias("period"))
            .agg(
                F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"),
                F.count("*").alias("n_quotes"),
            )
            .drop("period")
        )
        span = Span.since(ingested.report.first_ts - micros(self.max_pause))
        cutoffs = partial_sessions.groupBy("coin_name").agg(
            shift_timestamp(F.min("first_ts"), -self.max_pause).alias("reach")
        )
        existing = (
            self.spells.read(span)
            .join(cutoffs, "coin_name")
            .filter("last_ts >= reach")
            .drop("reach")
        )
        merged = self._joined(existing.unionByName(partial_sessions))
        changes = merged.join(
            existing.select(*self.spells.key), list(self.spells.key), "full"
        )
        self.spells.upsert(changes, load_id, span, remove=F.isnull("n_quotes"))

    def read(self) -> DataFrame:
        return self.spells.read()

    def _joined(self, sessions: DataFrame) -> DataFrame:
        window = Window.partitionBy("coin_name").orderBy("first_ts")
        max_previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        starts_session = F.when(
            F.col("first_ts") <= shift_timestamp(max_previous_end, self.max_pause), 0
        ).otherwise(1)
        return (
            sessions.withColumn(
                "spell",
                F.sum(starts_session).over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .groupBy("coin_name", "spell")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_quotes").alias("n_quotes"),
            )
            .drop("spell")
        )


class IngestHealth(StreamJob):
    """Counts deliveries, distinct records and rejected records per log partition and window.

    Seen offsets are stored in bitmaps, which gives exact deduplication of redeliveries at one bit per record.
    """

    def __init__(
        self, spark: SparkSession, destination: str, length: timedelta = 10 * MINUTE
    ) -> None:
        super().__init__(spark, destination)
        self.length = length
        key_schema = "msg_partition int, window_start timestamp"
        key = ["msg_partition", "window_start"]
        self.seen = self.keyed_table(
            "seen_offsets",
            f"{key_schema}, word bigint, n_delivered bigint, records bigint, rejects bigint",
            [*key, "word"],
            "window_start",
        )
        self.counts = self.keyed_table(
            "counts",
            f"{key_schema}, n_delivered bigint, n_records bigint, n_rejected bigint",
            key,
            "window_start",
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        offset = F.col("msg_offset")
        window_start = period_start("ts", self.length).alias("window_start")
        bitmaps = checkpoint_dataframe(
            validate_messages(batch)
            .groupBy("msg_partition", window_start, word_index(offset).alias("word"))
            .agg(
                F.count("*").alias("n_delivered"),
                F.bit_or(bit_mask(offset)).alias("records"),
                F.bit_or(
                    F.when(F.isnotnull("reason"), bit_mask(offset)).otherwise(0)
                ).alias("rejects"),
            )
        )
        span = Span.of(bitmaps, "window_start")
        if not span:
            return
        self.seen.upsert(bitmaps, load_id, span, self._united)
        counts = (
            self.seen.read(span)
            .groupBy(*self.counts.key)
            .agg(
                F.sum("n_delivered").alias("n_delivered"),
                F.sum(F.bit_count("records")).alias("n_records"),
                F.sum(F.bit_count("rejects")).alias("n_rejected"),
            )
        )
        self.counts.upsert(counts, load_id, span)

    def read(self) -> DataFrame:
        return self.counts.read()

    @staticmethod
    def _united(old: Column, new: Column) -> Column:
        return F.struct(
            (old.n_delivered + new.n_delivered).alias("n_delivered"),
            old.records.bitwiseOR(new.records).alias("records"),
            old.rejects.bitwiseOR(new.rejects).alias("rejects"),
        )
