"""Ingest job that loads raw messages into a keyed price table and quarantines invalid records."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import period_index
from quotewell.plans.messages import (
    select_valid_records,
    deduplicate_by_price_key,
    validate_messages,
    rejected,
)
from quotewell.schemas import LOG_POSITION, PRICE_KEY, PRICES_SCHEMA
from quotewell.sources.keyed_table import KeyedTable
from quotewell.sources.spans import STEP, Span
from quotewell.sources.state_table import StateTable
from quotewell.streaming.job import SEED, StreamJob
from quotewell.streaming.received import PriceBatch
from quotewell.workspace import cached

log = logging.getLogger(__name__)

LOGGED_PRICES_SCHEMA = f"{PRICES_SCHEMA}, msg_partition int, msg_offset bigint"
QUARANTINE_SCHEMA = "msg_partition int, msg_offset bigint, ts timestamp, msg_key binary, msg_value binary, reason string"
REPORTS_SCHEMA = (
    "load_id string, n_read bigint, n_stored bigint, n_rejected bigint, "
    "first_ts timestamp, last_ts timestamp, arrived_at timestamp"
)


class BatchReport(NamedTuple):
    """Batch metrics: read, inserted and rejected counts, time range of valid records, and overall max timestamp."""

    load_id: str
    n_read: int
    n_stored: int
    n_rejected: int
    first_ts: int | None
    last_ts: int | None
    arrived_at: int | None

    def as_row(self, spark: SparkSession) -> DataFrame:
        counts, timestamps = (
            [F.lit(value).cast("long") for value in values]
            for values in (self[1:4], self[4:])
        )
        row = spark.range(1, numPartitions=1).select(
            F.lit(self.load_id), *counts, *map(F.timestamp_micros, timestamps)
        )
        return row.toDF(*self._fields)


@dataclass(frozen=True)
class StoredBatch(PriceBatch):
    report: BatchReport


class Ingest(StreamJob):
    """Stores one price per (ts, coin_name), keeping the lowest log position regardless of arrival order.

    The table is seeded from `history`, if given. Seed rows have no log position and are never updated.
    The optional `forward` callback receives each batch's new prices, for example to append them to a database.
    The table is stored under `destination` unless `table` gives another path, such as the one reports read from.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        history: DataFrame | None = None,
        forward: Callable[[DataFrame], None] | None = None,
        table: str | None = None,
    ) -> None:
        super().__init__(spark, destination)
        self.history, self.forward = history, forward
        self.prices = KeyedTable(
            spark,
            table or f"{destination}/prices",
            LOGGED_PRICES_SCHEMA,
            PRICE_KEY,
            null_keys=False,
        )
        self.quarantine = self.keyed_table(
            "quarantine", QUARANTINE_SCHEMA, [*LOG_POSITION, "msg_key"]
        )
        self.reports = self.keyed_table(
            "reports", REPORTS_SCHEMA, ["load_id"], "arrived_at"
        )

    def prepare(self) -> None:
        if self.history is not None and not self.prices.has_finished(SEED):
            null_position = {
                "msg_partition": F.lit(None).cast("int"),
                "msg_offset": F.lit(None).cast("long"),
            }
            # Pass the row count so a large history is written as full-size files that need no compaction.
            self.prices.insert(
                self.history.withColumns(null_position),
                SEED,
                n_rows=self.history.count(),
            )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        with self.storing(batch, load_id):
            pass

    @contextmanager
    def storing(
        self,
        batch: DataFrame,
        load_id: str,
        pre_write_hook: Callable[[int], None] | None = None,
    ) -> Iterator[StoredBatch]:
        """Store a batch and yield it with its decoded prices still cached for a downstream job.

        For non-empty batches, `pre_write_hook` is called with the maximum timestamp in epoch microseconds.
        """
        is_invalid = F.isnotnull("reason")
        ts_micros = F.unix_micros("ts")
        raw_if_invalid = {
            name: F.when(is_invalid, F.col(name)) for name in ("msg_key", "msg_value")
        }
        with cached(validate_messages(batch).withColumns(raw_if_invalid)) as records:
            buckets = (
                records.groupBy(
                    is_invalid.alias("invalid"),
                    period_index("ts", STEP).alias("number"),
                )
                .agg(
                    F.count("*").alias("n"),
                    F.min(ts_micros).alias("first"),
                    F.max(ts_micros).alias("last"),
                )
                .collect()
            )
            arrived_at = max((bucket.last for bucket in buckets), default=None)
            if pre_write_hook and buckets:
                pre_write_hook(arrived_at)
            valid_buckets, invalid_buckets = (
                [bucket for bucket in buckets if bucket.invalid == flag]
                for flag in (False, True)
            )
            prices, span, n_stored = (
                select_valid_records(records),
                Span.of_steps(bucket.number for bucket in valid_buckets),
                0,
            )
            if n_rejected := sum(bucket.n for bucket in invalid_buckets):
                self.quarantine.insert(
                    rejected(records),
                    load_id,
                    Span.of_steps(bucket.number for bucket in invalid_buckets),
                    n_rejected,
                )
            if valid_buckets:
                n_stored = self.prices.upsert(
                    deduplicate_by_price_key(prices),
                    load_id,
                    span,
                    _resolve_by_lowest_position,
                )
                if self.forward:
                    self.forward(
                        self.prices.read_added(load_id, span).drop(*LOG_POSITION)
                    )
            report = BatchReport(
                load_id,
                sum(bucket.n for bucket in buckets),
                n_stored,
                n_rejected,
                min((bucket.first for bucket in valid_buckets), default=None),
                max((bucket.last for bucket in valid_buckets), default=None),
                arrived_at,
            )
            if buckets:
                log.info("ingested %s", report)
                self.reports.insert(
                    report.as_row(self.spark), load_id, Span(), n_rows=1
                )
            yield StoredBatch(prices, span, report)

    def read(self) -> DataFrame:
        return self.prices.read().drop(*LOG_POSITION)

    def read_with_origin(self) -> DataFrame:
        """Return the prices with an `origin` column: `stored` for history rows, `ingested` for streamed rows."""
        origin = F.when(F.isnull("msg_offset"), "stored").otherwise("ingested")
        return self.prices.read().withColumn("origin", origin).drop(*LOG_POSITION)

    def read_reports(self) -> DataFrame:
        """Return one row of `BatchReport` metrics per batch."""
        return self.reports.read()


def apply_starting_offsets(
    messages: DataFrame,
    backlog: DataFrame,
    start: str,
    checkpoint_dir: str,
    now: Column | None = None,
) -> DataFrame:
    """Filter the `messages` stream to start from the `earliest` or `latest` offsets of the log.

    `backlog` is a batch read of the same log. If `now` is given, `latest` starts each partition at its first
    record after that time, if any. Offsets are saved in `checkpoint_dir` on the first run and reused on restart.
    """
    if start == "earliest":
        return messages
    if start != "latest":
        raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
    offsets_table = StateTable(
        backlog.sparkSession,
        f"{checkpoint_dir}/start",
        "msg_partition int, start_offset bigint",
    )
    is_new = F.lit(False) if now is None else F.col("ts") > now
    start_offset = F.coalesce(
        F.min(F.when(is_new, F.col("msg_offset"))), F.max("msg_offset") + 1
    )
    offsets_table.initialize(
        backlog.groupBy("msg_partition").agg(start_offset.alias("start_offset")), SEED
    )
    return (
        messages.join(offsets_table.read(), "msg_partition", "left")
        .filter("start_offset IS NULL OR msg_offset >= start_offset")
        .select(*messages.columns)
    )


def _resolve_by_lowest_position(stored: Column, incoming: Column) -> Column:
    # Nulls sort first in struct comparisons, so history rows (null log position) are never overwritten.
    incoming_position, stored_position = (
        F.struct(*(side[name].alias(name) for name in LOG_POSITION))
        for side in (incoming, stored)
    )
    return F.when(incoming_position < stored_position, incoming).otherwise(stored)
