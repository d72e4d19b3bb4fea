"""Ingest jobs with monitoring output: batch previews and end-of-day reports."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewell.functions.times import DAY, EPOCH, HOUR, micros, utc_date
from quotewell.plans.analysis import (
    HORIZONS,
    get_latest_with_anchors,
    get_change_column_names,
    figures,
)
from quotewell.schemas import LOG_POSITION, column_names
from quotewell.sources.spans import Span
from quotewell.streaming.ingest import LOGGED_PRICES_SCHEMA, BatchReport, Ingest
from quotewell.streaming.job import StreamJob

_BATCH_METRICS_SCHEMA = (
    "n_records bigint, n_rejected bigint, first_ts timestamp, last_ts timestamp"
)


class BatchPreviews(StreamJob):
    """Ingests messages and stores the first prices, record counts and time range for each arrival period.

    A batch is assigned to the period of its maximum timestamp. Batches in the same period are merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        period: timedelta = 6 * HOUR,
        n_rows: int = 20,
    ) -> None:
        super().__init__(spark, destination)
        self.period, self.n_rows = period, n_rows
        self.ingest = Ingest(spark, destination)
        schema = f"batch_start timestamp, row_no int, {LOGGED_PRICES_SCHEMA}, {_BATCH_METRICS_SCHEMA}"
        self.previews = self.keyed_table(
            "previews", schema, ["batch_start", "row_no"], "batch_start"
        )

    def apply(self, batch: DataFrame, load_id: str) -> None:
        # Coalesce because Ingest caches the batch, which would otherwise keep every shuffle partition, however small.
        n_partitions = max(
            batch.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism
        )
        with self.ingest.storing(
            batch.distinct().coalesce(n_partitions), load_id
        ) as ingested:
            if ingested.report.n_read:
                start = (
                    ingested.report.arrived_at
                    - ingested.report.arrived_at % micros(self.period)
                )
                span = Span(((start, start + 1),))
                rows = self._previewed(
                    ingested.prices, ingested.report, self.previews.read(span)
                )
                self.previews.upsert(
                    rows.withColumn("batch_start", F.timestamp_micros(F.lit(start))),
                    load_id,
                    span,
                )

    def read(self) -> DataFrame:
        return self.previews.read().filter("row_no > 0").drop(*LOG_POSITION)

    def _previewed(
        self, prices: DataFrame, report: BatchReport, stored: DataFrame
    ) -> DataFrame:
        """Merge a batch into the preview. Row 0 holds only metrics, preserving them if a period has no valid record."""
        price_cols = column_names(LOGGED_PRICES_SCHEMA)
        metric_cols = column_names(_BATCH_METRICS_SCHEMA)
        first_rows = (
            stored.filter("row_no > 0")
            .select(*price_cols)
            .unionByName(prices)
            .orderBy(*LOG_POSITION)
            .limit(self.n_rows)
        )
        batch_metrics = (
            report.as_row(self.spark)
            .withColumnRenamed("n_read", "n_records")
            .select(*metric_cols)
        )
        aggs = zip((F.sum, F.sum, F.min, F.max), metric_cols)
        totals = (
            stored.filter("row_no = 0")
            .select(*metric_cols)
            .union(batch_metrics)
            .agg(*(fn(c).alias(c) for fn, c in aggs))
        )
        log_window = Window.orderBy(*LOG_POSITION)
        return totals.unionByName(first_rows, allowMissingColumns=True).select(
            (F.row_number().over(log_window) - 1).alias("row_no"),
            *price_cols,
            *(F.first(name).over(log_window).alias(name) for name in metric_cols),
        )


class DailyReports(StreamJob):
    """Ingests messages into a price table, then compacts it and stores the main report at the end of each day.

    A day is closed just before the first batch with a timestamp on a later day is written, or when
    `close_day` is called. The report reads the same table that ingest writes to.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        history: DataFrame | None = None,
        table: str | None = None,
    ) -> None:
        super().__init__(spark, destination)
        self.ingest = Ingest(spark, destination, history, table=table)
        price_fields = ", ".join(
            f"{name} double" for name in ("current_price", *get_change_column_names())
        )
        schema = f"day_start timestamp, coin_name string, n_rows bigint, latest_ts timestamp, {price_fields}"
        self.reports = self.keyed_table(
            "daily_reports", schema, ["day_start", "coin_name"], "day_start"
        )

    def prepare(self) -> None:
        self.ingest.prepare()

    def apply(self, batch: DataFrame, load_id: str) -> None:
        def close_day_on_rollover(max_ts: int) -> None:
            open_day = self.ingest.reports.last_day()
            if open_day is not None and max_ts // micros(DAY) > open_day:
                if not self.ingest.prices.has_finished(load_id):
                    self.close_day(EPOCH + open_day * DAY)

        with self.ingest.storing(batch, load_id, close_day_on_rollover):
            pass

    def close_day(self, day_start: datetime) -> None:
        """Compact the table and store a report of its current state under the given UTC day. Idempotent."""
        load_id = f"{day_start:%Y%m%d}-{self.ingest.prices.last_load()}"
        if self.reports.has_finished(load_id):
            return
        self.ingest.prices.compact()
        prices = self.ingest.read()
        start = micros(day_start - EPOCH)
        coin_stats = prices.groupBy("coin_name").agg(
            F.max("ts").alias("latest_ts"), F.count("*").alias("n_rows")
        )
        report = get_latest_with_anchors(prices, HORIZONS, latest=coin_stats).select(
            "*", *figures(HORIZONS)
        )
        self.reports.upsert(
            report.withColumn("day_start", F.lit(day_start)),
            load_id,
            Span(((start, start + 1),)),
        )

    def read(self) -> DataFrame:
        return (
            self.reports.read()
            .select(utc_date("day_start").alias("arrival_date"), "*")
            .drop("day_start")
        )
