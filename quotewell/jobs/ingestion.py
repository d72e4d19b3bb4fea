"""Jobs that ingest price messages, republish stored prices and audit the message log."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import DAY, EPOCH, HOUR, shift_timestamp
from quotewell.operators.extent import time_extent
from quotewell.plans import log_audit, messages
from quotewell.schemas import LOG_POSITION, MESSAGES_SCHEMA
from quotewell.sources.tables import read_prices, read_table, stream_table
from quotewell.streaming.ingest import QUARANTINE_SCHEMA, Ingest, apply_starting_offsets
from quotewell.streaming.oversight import BatchPreviews, DailyReports
from quotewell.streaming.replay import replay
from quotewell.workspace import resolve_output_dir


def ingest_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the full message log into a keyed price table, quarantining invalid records."""
    ingest = Ingest(spark, resolve_output_dir(spark, "ingest", output))
    return ingest.catch_up(stream_table(spark, data_dir, "price_messages"))


def ingest_into_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the message log into a copy of the price history, inserting only new keys."""
    ingest = Ingest(
        spark,
        resolve_output_dir(spark, "ingest", output),
        history=read_prices(spark, data_dir),
    )
    ingest.catch_up(stream_table(spark, data_dir, "price_messages"))
    return ingest.read_with_origin()


def ingest_from_latest(
    spark: SparkSession,
    data_dir: str,
    start: str = "latest",
    started_ago: timedelta = DAY,
    output: str | None = None,
) -> DataFrame:
    """Ingest without the backlog, simulating a consumer that started `started_ago` before the latest record."""
    output_dir = resolve_output_dir(spark, "ingest", output)
    log_df = _read_message_log(spark, data_dir)
    progress_dir = f"{output_dir}/progress"
    started_at = shift_timestamp(time_extent(log_df).last, -started_ago)
    source_df = apply_starting_offsets(
        stream_table(spark, data_dir, "price_messages"),
        log_df,
        start,
        progress_dir,
        started_at,
    )
    return Ingest(spark, output_dir).catch_up(source_df, progress_dir)


def ingest_batch_preview(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 6 * HOUR,
    output: str | None = None,
) -> DataFrame:
    """Replay the log in micro-batches by arrival, and preview each batch's first prices, counts and timestamps."""
    job = BatchPreviews(spark, resolve_output_dir(spark, "ingest", output), period)
    for _ in replay(_read_message_log(spark, data_dir), job, period):
        pass
    return job.read()


def ingest_while_reporting(
    spark: SparkSession,
    data_dir: str,
    period: timedelta = 8 * HOUR,
    output: str | None = None,
) -> DataFrame:
    """Replay the log into a copy of the price history, and report on that table at the end of each day."""
    if DAY % period:
        raise ValueError(f"the period {period} must divide a day")
    job = DailyReports(
        spark, resolve_output_dir(spark, "ingest", output), read_prices(spark, data_dir)
    )
    for start, next_start in replay(_read_message_log(spark, data_dir), job, period):
        if next_start is None or next_start.date() != start.date():
            job.close_day(start - (start - EPOCH) % DAY)
    return job.read()


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch-decode the stored log with the same rules as the stream, returning one price row per valid record."""
    return messages.decode(_read_message_log(spark, data_dir))


def message_decode_currency(
    spark: SparkSession, data_dir: str, currency: str = "eur"
) -> DataFrame:
    """Build a price table in another currency from the quotes that USD ingestion ignores."""
    return messages.extract_currency_prices(
        _read_message_log(spark, data_dir), currency
    )


def message_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write invalid records to a quarantine table, and list them with their rejection reasons."""
    output_dir = resolve_output_dir(spark, "quarantine", output)
    messages.rejected(
        messages.validate_messages(_read_message_log(spark, data_dir))
    ).write.parquet(output_dir)
    quarantine_df = spark.read.schema(QUARANTINE_SCHEMA).parquet(output_dir)
    return quarantine_df.selectExpr(
        *LOG_POSITION, "ts", "reason", "bigint(octet_length(msg_value)) AS value_bytes"
    )


def message_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the log that would fail a plain append, and the price retained for each."""
    return log_audit.find_key_conflicts(_read_message_log(spark, data_dir))


def history_republish(
    spark: SparkSession,
    data_dir: str,
    topic: str = messages.TOPIC,
    output: str | None = None,
) -> DataFrame:
    """Backfill a topic from the price history, and decode the written messages as a round-trip check."""
    output_dir = resolve_output_dir(spark, "republished", output)
    messages.encode(read_prices(spark, data_dir), topic).write.parquet(output_dir)
    return messages.validate_messages(
        spark.read.schema(MESSAGES_SCHEMA).parquet(output_dir)
    ).select(
        "ts",
        F.hex("msg_key").alias("key_hex"),
        F.col("msg_value").cast("string").alias("value_text"),
        F.col("price").alias("price_usd"),
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the log with the price table, returning prices that differ or are missing from either side."""
    return log_audit.reconcile(
        _read_message_log(spark, data_dir), read_prices(spark, data_dir)
    )


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each log partition, with the timestamps before and after each gap."""
    return log_audit.find_missing_offsets(_read_message_log(spark, data_dir))


def message_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event-time lateness per log partition, which indicates how long a result may still change."""
    return log_audit.compute_lateness(_read_message_log(spark, data_dir))


def _read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_messages")
