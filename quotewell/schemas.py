"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PRICES_SCHEMA = "ts timestamp, coin_name string, price_usd double"
PRICE_KEY = ("ts", "coin_name")

MESSAGES_SCHEMA = (
    "msg_key binary, msg_value binary, topic string, msg_partition int, msg_offset bigint, "
    "ts timestamp, ts_type int"
)
LOG_POSITION = ("msg_partition", "msg_offset")

SNAPSHOTS_SCHEMA = (
    "snapshot_id bigint, collector_id bigint, polled_at timestamp, currencies string, "
    "http_status int, body string"
)

TRACKED_COINS_SCHEMA = "collector_id bigint, list_pos bigint, coin_name string"

DELIVERIES_SCHEMA = f"batch_id bigint, attempt int, {PRICES_SCHEMA}"

REQUESTS_SCHEMA = "request_id bigint, requested_at timestamp, endpoint string, coin_name string, limit_text string"

SESSIONS_SCHEMA = "session_id bigint, coin_name string, opened_at timestamp, closed_at timestamp, viewer_zone string"

TABLE_SCHEMAS = {
    "price_history": PRICES_SCHEMA,
    "price_messages": MESSAGES_SCHEMA,
    "price_snapshots": SNAPSHOTS_SCHEMA,
    "tracked_coins": TRACKED_COINS_SCHEMA,
    "sink_batches": DELIVERIES_SCHEMA,
    "api_requests": REQUESTS_SCHEMA,
    "live_sessions": SESSIONS_SCHEMA,
}


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty, so joins with it are optimized away."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Only simple column types are supported."""
    return [column.split()[0] for column in schema.split(",")]
