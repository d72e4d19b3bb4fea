"""Encoding, decoding and validation of keyed JSON price messages, shared by batch and streaming jobs."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.arrays import prevent_inlining
from quotewell.functions.payloads import members, number_member
from quotewell.functions.prices import filter_finite_prices, is_finite
from quotewell.schemas import LOG_POSITION, PRICE_KEY

# Default topic that collectors publish to, and its partition count.
TOPIC = "crypto_prices"
TOPIC_PARTITIONS = 8

# The record timestamp is set by the producer, not the broker.
_TIMESTAMP_TYPE_CREATE_TIME = 0


def validate_messages(messages: DataFrame, currency: str = "usd") -> DataFrame:
    """Add `coin_name`, `price` and a rejection `reason`, which is null for valid records."""
    coin, price, reason = _build_validation_columns(currency)
    return messages.select(
        "*", coin.alias("coin_name"), price.alias("price")
    ).withColumn("reason", reason)


@cache
def _build_validation_columns(currency: str) -> tuple[Column, Column, Column]:
    """Build the validation expressions. Cached because they are slow to build and needed in every micro-batch."""
    payload = F.try_validate_utf8(F.col("msg_value").cast("string"))
    coin = F.try_validate_utf8(F.col("msg_key").cast("string"))
    price = prevent_inlining(number_member(payload, currency))
    reason = (
        F.when(F.isnull("coin_name"), "bad_key")
        .when(is_finite(F.col("price")), None)
        .when(F.isnotnull("price"), "not_finite")
        .when(F.coalesce(F.octet_length("msg_value"), F.lit(0)) == 0, "no_value")
        .when(members(payload).isNull(), "malformed")
        .otherwise("no_price")
    )
    return coin, price, reason


def select_valid_records(validated_messages: DataFrame) -> DataFrame:
    """Return the log position, price key and price of each valid record."""
    valid_records = validated_messages.filter(
        F.isnotnull("coin_name") & is_finite(F.col("price"))
    )
    return valid_records.select(
        *LOG_POSITION, *PRICE_KEY, F.col("price").alias("price_usd")
    )


def rejected(validated_messages: DataFrame) -> DataFrame:
    """Return the distinct invalid records with their raw bytes and rejection reason."""
    invalid_records = validated_messages.filter("reason IS NOT NULL")
    return invalid_records.select(
        *LOG_POSITION, "ts", "msg_key", "msg_value", "reason"
    ).distinct()


def decode(messages: DataFrame) -> DataFrame:
    """Decode each valid record into a USD price row, without deduplicating."""
    return select_valid_records(validate_messages(messages))


def deduplicate_by_price_key(decoded: DataFrame) -> DataFrame:
    """Deduplicate on (ts, coin_name), keeping the record with the lowest log position."""
    first_record = F.min(F.struct(*LOG_POSITION, "price_usd")).alias("first")
    return decoded.groupBy(*PRICE_KEY).agg(first_record).select(*PRICE_KEY, "first.*")


def extract_currency_prices(messages: DataFrame, currency: str) -> DataFrame:
    """Build a deduplicated price table from the records that have a price in `currency`."""
    return deduplicate_by_price_key(
        select_valid_records(validate_messages(messages, currency))
    ).select(
        *PRICE_KEY, F.lit(currency).alias("currency"), F.col("price_usd").alias("price")
    )


def build_message_columns(
    coin: Column, value: Column, ts: Column, topic: str, n_partitions: int
) -> list[Column]:
    """Build all message columns except the offset. Messages are hash-partitioned by coin."""
    key = coin.cast("binary")
    return [
        key.alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        F.lit(topic).alias("topic"),
        F.pmod(F.hash(key), F.lit(n_partitions)).alias("msg_partition"),
        ts.alias("ts"),
        F.lit(_TIMESTAMP_TYPE_CREATE_TIME).alias("ts_type"),
    ]


def encode(
    prices: DataFrame, topic: str = TOPIC, n_partitions: int = TOPIC_PARTITIONS
) -> DataFrame:
    """Losslessly encode each finite price as a message, using its timestamp in epoch microseconds as the offset."""
    value = F.concat(F.lit('{"usd":'), F.col("price_usd").cast("string"), F.lit("}"))
    return filter_finite_prices(prices).select(
        *build_message_columns(
            F.col("coin_name"), value, F.col("ts"), topic, n_partitions
        ),
        F.unix_micros("ts").alias("msg_offset"),
    )
