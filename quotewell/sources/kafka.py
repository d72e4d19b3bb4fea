"""Kafka source and sink for the message log. Requires the spark-sql-kafka package on the classpath."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps Kafka connector column names to message schema column names.
_COLUMN_MAPPING = {
    "key": "msg_key",
    "value": "msg_value",
    "topic": "topic",
    "partition": "msg_partition",
    "offset": "msg_offset",
    "timestamp": "ts",
    "timestampType": "ts_type",
}


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    records_per_batch: int = 100_000_000,
) -> DataFrame:
    """Subscribe to `topic` from its `earliest` or `latest` offsets. A checkpoint overrides `starting_offsets`."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": records_per_batch,
        # Allow multiple tasks to read a hot partition in parallel.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return from_records(spark.readStream.format("kafka").options(**options).load())


def send(messages: DataFrame, servers: str) -> None:
    """Publish a batch of messages with at-least-once delivery. Retried messages are deduplicated on ingest."""
    to_records(messages).write.format("kafka").option(
        "kafka.bootstrap.servers", servers
    ).save()


def from_records(records: DataFrame) -> DataFrame:
    return records.select(
        *(
            F.col(kafka_col).alias(message_col)
            for kafka_col, message_col in _COLUMN_MAPPING.items()
        )
    )


def to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Kafka assigns partitions and offsets, keeping each key in one partition."""
    return messages.select(
        *(
            F.col(_COLUMN_MAPPING[name]).alias(name)
            for name in ("key", "value", "topic", "timestamp")
        )
    )
