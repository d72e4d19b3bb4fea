"""Base class for streaming jobs, providing checkpointing, triggers and a unique load ID per micro-batch."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quotewell.functions.times import POLL_INTERVAL, micros
from quotewell.sources import files
from quotewell.sources.keyed_table import KeyedTable
from quotewell.sources.state_table import StateTable

AVAILABLE_NOW = "available-now"
Trigger = timedelta | Literal["available-now"]

# Load ID used to seed a job's tables with historical data.
SEED = "seed"


class StreamJob(ABC):
    """Keeps the tables under `destination` up to date from a stream."""

    def __init__(self, spark: SparkSession, destination: str) -> None:
        self.spark = spark
        self.destination = destination

    @abstractmethod
    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Apply one micro-batch to the tables. Must be idempotent for a given `load_id`."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def prepare(self) -> None:
        """Run any setup required before the first batch. Called on every start."""

    def start(
        self,
        source: DataFrame,
        checkpoint_dir: str | None = None,
        trigger: Trigger = POLL_INTERVAL,
    ) -> StreamingQuery:
        """Start the job or resume it from `checkpoint_dir`, which defaults to `<destination>/progress`.

        A failed batch stops the query and remains uncommitted, so it is retried on the next start.
        """
        checkpoint_dir = checkpoint_dir or f"{self.destination}/progress"
        self.prepare()
        stream_id = self._stream_id(checkpoint_dir)
        writer = source.writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(batch, f"{stream_id}-{batch_id:010d}")
        )
        if trigger == AVAILABLE_NOW:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{micros(trigger)} microseconds")
        return writer.option("checkpointLocation", checkpoint_dir).start()

    def catch_up(
        self, source: DataFrame, checkpoint_dir: str | None = None
    ) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(source, checkpoint_dir, AVAILABLE_NOW).awaitTermination()
        return self.read()

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], time_col: str = "ts"
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.destination}/{name}", schema, key, time_col
        )

    def state_table(self, name: str, schema: str) -> StateTable:
        return StateTable(self.spark, f"{self.destination}/{name}", schema)

    def _stream_id(self, checkpoint_dir: str) -> str:
        """Get or create a unique ID for the checkpoint, since batch IDs restart with each new checkpoint."""
        folder = f"{checkpoint_dir}/stream-id"
        if not files.list_folder(self.spark, folder):
            files.make_folder(self.spark, f"{folder}/{uuid.uuid4().hex[:12]}")
        return files.list_folder(self.spark, folder)[0]
