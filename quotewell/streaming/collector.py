"""Collector job that converts landed snapshots into one keyed message per coin."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotewell.operators.joins import join_summary
from quotewell.plans.messages import TOPIC, TOPIC_PARTITIONS
from quotewell.plans.snapshots import to_messages
from quotewell.schemas import MESSAGES_SCHEMA
from quotewell.sources import files
from quotewell.sources.spans import Span
from quotewell.sources.tables import read_folder, stream_folder
from quotewell.streaming.job import StreamJob
from quotewell.workspace import checkpoint_dataframe

_POLL_KEY = ["snapshot_id"]


class Collector(StreamJob):
    """Publishes each poll's messages exactly once to a file-based topic at `<destination>/<topic>`.

    The optional `forward` callback receives each batch's new messages, for example to send them to a broker.
    """

    def __init__(
        self,
        spark: SparkSession,
        destination: str,
        topic: str = TOPIC,
        n_partitions: int = TOPIC_PARTITIONS,
        forward: Callable[[DataFrame], None] | None = None,
    ) -> None:
        super().__init__(spark, destination)
        self.topic = topic
        self.n_partitions = n_partitions
        self.forward = forward
        self.path = f"{destination}/{topic}"
        self.polls = self.keyed_table(
            f"{topic}.polls",
            "snapshot_id bigint, polled_at timestamp",
            _POLL_KEY,
            "polled_at",
        )

    def prepare(self) -> None:
        files.claim_table(self.spark, self.path)

    def apply(self, batch: DataFrame, load_id: str) -> None:
        """Publish a batch atomically to the append-only topic, deduplicating polls against a small table."""
        polls = checkpoint_dataframe(
            batch.select("snapshot_id", "polled_at").distinct()
        )
        span = Span.of(polls, "polled_at")
        if not span or not self.polls.insert(polls, load_id, span):
            return
        output_path = f"{self.path}/day={span.days[-1]}/load_id={load_id}"
        if not files.exists(self.spark, output_path):
            new_snapshots = join_summary(
                batch,
                self.polls.read_added(load_id, span).select(*_POLL_KEY),
                _POLL_KEY,
                "semi",
            )
            staging = files.ManagedFolder(self.spark, self.destination, "_draft-")
            files.write_parquet(
                to_messages(new_snapshots, self.topic, self.n_partitions),
                f"{staging.path}/messages",
            )
            staging.hand_over("messages", output_path)
            staging.remove()
        if self.forward:
            self.forward(read_folder(self.spark, output_path, MESSAGES_SCHEMA))

    def read(self) -> DataFrame:
        return read_folder(self.spark, self.path, MESSAGES_SCHEMA)

    def subscribe(self) -> DataFrame:
        """Return the published messages as a streaming DataFrame."""
        return stream_folder(self.spark, self.path, MESSAGES_SCHEMA)
