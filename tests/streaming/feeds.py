"""Helpers for feeding rows to a streaming job in batches, including late-arriving data."""

import random
from collections.abc import Callable, Iterable
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quotewell.sources.tables import stream_folder
from quotewell.streaming.job import StreamJob
from tests.builders import make_arrow_table


class Feed:
    """A streaming source directory that receives one Parquet file per batch."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema
        folder.mkdir()

    def land(self, rows: Iterable[tuple]) -> DataFrame:
        """Write the rows to a new file and return a streaming DataFrame over the whole directory."""
        file_index = len(list(self.folder.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"part-{file_index}.parquet",
        )
        return stream_folder(self.spark, str(self.folder), self.schema)

    def deliver(
        self, batches: Iterable[list[tuple]], job_factory: Callable[[], StreamJob]
    ) -> DataFrame:
        """Restart the job for each batch and return the final result."""
        return [job_factory().catch_up(self.land(rows)) for rows in batches][-1]


def split_with_late_arrivals(rows: list[tuple], seed: int = 0) -> list[list[tuple]]:
    """Split rows into two batches by event time, holding back a random ~5% for a third, late batch."""
    rng = random.Random(seed)
    sorted_rows = sorted(
        rows,
        key=lambda row: next(value for value in row if isinstance(value, datetime)),
    )
    batches = [[], [], []]
    for index, row in enumerate(sorted_rows):
        batches[2 if rng.random() < 0.05 else 2 * index // len(rows)].append(row)
    return batches
