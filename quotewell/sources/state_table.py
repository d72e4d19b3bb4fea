"""A versioned Parquet table with a few rows per coin, rewritten on every micro-batch.

Nearly every batch updates nearly every coin, so a full rewrite costs no more than an incremental update.
A version becomes visible only once complete, so readers and restarted jobs never see a partial write.
"""

import re
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.schemas import column_names, empty_table
from quotewell.sources import files

# Retain superseded versions for this many batches, since readers may still be using them.
_KEPT_VERSIONS = 8


class StateTable:
    """A table of `schema` with one folder per version. Loads, such as micro-batches, are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._written: deque[files.ManagedFolder] = deque()

    def read(self) -> DataFrame:
        return self._current().drop("is_changed")

    def read_changed(self) -> DataFrame:
        """Return the rows upserted by the last load, so subscribers can fetch only the changes."""
        return self._current().filter("is_changed").drop("is_changed")

    def last_load(self) -> str | None:
        latest_folder = files.find_latest_complete_folder(self.spark, self.path)
        return latest_folder and latest_folder.split(".")[1]

    def initialize(self, rows: DataFrame, load_id: str) -> None:
        """Write the initial version if none exists."""
        if self.last_load() is None:
            self._publish(self._flagged(rows, True), load_id)

    def upsert(self, rows: DataFrame, coins: DataFrame, load_id: str) -> None:
        """Replace all stored rows for `coins` with `rows`. `coins` must be unique by `coin_name`."""
        if self.last_load() != load_id:
            unchanged = self.read().join(coins, "coin_name", "anti")
            self._publish(
                self._flagged(rows, True).unionByName(self._flagged(unchanged, False)),
                load_id,
            )

    def _publish(self, rows: DataFrame, load_id: str) -> None:
        latest_folder = files.find_latest_complete_folder(self.spark, self.path)
        version_number = int(latest_folder.split(".")[0]) + 1 if latest_folder else 0
        version = files.ManagedFolder(
            self.spark, self.path, f"{version_number:012d}.{load_id}."
        )
        files.write_parquet(rows, version.path)
        version.mark_complete()
        self._written.append(version)
        if len(self._written) > _KEPT_VERSIONS:
            self._written.popleft().remove()

    def _current(self) -> DataFrame:
        latest_folder = files.find_latest_complete_folder(self.spark, self.path)
        schema = f"{self.schema}, is_changed boolean"
        if latest_folder is None:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{latest_folder}")

    def _flagged(self, rows: DataFrame, is_changed: bool) -> DataFrame:
        return rows.select(
            *column_names(self.schema), F.lit(is_changed).alias("is_changed")
        )


def list_superseded_versions(spark: SparkSession, path: str) -> list[str]:
    """Return a state table's non-current version folders, or an empty list if `path` is not a state table."""
    names = [
        name
        for name in files.list_folder(spark, path)
        if re.fullmatch(r"\d{12}\.[^.]+\.[0-9a-f]{32}", name)
    ]
    latest_folder = names and files.find_latest_complete_folder(spark, path)
    return [f"{path}/{name}" for name in names if name != latest_folder]
