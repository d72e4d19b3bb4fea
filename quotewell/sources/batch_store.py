"""Micro-batch storage partitioned by batch ID, so a retry overwrites the failed attempt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotewell.operators.joins import join_summary
from quotewell.schemas import PRICES_SCHEMA, column_names, empty_table
from quotewell.sources import files
from quotewell.sources.tables import read_folder

_SCHEMA = f"batch_id bigint, {PRICES_SCHEMA}"


@dataclass(frozen=True)
class BatchStore:
    """A price table partitioned by `batch_id`."""

    spark: SparkSession
    path: str

    def write_batch(self, prices: DataFrame, batch_id: int) -> None:
        """Write one delivery of a batch. This method can be passed directly to `foreachBatch`.

        The batch's partition is overwritten, so even an empty delivery clears a failed attempt.
        """
        files.claim_table(self.spark, self.path)
        rebalanced = prices.select(*column_names(PRICES_SCHEMA)).hint("rebalance")
        files.write_parquet(
            rebalanced, f"{self.path}/batch_id={int(batch_id)}", replace=True
        )

    def write(self, batches: DataFrame) -> None:
        """Overwrite the partition of each batch that has rows in `batches`."""
        files.claim_table(self.spark, self.path)
        # Rebalancing writes a small batch as one file and splits a large one by size, even if its rows are identical.
        rebalanced = batches.select(*column_names(_SCHEMA)).hint(
            "rebalance", "batch_id"
        )
        files.write_parquet(rebalanced, self.path, ["batch_id"], replace=True)

    def replay(self, deliveries: DataFrame) -> None:
        """Write all deliveries in ascending attempt order within each batch.

        Batches are independent, so all first attempts are written together, then all second attempts,
        and so on. The number of writes equals the maximum number of attempts for any batch.
        """
        attempt_rank = F.row_number().over(
            Window.partitionBy("batch_id").orderBy("attempt")
        )
        ranked_attempts = (
            deliveries.select("batch_id", "attempt")
            .distinct()
            .withColumn("turn", attempt_rank)
        )
        ranked_deliveries = join_summary(
            deliveries, ranked_attempts, ["batch_id", "attempt"]
        )
        for index in range(ranked_attempts.agg(F.max("turn")).first()[0] or 0):
            self.write(ranked_deliveries.filter(F.col("turn") == index + 1))

    def read(self) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return empty_table(self.spark, _SCHEMA)
        return read_folder(self.spark, self.path, _SCHEMA)
