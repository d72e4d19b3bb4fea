"""Parquet price table, partitioned by UTC date and sorted by coin and timestamp within each partition."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import utc_date
from quotewell.schemas import PRICE_KEY, PRICES_SCHEMA, column_names
from quotewell.sources import files
from quotewell.sources.spans import Span

_LAYOUT_COLUMNS = ("price_date", "coin_name", "ts")


class PrimaryKeyViolation(ValueError):
    """Raised when rows violate the price table's primary key constraint."""


def validate_primary_key(prices: DataFrame) -> None:
    """Raise `PrimaryKeyViolation` if any (ts, coin_name) key contains a null or is duplicated."""
    counts = prices.groupBy(*PRICE_KEY).agg(F.count("*").alias("n_rows"))
    violations = (
        counts.filter("n_rows > 1 OR ts IS NULL OR coin_name IS NULL")
        .orderBy(*PRICE_KEY)
        .take(3)
    )
    if violations:
        raise PrimaryKeyViolation(
            f"null or repeated keys, for example {[row.asDict() for row in violations]}"
        )


@dataclass(frozen=True)
class DatePartitionedTable:
    """A table partitioned by `price_date`. Its schema must include the price key columns.

    Interrupted writes are safe to retry.
    """

    spark: SparkSession
    path: str
    schema: str = PRICES_SCHEMA

    def load(self, prices: DataFrame) -> None:
        """Validate the primary key of `prices`, then write the rows. Nothing is written if validation fails."""
        validate_primary_key(prices)
        self.replace_days(prices)

    def replace_days(self, prices: DataFrame) -> None:
        """Overwrite only the date partitions that have rows in `prices`."""
        self._write(prices, replace=True)

    def add_missing(self, prices: DataFrame) -> None:
        """Append rows whose keys are not yet in the table. `prices` must have unique keys."""
        if files.exists(self.spark, self.path):
            existing = self.read().filter(
                F.col("price_date").isin(Span.of(prices).days)
            )
            prices = prices.join(existing, list(PRICE_KEY), "anti")
        self._write(prices, replace=False)

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, price_date date").parquet(
            self.path
        )

    def _write(self, prices: DataFrame, replace: bool) -> None:
        """Range-partition by coin and time, so hot keys are written in parallel and per-coin reads skip most files."""
        files.claim_table(self.spark, self.path)
        with_date = prices.select(
            *column_names(self.schema), utc_date("ts").alias("price_date")
        )
        clustered = with_date.repartitionByRange(*_LAYOUT_COLUMNS).sortWithinPartitions(
            *_LAYOUT_COLUMNS
        )
        files.write_parquet(clustered, self.path, ["price_date"], replace)
