"""Batch and streaming readers for the input tables, using their declared schemas."""

import re
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.functions.times import DAY, EPOCH, micros
from quotewell.schemas import PRICES_SCHEMA, TABLE_SCHEMAS, column_names
from quotewell.settings import BATCH_BYTES
from quotewell.sources import files
from quotewell.sources.spans import PRICE_DATE, Span
from quotewell.sources.versions import Version


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single file or a folder."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_folder(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_folder(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in `schema`, dropping any additional partition columns."""
    return spark.read.schema(schema).parquet(path).selectExpr(*column_names(schema))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dated_prices(spark, data_dir).drop(PRICE_DATE)


def read_dated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_price_folder(spark, table_path(data_dir, "price_history"))


def read_price_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read prices from plain Parquet files or from the current version of a table written by the ingest job.

    Tables partitioned by day retain `price_date`, which `Span.cut` uses for partition pruning.
    """
    if version := Version.newest(spark, path):
        prices = version.scan(
            version.files_within(None), PRICES_SCHEMA
        ).withColumnRenamed("day", PRICE_DATE)
    else:
        prices = spark.read.schema(PRICES_SCHEMA).parquet(path)
    return prices.select(
        *column_names(PRICES_SCHEMA), *{PRICE_DATE}.intersection(prices.columns)
    )


def read_latest_prices(
    spark: SparkSession, data_dir: str, min_rows: int, condition: Column | bool = True
) -> DataFrame:
    """Read prices matching `condition` from enough recent day partitions to return at least `min_rows` rows.

    The lookback doubles until it contains enough rows, falling back to the full table if necessary.
    """
    path = table_path(data_dir, "price_history")
    prices = read_price_folder(spark, path).filter(F.lit(condition))
    days = _list_partition_days(spark, path) if PRICE_DATE in prices.columns else []
    n_days = 1
    while n_days < len(days):
        recent_prices = Span.since(days[-n_days] * micros(DAY)).cut(prices)
        if recent_prices.count() >= min_rows:
            return recent_prices
        n_days *= 2
    return prices.drop(PRICE_DATE)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_folder(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_folder(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files, oldest first. Any backlog is processed in size-limited micro-batches."""
    if Version.newest(spark, path):
        raise ValueError(
            f"{path} is compacted by the stream that writes it, so its files cannot be streamed"
        )
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES.of(spark))
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, path):
        # The file source requires a folder or a glob, so convert a single file's path to a glob.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    return reader.parquet(path)


def _list_partition_days(spark: SparkSession, path: str) -> list[int]:
    """Return the day partitions of a price table as sorted epoch days."""
    if version := Version.newest(spark, path):
        return sorted(version.listings)
    partition_dates = [
        name.split("=")[1]
        for name in files.list_folder(spark, path)
        if name.startswith(f"{PRICE_DATE}=")
    ]
    return sorted(
        (date.fromisoformat(day) - EPOCH.date()).days for day in partition_dates
    )
