"""Database connection options shared by the CLI commands."""

import argparse

from pyspark.sql import SparkSession

from quotewell.cli import values
from quotewell.sources.database import PriceDatabase


def add_arguments(parser: argparse.ArgumentParser, help_text: str) -> None:
    parser.add_argument("--database", metavar="JDBC_URL", help=help_text)
    parser.add_argument(
        "--database-properties", type=values.properties_file, default={}, metavar="FILE"
    )
    parser.add_argument("--database-table", default="price_history", metavar="NAME")
    parser.add_argument("--database-time-column", default="ts", metavar="NAME")


def connect(spark: SparkSession, options: argparse.Namespace) -> PriceDatabase:
    return PriceDatabase(
        spark,
        options.database,
        options.database_table,
        options.database_properties,
        options.database_time_column,
    )
