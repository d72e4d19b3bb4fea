"""The `load` command, which loads prices into the price history table that the jobs read."""

import argparse
from datetime import UTC, date, datetime, time

from pyspark.sql import functions as F

from quotewell.cli import databases
from quotewell.session import build_session
from quotewell.sources.day_table import DatePartitionedTable
from quotewell.sources.tables import table_path
from quotewell.streaming.ingest import Ingest


def add_arguments(parser: argparse.ArgumentParser) -> None:
    parser.set_defaults(command=_load)
    parser.add_argument(
        "--data", required=True, metavar="FOLDER", help="where the input tables lie"
    )
    parser.add_argument(
        "--ingested",
        metavar="FOLDER",
        help="take the prices from this destination of a stream",
    )
    databases.add_arguments(parser, "take the prices from this database")
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        metavar="DATE",
        help="leave out earlier UTC days",
    )


def _load(options: argparse.Namespace) -> None:
    if bool(options.ingested) == bool(options.database):
        raise SystemExit("give either --ingested or --database")
    spark = build_session()
    prices = (
        Ingest(spark, options.ingested)
        if options.ingested
        else databases.connect(spark, options)
    ).read()
    if prices.isEmpty():
        raise SystemExit("the source holds no prices")
    if options.since:
        prices = prices.filter(
            F.col("ts") >= datetime.combine(options.since, time(), UTC)
        )
    DatePartitionedTable(spark, table_path(options.data, "price_history")).add_missing(
        prices
    )
