"""Storage of received prices, for jobs whose input stream already contains price rows."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotewell.schemas import PRICE_KEY, PRICES_SCHEMA
from quotewell.sources.keyed_table import KeyedTable
from quotewell.sources.spans import Span
from quotewell.workspace import cached


@dataclass(frozen=True)
class PriceBatch:
    """The prices of one micro-batch, including duplicates, and their time span."""

    prices: DataFrame
    span: Span


def open_received_prices_table(spark: SparkSession, destination: str) -> KeyedTable:
    return KeyedTable(spark, f"{destination}/prices", PRICES_SCHEMA, PRICE_KEY)


@contextmanager
def receiving(
    table: KeyedTable, prices: DataFrame, load_id: str
) -> Iterator[PriceBatch]:
    """Insert a batch's new keys and yield the cached batch. Redelivered keys are ignored."""
    with cached(prices):
        span = Span.of(prices)
        if span:
            table.insert(
                prices.groupBy(*PRICE_KEY).agg(F.min("price_usd").alias("price_usd")),
                load_id,
                span,
            )
        yield PriceBatch(prices, span)
