"""Builders for small test inputs. All coins, prices and malformed payloads are synthetic."""

import math
import random
from collections import defaultdict
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quotewell.schemas import PRICES_SCHEMA

PriceRow = tuple[datetime, str, float | None]

START = datetime(2025, 3, 3, tzinfo=UTC)
INVALID_PRICES = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]
EDGE_CASE_NAMES = [
    "",
    "busy ",
    "Busy",
    "o'quote\"/\\",
    "éclair",
    "éclair",
    "\U0001f319moon",
    "long" * 70,
]


def at(**elapsed: float) -> datetime:
    return START + timedelta(**elapsed)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = PRICES_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def message(
    key: str | bytes | None,
    value: str | bytes | None,
    offset: int,
    ts: datetime,
    partition: int = 0,
) -> tuple:
    key, value = (
        part.encode() if isinstance(part, str) else part for part in (key, value)
    )
    return key, value, "crypto_prices", partition, offset, ts, 0


def make_quote_message(
    coin: str, price: float, offset: int, ts: datetime, partition: int = 0
) -> tuple:
    return message(coin, f'{{"usd": {price}}}', offset, ts, partition)


def make_random_walk(
    rng: random.Random, coin: str, timestamps: Iterable[datetime], step: float = 0.02
) -> list[PriceRow]:
    """Generate prices rounded to three significant digits, so that consecutive ties and repeated extremes occur."""
    rows, price = [], 10 ** rng.uniform(-6, 4)
    for ts in sorted(set(timestamps)):
        price *= math.exp(rng.gauss(0, step))
        rows.append((ts, coin, float(f"{price:.3g}")))
    return rows


def make_edge_case_prices(seed: int = 0) -> list[PriceRow]:
    """Generate nine days of data: a high-volume coin with an outage, similar names, a stale feed and invalid prices.

    Most timestamps are on a five-minute grid and some are a microsecond off it, so many rows fall exactly on,
    or next to, a horizon boundary.
    """
    rng = random.Random(seed)

    def sample_timestamps(
        count: int, first_day: int = 0, n_days: int = 9
    ) -> list[datetime]:
        slots = rng.choices(range(288 * n_days), k=count)
        return [
            at(
                days=first_day,
                minutes=5 * slot,
                microseconds=rng.choice([0, 0, 0, 1, -1]),
            )
            for slot in slots
        ]

    rows = make_random_walk(
        rng, "busy", sample_timestamps(500, 0, 2) + sample_timestamps(700, 6, 3)
    )
    rows += make_random_walk(rng, "quorlith", sample_timestamps(150, 1, 8))
    rows += make_random_walk(rng, "frozen", sample_timestamps(200), step=0.0005)
    rows += make_random_walk(rng, "gone", sample_timestamps(30, 0, 1))
    for name in EDGE_CASE_NAMES:
        rows += make_random_walk(rng, name, sample_timestamps(40), step=0.2)
    rows = [
        (ts, coin, rng.choice(INVALID_PRICES) if rng.random() < 0.05 else price)
        for ts, coin, price in rows
    ]
    return [*rows, (at(days=4), "single", 2.5), (at(days=4), "unpriced", None)]


def filter_usable_rows(rows: Iterable[PriceRow]) -> list[PriceRow]:
    return [row for row in rows if row[2] is not None and 0 < row[2] < math.inf]


def group_by_coin(
    rows: Iterable[PriceRow],
) -> dict[str, list[tuple[datetime, float | None]]]:
    """Return each coin's (ts, price) pairs, sorted by timestamp."""
    series = defaultdict(list)
    for ts, coin, price in sorted(rows, key=lambda row: row[0]):
        series[coin].append((ts, price))
    return series
