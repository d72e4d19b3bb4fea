"""Hourly index that limits the stored prices a micro-batch must read for unbounded as-of lookups.

The index holds the last row per coin and hour. The latest price at or before a timestamp is either in that
timestamp's hour or an index row, so a lookup needs only the index and one hour of the table. Each coin's
most recent days of the index are kept as state; the full index is read only for data too late for that state.
"""

from collections.abc import Collection
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.times import HOUR, period_index, period_start
from quotewell.operators.joins import join_summary
from quotewell.operators.ranking import get_latest_points
from quotewell.schemas import PRICES_SCHEMA, column_names
from quotewell.sources.keyed_table import KeyedTable
from quotewell.sources.spans import STEP, Span
from quotewell.sources.state_table import StateTable
from quotewell.streaming.received import receiving
from quotewell.workspace import checkpoint_dataframe

_HOUR_KEY = ["coin_name", "hour_start"]
_HOUR_INDEX_SCHEMA = f"hour_start timestamp, {PRICES_SCHEMA}"

# Rows up to about this many hours late are served from the state table.
_LATE_HOURS = 48


class HourIndex:
    """Hourly index of a keyed price table, for jobs that look back from each row by each of `lookbacks`.

    Set `uses_previous_row` if a row's result also depends on the lookbacks of the coin's previous row.
    """

    def __init__(
        self,
        prices: KeyedTable,
        lookbacks: Collection[timedelta],
        uses_previous_row: bool = False,
    ) -> None:
        self.prices = prices
        self.lookbacks = lookbacks
        self.uses_previous_row = uses_previous_row
        self.hours = KeyedTable(
            prices.spark,
            f"{prices.path}_by_hour",
            _HOUR_INDEX_SCHEMA,
            _HOUR_KEY,
            "hour_start",
        )
        self.recent = StateTable(
            prices.spark,
            f"{prices.path}_last_hours",
            f"{_HOUR_INDEX_SCHEMA}, point_no int",
        )
        # Number of index rows before a new price that cover the previous row and all of its lookup results.
        self._n_before = max(lookbacks) // HOUR + 4

    def receive(self, batch: DataFrame, load_id: str) -> tuple[DataFrame, Span]:
        """Store and index a batch of prices, and return the rows to process (see `around_arrivals`)."""
        is_initial_load = self.prices.is_empty()
        with receiving(self.prices, batch, load_id) as ingested:
            if ingested.span:
                self.update(load_id, ingested.span)
                if not is_initial_load:
                    return self.around_arrivals(ingested.prices)
        return (
            self.prices.read(ingested.span).withColumn("affected", F.lit(True)),
            ingested.span,
        )

    def update(self, load_id: str, span: Span | None = None) -> None:
        """Update the index and state with the prices that a load wrote within `span`."""
        last_rows = (
            _with_hour_start(self.prices.read(span))
            .groupBy(*_HOUR_KEY)
            .agg(
                F.max("ts").alias("ts"), F.max_by("price_usd", "ts").alias("price_usd")
            )
        )
        index_span = None if span is None else span.widened(before=HOUR)
        self.hours.upsert(
            last_rows,
            load_id,
            index_span,
            lambda old, new: F.when(new.ts >= old.ts, new).otherwise(old),
        )
        indexed = self.hours.read(index_span)
        coins = indexed.select("coin_name").distinct()
        retained = (
            self.recent.read()
            .drop("point_no")
            .join(coins, "coin_name", "semi")
            .join(indexed, _HOUR_KEY, "anti")
        )
        self.recent.upsert(
            get_latest_points(
                retained.unionByName(indexed), self._n_before + _LATE_HOURS
            ),
            coins,
            load_id,
        )

    def around_arrivals(self, new_prices: DataFrame) -> tuple[DataFrame, Span]:
        """Return the rows whose results `new_prices` may change, plus the context rows needed to recompute them.

        The `affected` column flags the former, and the returned span covers them.
        """
        touched = (
            _with_hour_start(new_prices)
            .select(*_HOUR_KEY, F.lit(True).alias("touched"))
            .distinct()
        )
        hours = checkpoint_dataframe(
            self._marked(self._index_around(touched).join(touched, _HOUR_KEY, "left"))
        )

        needed = hours.filter("needed").select(*_HOUR_KEY, "affected")
        full_hour_rows = join_summary(
            _with_hour_start(self.prices.read(_get_hours_span(needed))),
            needed,
            _HOUR_KEY,
        )
        columns = ["ts", "coin_name", "price_usd", "affected"]
        rows = full_hour_rows.select(*columns).union(
            hours.filter("NOT needed").select(*columns)
        )
        return rows, _get_hours_span(hours.filter("affected"))

    def _index_around(self, touched: DataFrame) -> DataFrame:
        """Return each touched coin's recent index rows, or its full index if the state has too little history."""
        earliest = touched.groupBy("coin_name").agg(
            F.min("hour_start").alias("earliest")
        )
        coin_window = Window.partitionBy("coin_name")
        is_truncated = F.count("*").over(coin_window) == self._n_before + _LATE_HOURS
        lacks_history = (
            F.count_if(F.col("hour_start") < F.col("earliest")).over(coin_window)
            < self._n_before
        )
        recent = checkpoint_dataframe(
            self.recent.read()
            .join(earliest, "coin_name")
            .withColumn("late", is_truncated & lacks_history)
        )
        on_time = recent.filter("NOT late").select(*column_names(_HOUR_INDEX_SCHEMA))
        late_coins = recent.filter("late AND point_no = 1").select("coin_name")
        if late_coins.isEmpty():
            return on_time
        return on_time.unionByName(
            join_summary(self.hours.read(), late_coins, how="semi")
        )

    def _marked(self, hours: DataFrame) -> DataFrame:
        """Use the `touched` flag to mark the hours to recompute (`affected`) and to read in full (`needed`)."""
        coin_window = Window.partitionBy("coin_name").orderBy(
            period_index("hour_start", HOUR)
        )
        # Minimum and maximum hour offset of each lookback, from any timestamp within an hour.
        offset_bounds = [
            (lookback // HOUR, -(-lookback // HOUR)) for lookback in self.lookbacks
        ]
        row_offset = 1 if self.uses_previous_row else 0

        def any_of(*flags: Column) -> Column:
            return F.coalesce(reduce(or_, flags), F.lit(False))

        def any_in_range(flag: str, start: int, end: int) -> Column:
            return F.bool_or(flag).over(coin_window.rangeBetween(start, end))

        def last_before(flag: str, hour_offset: int) -> Column:
            return F.last(flag).over(
                coin_window.rangeBetween(Window.unboundedPreceding, hour_offset - 1)
            )

        reads_new_data = [
            any_in_range("touched", -hi, -lo) | last_before("touched", -hi)
            for lo, hi in offset_bounds
        ]
        is_lookup_target = [
            any_in_range("evaluated", lo, hi) for lo, hi in offset_bounds
        ]
        return (
            hours.withColumn("changed", any_of(F.col("touched"), *reads_new_data))
            .withColumn(
                "affected",
                any_of(
                    F.col("changed"), F.lag("changed", row_offset).over(coin_window)
                ),
            )
            .withColumn(
                "evaluated",
                any_of(
                    F.col("affected"), F.lead("affected", row_offset).over(coin_window)
                ),
            )
            .withColumn("needed", any_of(F.col("evaluated"), *is_lookup_target))
            .drop("touched", "changed", "evaluated")
        )


def _with_hour_start(prices: DataFrame) -> DataFrame:
    return prices.withColumn("hour_start", period_start("ts", HOUR))


def _get_hours_span(hours: DataFrame) -> Span:
    return Span.of(hours, "hour_start").widened(after=HOUR - STEP)
