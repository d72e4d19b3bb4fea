"""Split ordered series into slices of bounded size to mitigate data skew.

A window partitioned by coin sends a hot key's entire history to one task. The operators in this
package partition by (series, slice) instead, and propagate only a small summary between slices.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from quotewell.functions.times import floor_div
from quotewell.settings import TASK_ROWS
from quotewell.workspace import checkpoint_dataframe

SLICE_COL = "_slice"
COIN_KEY = ("coin_name",)

# A time slice is 2^bits microseconds wide: at least a second, initially 19 hours, at most 36 years.
_FEWEST_BITS, _FIRST_BITS, _MOST_BITS = 20, 36, 50

# At a width of 18 minutes or more, a series has at most 30,000 slices per year.
_COARSE_BITS = 30

# An oversized slice is narrowed at least 16-fold, which keeps the number of counting passes low.
_MIN_SPLIT_BITS = 4

# Maximum number of hot series that get their own slice width.
_MAX_HOT_SERIES = 16

# A slice of this many rows never causes a straggler task, however small the table is.
_MIN_TARGET_SLICE_ROWS = 2_000

# Up to this many rows, sorting a series in one task is faster than the extra cross-slice stages.
_SHORT_SERIES_ROWS = 200_000


@dataclass(frozen=True)
class Slicing:
    """Time slice widths per series: narrow for dense series and wide for sparse ones.

    `busy` maps hot key hashes to their width in bits, and `bits` is the default for all other keys. `fits` is
    false only if a single second of one series exceeds the per-task row limit. `all_short` is true
    if no series is long enough to be worth slicing. `too_long` lists the hashes of all series that are too
    large for a single task, or is None if there may be too many to list.
    """

    keys: Sequence[str]
    bits: int = _FIRST_BITS
    busy: Mapping[int, int] = field(default_factory=dict)
    fits: bool = True
    all_short: bool = False
    too_long: Sequence[int] | None = None

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str] = COIN_KEY, time_col: str = "ts"
    ) -> "Slicing":
        """Count the rows per slice and rescale the widths, repeating while an oversized slice can be split."""
        spark = df.sparkSession
        slicing = cls(keys)
        all_short = None
        while True:
            stats = slicing._densest(df, time_col)
            if not stats:
                return slicing
            overall, *densest = stats
            target_rows = _get_target_slice_rows(spark, overall.n_rows)
            row_limit = min(TASK_ROWS.of(spark), 2 * target_rows)
            if all_short is None:
                # In the first pass all slices have the same width, so a series' density bounds its row count.
                max_unlisted_rows = (
                    densest[-1].fullest * overall.n_slices
                    if len(densest) > _MAX_HOT_SERIES
                    else 0
                )
                max_series_rows = min(
                    max(max_unlisted_rows, *(row.n_rows for row in densest)),
                    overall.n_rows,
                )
                all_short = max_series_rows <= min(
                    TASK_ROWS.of(spark), _SHORT_SERIES_ROWS
                )
                oversized_series = (
                    [row.series for row in densest if row.n_rows > row_limit]
                    if max_unlisted_rows <= row_limit
                    else None
                )
            target_bits = {
                row.series: _rescale_slice_bits(
                    row.bits, row.fullest, target_rows, row_limit
                )
                for row in densest
            }
            default_bits = target_bits[densest[-1].series]
            hot_series_bits = {
                series_hash: bits
                for series_hash, bits in target_bits.items()
                if bits < default_bits
            }
            slicing = cls(
                keys,
                default_bits,
                hot_series_bits,
                overall.fullest <= row_limit,
                all_short,
                oversized_series,
            )
            if overall.divisible <= row_limit:
                return slicing

    @property
    def narrowest(self) -> int:
        """The minimum slice width across all series, in microseconds."""
        return 2 ** min(self.busy.values(), default=self.bits)

    @property
    def is_fine(self) -> bool:
        """True if a series may have so many slices that even their summaries should be sliced."""
        return self.narrowest < 2**_COARSE_BITS

    def coarsened(self) -> "Slicing":
        """Return a slicing with slices about a thousand times wider, for which `is_fine` is false."""
        extra_bits = _COARSE_BITS - _FEWEST_BITS
        return Slicing(
            self.keys,
            self.bits + extra_bits,
            {series_hash: bits + extra_bits for series_hash, bits in self.busy.items()},
        )

    def at_most(self, max_width_micros: int) -> "Slicing":
        max_bits = max_width_micros.bit_length() - 1
        hot_series_bits = {
            series_hash: bits
            for series_hash, bits in self.busy.items()
            if bits < max_bits
        }
        return Slicing(self.keys, min(self.bits, max_bits), hot_series_bits, self.fits)

    def bits_of_row(self) -> Column:
        if not self.busy:
            return F.lit(self.bits)
        map_entries = ", ".join(
            f"{series_hash}, {bits}" for series_hash, bits in self.busy.items()
        )
        return F.expr(
            f"coalesce(try_element_at(map({map_entries}), {self._series}), {self.bits})"
        )

    def is_too_long(self) -> Column:
        return F.expr(self._series).isin(list(self.too_long))

    def number(self, time_col: str) -> Column:
        """Return the slice number for each row's `time_col`."""
        return F.call_function(
            "shiftright", F.unix_micros(time_col), self.bits_of_row()
        )

    @property
    def _series(self) -> str:
        return f"hash({', '.join(self.keys) or 0})"

    def _densest(self, df: DataFrame, time_col: str) -> list[Row]:
        """Collect a row of overall statistics, then one for each of the densest series; empty if `df` is empty."""
        return (
            df.select(F.expr(self._series), self.bits_of_row(), self.number(time_col))
            .toDF("series", "bits", "number")
            .groupBy("series", "bits", "number")
            .count()
            .rollup("series")
            .agg(
                F.expr("sum(count) AS n_rows"),
                F.expr("max(number) - min(number) + 1 AS n_slices"),
                F.expr("max(count) AS fullest"),
                F.expr(f"max(if(bits > {_FEWEST_BITS}, count, 0)) AS divisible"),
                F.expr("max(count / power(2, bits)) AS density"),
                F.expr("max(bits) AS bits"),
            )
            .orderBy(F.desc("density"), F.asc_nulls_first("series"))
            .take(_MAX_HOT_SERIES + 2)
        )


def _get_target_slice_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the target rows per slice: small enough to fit in one task and give every core several slices."""
    return min(
        TASK_ROWS.of(spark),
        max(
            n_rows // (4 * spark.sparkContext.defaultParallelism),
            _MIN_TARGET_SLICE_ROWS,
        ),
    )


def _rescale_slice_bits(
    bits: int, largest_slice_rows: int, target_rows: int, row_limit: int
) -> int:
    """Return the width in bits at which a slice of `largest_slice_rows` rows would have about `target_rows`."""
    bits_delta = math.floor(math.log2(target_rows / largest_slice_rows))
    if largest_slice_rows > row_limit:
        bits_delta = min(bits_delta, -_MIN_SPLIT_BITS)
    return min(max(bits + bits_delta, _FEWEST_BITS), _MOST_BITS)


@dataclass(frozen=True)
class Series:
    """Rows that form one ordered series per value of `keys`, with non-decreasing slice numbers in each series."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str | Column]

    @classmethod
    def by_time(
        cls,
        df: DataFrame,
        keys: Sequence[str] = COIN_KEY,
        time_col: str = "ts",
        ties: Sequence[str | Column] = (),
    ) -> "Series":
        """Slice by timestamp. If too many rows share one, range-partition on the timestamp and `ties` instead."""
        slicing = Slicing.measure(df, keys, time_col)
        if ties and not slicing.fits:
            return cls.by_range(df, keys, [time_col, *ties])
        return cls(
            df.withColumn(SLICE_COL, slicing.number(time_col)), keys, [time_col, *ties]
        )

    @classmethod
    def by_position(
        cls, df: DataFrame, keys: Sequence[str], position_col: str, n_rows: int
    ) -> "Series":
        """Slice about `n_rows` rows by an integer column that is unique within a series, such as a log offset."""
        slice_size = _get_target_slice_rows(df.sparkSession, n_rows)
        return cls(
            df.withColumn(SLICE_COL, floor_div(F.col(position_col), slice_size)),
            keys,
            [position_col],
        )

    @classmethod
    def by_range(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
    ) -> "Series":
        """Slice by any sortable columns. Range boundaries are sampled, so a checkpoint keeps them stable."""
        partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COL, F.spark_partition_id()
        )
        return cls(checkpoint_dataframe(partitioned), keys, order_by)

    @property
    def within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COL).orderBy(*self.order)

    @property
    def across_slices(self) -> WindowSpec:
        """A window over an entire series. Use only on DataFrames reduced to a few rows per slice."""
        return Window.partitionBy(*self.keys).orderBy(*self.order)
