"""Rolling maximum, minimum and row count over a trailing time window, in linear time.

Spark recomputes a sliding frame for every row, which is quadratic for a dense series. Each window is
instead assembled from three running aggregates (van Herk 1992): the prefix of the row's own slice, the
suffix of the slice in which the window starts, and the complete slices in between.
"""

from collections.abc import Sequence
from datetime import timedelta
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.times import floor_div, micros
from quotewell.operators.sequences import Aggregate
from quotewell.operators.slices import COIN_KEY, SLICE_COL, Slicing


def with_trailing_range(prices: DataFrame, span: timedelta) -> DataFrame:
    """Add `high`, `low` and `n_quotes` over each coin's rows from `ts - span` through `ts`."""
    span_micros = micros(span)
    if span_micros <= 0:
        raise ValueError(f"the span must be positive, but is {span}")
    n_slices = next(
        n
        for n in count(-(-span_micros // Slicing.measure(prices).narrowest))
        if span_micros % n == 0
    )
    quotes = prices.select(
        *COIN_KEY,
        F.unix_micros("ts").alias("_at"),
        "price_usd",
        F.lit(1).alias("_weight"),
    )
    slice_no = floor_div(F.col("_at"), span_micros // n_slices)
    events = _expand_entry_and_expiry_events(quotes, "_at", span_micros).withColumn(
        SLICE_COL, slice_no
    )
    if n_slices > 1:
        events = events.unionByName(
            _summarize_preceding_slices(
                quotes.withColumn(SLICE_COL, slice_no), n_slices
            ),
            allowMissingColumns=True,
        )
    aggregated = _combine_prefix_and_suffix(
        events, SLICE_COL, "_at", ("price_usd", "price_usd"), reach=0
    )
    return aggregated.filter("NOT _expiry AND _at IS NOT NULL").select(
        *COIN_KEY,
        F.timestamp_micros("_at").alias("ts"),
        "price_usd",
        "high",
        "low",
        "n_quotes",
    )


def _summarize_preceding_slices(quotes: DataFrame, n_slices: int) -> DataFrame:
    """Return two leading rows per slice, a high and a low, that summarize the preceding `n_slices - 1` slices."""
    summaries = quotes.groupBy(*COIN_KEY, SLICE_COL).agg(
        F.max("price_usd").alias("_high"),
        F.min("price_usd").alias("_low"),
        F.count("*").alias("_weight"),
    )
    events = _expand_entry_and_expiry_events(summaries, SLICE_COL, n_slices).withColumn(
        "_block", floor_div(F.col(SLICE_COL), n_slices)
    )
    aggregated = _combine_prefix_and_suffix(
        events, "_block", SLICE_COL, ("_high", "_low"), reach=-1
    )
    return aggregated.filter("NOT _expiry").selectExpr(
        *COIN_KEY,
        SLICE_COL,
        "_expiry",
        "stack(2, high, n_quotes, low, 0L) AS (price_usd, _weight)",
    )


def _expand_entry_and_expiry_events(
    df: DataFrame, position_col: str, window_length: int
) -> DataFrame:
    """Emit two events per row: an entry at its own position and an expiry at the last one whose window includes it."""
    events = df.withColumn("_expiry", F.explode(F.array(F.lit(False), F.lit(True))))
    return events.withColumn(
        position_col,
        F.col(position_col) + F.when(F.col("_expiry"), window_length).otherwise(0),
    )


def _combine_prefix_and_suffix(
    events: DataFrame,
    block_col: str,
    position_col: str,
    high_low_cols: Sequence[str],
    reach: int,
) -> DataFrame:
    """Within each block, combine the aggregates of rows that have entered the window and rows yet to expire."""
    block_window = Window.partitionBy(*COIN_KEY, block_col)
    prefix_window = block_window.orderBy(position_col).rowsBetween(
        Window.unboundedPreceding, reach
    )
    # An expiry at the same position counts only if the window bounds are inclusive.
    tiebreaker = F.desc("_expiry") if reach == 0 else F.asc("_expiry")
    suffix_window = block_window.orderBy(F.desc(position_col), tiebreaker).rowsBetween(
        Window.unboundedPreceding, 0
    )

    def compute_partials(aggregate: Aggregate, col_name: str) -> tuple[Column, Column]:
        entered = F.when(~F.col("_expiry"), F.col(col_name))
        expiring = F.when(F.col("_expiry"), F.col(col_name))
        return aggregate(entered).over(prefix_window), aggregate(expiring).over(
            suffix_window
        )

    n_entered, n_expiring = (
        F.coalesce(partial_count, F.lit(0))
        for partial_count in compute_partials(F.sum, "_weight")
    )
    return events.withColumns(
        {
            "high": F.greatest(*compute_partials(F.max, high_low_cols[0])),
            "low": F.least(*compute_partials(F.min, high_low_cols[1])),
            "n_quotes": n_entered + n_expiring,
        }
    )
