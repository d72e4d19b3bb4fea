"""Detect peaks and troughs confirmed by a reversal, without sending a coin's entire history to one task.

Whether a row is a turning point depends on all preceding rows. Each time slice is therefore first reduced
to an outline: a small subset of its rows that produces the same detector state as the full slice would.
A sequential pass over a coin's outlines gives the initial state of each slice, after which all slices
are processed in full and in parallel.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.operators.slices import COIN_KEY, SLICE_COL, Series

Point = tuple[int, float]

_POINTS_SCHEMA = pa.schema({"at": pa.int64(), "price": pa.float64()})
_TURNING_POINTS_SCHEMA = pa.schema(
    {
        "at": pa.int64(),
        "kind": pa.string(),
        "price": pa.float64(),
        "confirmed": pa.int64(),
    }
)


class SwingState(NamedTuple):
    """Detector state. Tracks the high if `trend` is 1, the low if it is -1, and both initially."""

    trend: int = 0
    high_at: int = 0
    high: float = -math.inf
    low_at: int = 0
    low: float = math.inf


@dataclass(frozen=True)
class ReversalDetector:
    """Confirms a peak once the price drops to `fall` times the high, and a trough at `rise` times the low."""

    fall: float
    rise: float

    def follow(
        self, state: SwingState, points: Iterable[Point]
    ) -> tuple[SwingState, list[tuple]]:
        """Process `points` from `state` and return the final state and the confirmed turning points."""
        trend, high_at, high, low_at, low = state
        turning_points = []
        for ts, price in points:
            if trend >= 0 and price <= self.fall * high:
                turning_points.append((high_at, "peak", high, ts))
                trend, low_at, low = -1, ts, price
            elif trend <= 0 and price >= self.rise * low:
                turning_points.append((low_at, "trough", low, ts))
                trend, high_at, high = 1, ts, price
            if price > high:
                high_at, high = ts, price
            if price < low:
                low_at, low = ts, price
        return SwingState(trend, high_at, high, low_at, low), turning_points

    def outline(self, prices: np.ndarray) -> list[int]:
        """Return the indices of a subsequence of `prices` that has the same effect on any initial state.

        All states converge after a drop that reaches the `fall` threshold with no rebound reaching `rise`. The
        slice is therefore split at its drops from the end backwards, stopping at the last such drop.
        """
        indices = []
        while len(prices):
            suffix_min = np.minimum.accumulate(prices[::-1])[::-1]
            drop_starts = np.flatnonzero(suffix_min <= self.fall * prices)
            start = int(drop_starts[-1]) + 1 if drop_starts.size else 0
            if drop_starts.size:
                drop_end = start + int(
                    np.argmax(prices[start:] <= self.fall * prices[start - 1])
                )
                drop_prices = prices[start:drop_end]
                if not (
                    drop_prices >= self.rise * np.minimum.accumulate(drop_prices)
                ).any():
                    return [
                        start - 1,
                        *self._outline_without_falls(prices, drop_end, keep_first=True),
                        *indices,
                    ]
            indices = [*self._outline_without_falls(prices, start), *indices]
            prices = prices[:start]
        return indices

    def _outline_without_falls(
        self, prices: np.ndarray, start: int, keep_first: bool = False
    ) -> list[int]:
        """Outline a segment with no drop reaching `fall`; only new lows and the high after each affect the state."""
        prices = prices[start:]
        is_new_low = np.diff(np.minimum.accumulate(prices), prepend=np.inf) < 0
        low_indices = np.flatnonzero(is_new_low)
        segment_ids = np.cumsum(is_new_low) - 1
        high_indices = np.flatnonzero(
            prices == np.maximum.reduceat(prices, low_indices)[segment_ids]
        )
        candidates = np.union1d(
            low_indices,
            high_indices[np.diff(segment_ids[high_indices], prepend=-1) > 0],
        )
        extrema_indices = {
            idx
            for idx, _ in self._extremes_of_calm_stretches(
                zip(candidates.tolist(), prices[candidates].tolist())
            )
        }
        return [
            start + idx
            for idx in sorted(extrema_indices | {0} if keep_first else extrema_indices)
        ]

    def _extremes_of_calm_stretches(self, points: Iterator[Point]) -> Iterator[Point]:
        high = low = next(points)
        for point in points:
            price = point[1]
            if price >= self.rise * low[1] or high[1] >= self.rise * price:
                yield from sorted({high, low})
                high = low = point
            elif price > high[1]:
                high = point
            elif price < low[1]:
                low = point
        yield from sorted({high, low})


def find_turning_points(prices: DataFrame, reversal_pct: float) -> DataFrame:
    """Return each coin's confirmed peaks and troughs as `ts`, `kind`, `price_usd` and `confirmed_ts`."""
    if not 0 < reversal_pct < 100:
        raise ValueError(
            f"the reversal must lie between 0 and 100 percent, but is {reversal_pct}"
        )
    detector = ReversalDetector((100 - reversal_pct) / 100, (100 + reversal_pct) / 100)

    def build_outline(slice_table: pa.Table) -> pa.Table:
        sorted_table = slice_table.sort_by("at")
        return sorted_table.take(detector.outline(sorted_table["price"].to_numpy()))

    def compute_initial_states(coin_outlines: pa.Table) -> pa.Table:
        state_rows, state = [], SwingState()
        for (coin_name, slice_no), rows in groupby(
            coin_outlines.sort_by("at").to_pylist(), itemgetter(*COIN_KEY, SLICE_COL)
        ):
            state_rows.append(
                {"coin_name": coin_name, SLICE_COL: slice_no, **state._asdict()}
            )
            state, _ = detector.follow(state, map(itemgetter("at", "price"), rows))
        return pa.Table.from_pylist(state_rows)

    def find_slice_turning_points(
        slice_table: pa.Table, initial_state: pa.Table
    ) -> pa.Table:
        state = SwingState(
            *(initial_state[name][0].as_py() for name in SwingState._fields)
        )
        return _build_slice_table(
            slice_table,
            detector.follow(state, _points(slice_table))[1],
            _TURNING_POINTS_SCHEMA,
        )

    key_schema = f"coin_name string, {SLICE_COL} bigint"
    points = Series.by_time(prices).rows.selectExpr(
        *COIN_KEY, SLICE_COL, "unix_micros(ts) AS at", "price_usd AS price"
    )
    slices = points.groupBy(*COIN_KEY, SLICE_COL)
    initial_states = (
        slices.applyInArrow(build_outline, f"{key_schema}, at bigint, price double")
        .groupBy(*COIN_KEY)
        .applyInArrow(
            compute_initial_states,
            f"{key_schema}, trend bigint, high_at bigint, high double, low_at bigint, low double",
        )
    )
    return (
        slices.cogroup(initial_states.groupBy(*COIN_KEY, SLICE_COL))
        .applyInArrow(
            find_slice_turning_points,
            f"{key_schema}, at bigint, kind string, price double, confirmed bigint",
        )
        .select(
            *COIN_KEY,
            F.timestamp_micros("at").alias("ts"),
            "kind",
            F.col("price").alias("price_usd"),
            F.timestamp_micros("confirmed").alias("confirmed_ts"),
        )
    )


def _points(slice_table: pa.Table) -> Iterator[Point]:
    sorted_table = slice_table.select(_POINTS_SCHEMA.names).sort_by("at")
    return zip(*(column.to_numpy().tolist() for column in sorted_table.columns))


def _build_slice_table(
    slice_table: pa.Table, rows: list[tuple], schema: pa.Schema
) -> pa.Table:
    """Build a table of the slice's key columns and `rows`. The slice must have at least `len(rows)` rows."""
    key_table = slice_table.select([*COIN_KEY, SLICE_COL]).slice(0, len(rows))
    return pa.table(
        [*key_table.columns, *pa.array(rows, pa.struct(schema)).flatten()],
        [*key_table.column_names, *schema.names],
    )
