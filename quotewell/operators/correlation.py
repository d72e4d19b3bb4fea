"""Exact search for highly correlated time series with missing values.

Correlations use pairwise-complete observations, so an index over whole series cannot prune pairs. To avoid
materializing all pairs as rows, series are grouped into blocks. Each task screens a tile (a pair of blocks)
with a few matrix products and emits only the matches. Task size is bounded, and the cost depends on the
number of coins and periods, not on the number of quotes.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import floor_div
from quotewell.operators.joins import join_summary
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.workspace import checkpoint_dataframe

_BLOCK_SERIES = 1024
_BLOCK_CELLS = 2_000_000

# Prune a pair only if it is this far below the threshold and this fraction of each sum of squares survives cancellation.
_MARGIN = 1e-6


@dataclass(frozen=True)
class CorrelationSearch:
    """Finds pairs of series with a correlation of at least `threshold` over at least `min_periods` shared periods.

    The input has one row per `coin_name` and integer `period`, with a `value`.
    """

    threshold: float
    min_periods: int
    block_series: int = _BLOCK_SERIES

    def pairs(self, values: DataFrame) -> DataFrame:
        """Return each matching pair once (`coin_a` < `coin_b`), with its `n_periods` and `correlation`."""

        def find_tile_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("coin_name")
            a, b, n_periods, correlation = self._matches(tile)
            names = tile["coin_name"]
            return pa.table(
                [names.take(a), names.take(b), n_periods, correlation],
                ["coin_a", "coin_b", "n_periods", "correlation"],
            )

        return self._over_tiles(
            values,
            find_tile_pairs,
            "coin_a string, coin_b string, n_periods long, correlation double",
        )

    def links(self, values: DataFrame) -> DataFrame:
        """Return edges (`node`, `parent`) with the same connected components as the matching pairs.

        Each tile emits at most one edge per coin, so a large group of correlated coins does not yield all its pairs.
        """

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("coin_name")
            a, b, _, _ = self._matches(tile)
            roots = _label_components(tile.num_rows, a, b)
            non_roots = np.flatnonzero(roots != np.arange(tile.num_rows))
            names = tile["coin_name"]
            return pa.table(
                [names.take(non_roots), names.take(roots[non_roots])],
                ["node", "parent"],
            )

        return self._over_tiles(values, find_tile_edges, "node string, parent string")

    def _over_tiles(
        self, values: DataFrame, tile_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        series = checkpoint_dataframe(
            values.groupBy("coin_name")
            .agg(F.collect_list(F.struct("period", "value")).alias("points"))
            # Two primitive arrays take less than half the space of one array of structs.
            .selectExpr(
                "coin_name", "points.period AS periods", "points.value AS values"
            )
            .filter(
                (F.size("periods") >= self.min_periods)
                & (F.array_min("values") < F.array_max("values"))
            )
        )
        points = series.select(F.posexplode("periods").alias("place", "period"))
        n_series, n_periods = points.agg(
            F.count_if(F.col("place") == 0), F.size(F.collect_set("period"))
        ).first()
        block_size = min(self.block_series, math.ceil(_BLOCK_CELLS / max(n_periods, 1)))
        n_blocks = math.ceil(n_series / block_size)
        if n_blocks > 1:
            replicated = self._copied_to_partners(series, block_size)
        else:
            replicated = series.withColumns({"block": F.lit(0), "partner": F.lit(0)})
        n_partitions = min(
            max(n_blocks, 1) ** 2,
            16 * values.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            replicated.withColumns(
                {
                    "row": F.least("block", "partner"),
                    "column": F.greatest("block", "partner"),
                }
            )
            .repartition(n_partitions, "row", "column")
            .groupBy("row", "column")
            .applyInArrow(tile_fn, schema)
        )

    def _copied_to_partners(self, series: DataFrame, block_size: int) -> DataFrame:
        """Assign each series a `block` and replicate it to every `partner` block with an overlapping time range.

        Series are grouped into blocks by start time, so blocks with disjoint time ranges are never compared.
        """
        spans = series.withColumns(
            {"first": F.array_min("periods"), "last": F.array_max("periods")}
        )
        numbered = with_running_aggregates(
            Series.by_range(spans, [], ["first", "last", "coin_name"]),
            number=(F.sum, F.lit(1)),
        )
        blocked = checkpoint_dataframe(
            numbered.withColumn("block", floor_div(F.col("number") - 1, block_size))
        )
        blocks = blocked.groupBy("block").agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )

        def overlaps(other: Column) -> Column:
            return (
                F.least("last", other["last"]) - F.greatest("first", other["first"]) + 1
                >= self.min_periods
            )

        with_all_blocks = blocks.withColumn(
            "all", blocks.agg(F.collect_list(F.struct("*"))).scalar()
        )
        partners = with_all_blocks.select(
            "block", F.filter("all", overlaps)["block"].alias("partners")
        )
        joined = join_summary(blocked, partners, ["block"])
        return joined.select(
            *series.columns, "block", F.explode("partners").alias("partner")
        )

    def _matches(self, tile: pa.Table) -> tuple[np.ndarray, ...]:
        """Return the row indices (lower first), shared period count and correlation of each matching pair in a tile."""
        matrix = _as_matrix(
            tile["periods"].combine_chunks(), tile["values"].combine_chunks()
        )
        blocks = tile["block"].to_numpy()
        row = tile["row"][0].as_py()
        column = tile["column"][0].as_py()
        left = np.flatnonzero(blocks == row)
        right = np.flatnonzero(blocks == column)
        is_candidate = self._screen(matrix[left], matrix[right])
        i, j = np.nonzero(np.triu(is_candidate, 1) if row == column else is_candidate)
        a = np.minimum(left[i], right[j])
        b = np.maximum(left[i], right[j])

        n_periods = np.zeros(len(a), np.int64)
        correlation = np.zeros(len(a))
        batch_size = math.ceil(_BLOCK_CELLS / matrix.shape[1])
        for start in range(0, len(a), batch_size):
            batch = slice(start, start + batch_size)
            n_periods[batch], correlation[batch] = _pearson_correlation(
                matrix[a[batch]], matrix[b[batch]]
            )
        is_match = correlation >= self.threshold
        return a[is_match], b[is_match], n_periods[is_match], correlation[is_match]

    def _screen(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of candidate pairs from one-pass correlation estimates. Numerically unstable pairs are kept."""
        has_x, has_y = ((~np.isnan(side)).astype(float) for side in (left, right))
        x, y = (
            np.nan_to_num(side - np.nanmedian(side, axis=1, keepdims=True))
            for side in (left, right)
        )
        with np.errstate(all="ignore"):
            n = has_x @ has_y.T
            sum_x = x @ has_y.T
            sum_y = has_x @ y.T
            sum_sq_x = (x * x) @ has_y.T
            sum_sq_y = has_x @ (y * y).T
            sq_dev_x = sum_sq_x - sum_x**2 / n
            sq_dev_y = sum_sq_y - sum_y**2 / n
            estimate = (
                (x @ y.T - sum_x * sum_y / n) / np.sqrt(sq_dev_x) / np.sqrt(sq_dev_y)
            )
            is_stable = (sq_dev_x > _MARGIN * sum_sq_x) & (
                sq_dev_y > _MARGIN * sum_sq_y
            )
            is_pruned = is_stable & (estimate < self.threshold - _MARGIN)
        return (n >= self.min_periods) & (sum_sq_x != 0) & (sum_sq_y != 0) & ~is_pruned


def _as_matrix(periods: pa.ListArray, values: pa.ListArray) -> np.ndarray:
    """Build a dense matrix with one row per series and one column per distinct period; missing values are NaN."""
    unique_periods, columns = np.unique(
        periods.flatten().to_numpy(), return_inverse=True
    )
    matrix = np.full((len(periods), len(unique_periods)), np.nan)
    matrix[periods.value_parent_indices().to_numpy(), columns] = (
        values.flatten().to_numpy()
    )
    return matrix


def _pearson_correlation(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise shared period count and two-pass correlation, which is NaN if either series is constant."""
    shared = ~np.isnan(x) & ~np.isnan(y)
    count = shared.sum(axis=1)
    first_shared_idx = shared.argmax(axis=1)[:, None]

    def scale_and_centre(values: np.ndarray) -> np.ndarray:
        # Shift each series by one of its own values so that a constant series becomes exactly zero.
        values = np.where(
            shared, values - np.take_along_axis(values, first_shared_idx, axis=1), 0.0
        )
        values /= np.abs(values).max(axis=1, keepdims=True)
        return np.where(shared, values - (values.sum(axis=1) / count)[:, None], 0.0)

    with np.errstate(all="ignore"):
        x, y = scale_and_centre(x), scale_and_centre(y)
        correlation = (x * y).sum(axis=1) / np.sqrt(
            (x * x).sum(axis=1) * (y * y).sum(axis=1)
        )
    return count, np.clip(correlation, -1.0, 1.0)


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node of its connected component, given undirected edges `src`-`dst`."""
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
