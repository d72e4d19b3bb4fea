"""Linear recurrences and exponential moving averages."""

import math
from collections.abc import Mapping
from datetime import timedelta
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.times import micros, micros_between
from quotewell.operators.slices import COIN_KEY, SLICE_COL, Slicing

# Weights within a slice are scaled by up to 2 to this power, well within the range of a double.
_HALF_LIVES_PER_SLICE = 128


def with_recurrences(
    rows: DataFrame, order_col: str, **recurrences: tuple[Column, Column]
) -> DataFrame:
    """Add a column per `name=(factor, term)` with the recurrence `x = factor * previous x + term`, starting from 0.

    Each coin is processed in a single task, so `rows` must already be aggregated to one per hour or slice.
    """
    staged = rows.withColumns(
        {
            f"_{name}_factor": factor.cast("double")
            for name, (factor, _) in recurrences.items()
        }
        | {name: term.cast("double") for name, (_, term) in recurrences.items()}
    )
    output_cols = list(recurrences)

    def evaluate_recurrences(coin_table: pa.Table) -> pa.Table:
        coin_table = coin_table.sort_by(order_col)
        # Spark passes timestamps in the session time zone, but accepts only UTC in the result.
        columns = {
            name: (
                column.cast(pa.timestamp("us", "UTC"))
                if pa.types.is_timestamp(column.type)
                else column
            )
            for name, column in zip(coin_table.column_names, coin_table.columns)
        }
        for name in output_cols:
            coefficients = zip(
                coin_table[f"_{name}_factor"].to_numpy().tolist(),
                coin_table[name].to_numpy().tolist(),
            )
            columns[name] = list(
                accumulate(
                    coefficients, lambda acc, step: step[0] * acc + step[1], initial=0.0
                )
            )[1:]
        return pa.table(columns)

    return (
        staged.groupBy(*COIN_KEY)
        .applyInArrow(evaluate_recurrences, staged.schema)
        .select(*rows.columns, *output_cols)
    )


def with_decayed_averages(
    prices: DataFrame, half_lives: Mapping[str, timedelta]
) -> DataFrame:
    """Add an exponential moving average of each coin's irregularly spaced prices for each named half-life.

    Each average is its decayed value from the slice's first row, plus a weighted running sum of the later
    prices. Only those initial values need a sequential pass over the coin, with one step per slice.
    """
    if min(half_lives.values()) <= timedelta(0):
        raise ValueError("half-lives must be positive")
    slicing = Slicing.measure(prices).at_most(
        _HALF_LIVES_PER_SLICE * micros(min(half_lives.values()))
    )
    slice_window = Window.partitionBy(*COIN_KEY, SLICE_COL).orderBy("ts")
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    price, elapsed = F.col("price_usd"), F.col("_age")

    def compute_decayed_sum(half_life: timedelta) -> Column:
        weighted_price = F.coalesce(
            _decay_complement(F.col("_pause"), half_life) * price, F.lit(0.0)
        )
        return F.sum(weighted_price / _decay_factor(elapsed, half_life)).over(
            running_window
        ) * _decay_factor(elapsed, half_life)

    partial_sums = (
        prices.withColumn(SLICE_COL, slicing.number("ts"))
        .withColumns(
            {
                "_pause": micros_between(F.lag("ts").over(slice_window), "ts"),
                "_age": micros_between(F.min("ts").over(running_window), "ts"),
                "_low": F.min(price).over(running_window),
                "_high": F.max(price).over(running_window),
            }
        )
        .withColumns(
            {
                name: compute_decayed_sum(half_life)
                for name, half_life in half_lives.items()
            }
        )
    )

    def compute_average(name: str) -> Column:
        unclamped = F.col(name) + F.col(f"{name}_opening") * _decay_factor(
            elapsed, half_lives[name]
        )
        # Clamp so that rounding errors cannot push the average outside the range of its input prices.
        return F.least(
            F.greatest(unclamped, F.least("_low", "_low_before")),
            F.greatest("_high", "_high_before"),
        )

    return partial_sums.join(
        _compute_slice_initial_states(partial_sums, half_lives), [*COIN_KEY, SLICE_COL]
    ).select(
        *prices.columns, *(compute_average(name).alias(name) for name in half_lives)
    )


def _compute_slice_initial_states(
    partial_sums: DataFrame, half_lives: Mapping[str, timedelta]
) -> DataFrame:
    """Compute the averages at each slice's first row, and the minimum and maximum price before the slice."""
    summaries = partial_sums.groupBy(*COIN_KEY, SLICE_COL).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min_by("price_usd", "ts").alias("first_price"),
        *(
            F.max_by(name, "ts").alias(name)
            for name in ["_age", "_low", "_high", *half_lives]
        ),
    )
    coin_window = Window.partitionBy(*COIN_KEY).orderBy(SLICE_COL)
    preceding_window = coin_window.rowsBetween(Window.unboundedPreceding, -1)
    gap = micros_between(F.lag("last_ts").over(coin_window), "first_ts")
    recurrences = {}
    for name, half_life in half_lives.items():
        factor = _decay_factor(gap + F.lag("_age").over(coin_window), half_life)
        term = _decay_factor(gap, half_life) * F.lag(name).over(
            coin_window
        ) + _decay_complement(gap, half_life) * F.col("first_price")
        recurrences[f"{name}_opening"] = (
            F.coalesce(factor, F.lit(0.0)),
            F.coalesce(term, "first_price"),
        )
    bounds = {
        "_low_before": F.min("_low").over(preceding_window),
        "_high_before": F.max("_high").over(preceding_window),
    }
    return with_recurrences(
        summaries.withColumns(bounds), SLICE_COL, **recurrences
    ).select(*COIN_KEY, SLICE_COL, *bounds, *recurrences)


def _decay_factor(elapsed_micros: Column, half_life: timedelta) -> Column:
    """Return the fraction of a weight that remains after `elapsed_micros`."""
    return F.exp(elapsed_micros * (-math.log(2) / micros(half_life)))


def _decay_complement(elapsed_micros: Column, half_life: timedelta) -> Column:
    """Return one minus `_decay_factor`, avoiding catastrophic cancellation for short intervals."""
    return -F.expm1(elapsed_micros * (-math.log(2) / micros(half_life)))
