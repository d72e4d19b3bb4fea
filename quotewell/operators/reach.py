"""Prune a price table to the rows that a set of lookups needs, before any prices are shuffled."""

from collections.abc import Iterable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.times import HOUR, micros, period_index
from quotewell.operators.joins import Summary
from quotewell.operators.slices import COIN_KEY
from quotewell.sources.spans import Span
from quotewell.workspace import checkpoint_dataframe


def prune_prices_for_lookups(
    prices: DataFrame,
    lookups: DataFrame,
    lookbacks: Iterable[timedelta] = (),
    keys: Sequence[str] = COIN_KEY,
    period: timedelta = HOUR,
) -> DataFrame:
    """Prune `prices` for `lookups`, each of which requests the latest `n_wanted` rows for its `keys` as of `ts`.

    For each requested row, the latest row at or before each offset in `lookbacks` is also kept. The first
    scan counts rows per period for the requested series, to find the periods each lookup needs across
    gaps of any length. The second scan reads those periods.
    """
    group_cols = [*keys, period_index("ts", period).alias("_period")]
    lookups = lookups.filter("n_wanted > 0")
    requested_series = Summary(
        lookups.groupBy(*keys).agg(F.max("ts").alias("last_call")),
        F.unix_micros(F.max("last_call")),
    )
    candidate_prices = Span.through(*requested_series.figures).cut(prices)
    period_counts = (
        (
            requested_series.join(candidate_prices, keys, "semi")
            if keys
            else candidate_prices
        )
        .groupBy(*group_cols)
        .count()
    )
    required = _find_required_periods(
        period_counts,
        lookups.groupBy(*group_cols).agg(F.max("n_wanted").alias("n_wanted")),
        keys,
    )
    if period_offsets := {
        offset
        for lookback in lookbacks
        for offset in (lookback // period, -(-lookback // period))
    }:
        lookback_period = F.explode(
            F.array(*(F.col("_period") - offset for offset in period_offsets))
        ).alias("_period")
        required = required.union(
            _find_required_periods(
                period_counts,
                required.select(*keys, lookback_period, F.lit(1).alias("n_wanted")),
                keys,
            )
        )
    periods = Summary(required.distinct(), F.collect_set("_period"))
    span = Span.covering(
        (period_no * micros(period), (period_no + 1) * micros(period))
        for period_no in periods.figures[0]
    )
    prices_in_span = span.cut(prices)
    return checkpoint_dataframe(
        periods.join(
            prices_in_span.select("*", group_cols[-1]), [*keys, "_period"], "semi"
        ).select(*prices_in_span.columns)
    )


def _find_required_periods(
    period_counts: DataFrame, requested_periods: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-empty periods that are requested or contain any of the `n_wanted` rows before a requested period."""
    descending_window = Window.partitionBy(*keys).orderBy(F.desc("_period"))
    n_rows = F.coalesce("count", F.lit(0))
    return (
        period_counts.unionByName(requested_periods, allowMissingColumns=True)
        .withColumn("_from_here", F.sum(n_rows).over(descending_window))
        .withColumn(
            "_deepest",
            F.max(F.col("_from_here") + F.col("n_wanted")).over(descending_window),
        )
        .filter("_from_here - count < _deepest")
        .select(*keys, "_period")
    )
