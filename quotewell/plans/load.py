"""Hourly load metrics for the read service."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import (
    HOUR,
    MICROSECOND,
    POLL_INTERVAL,
    floor_div,
    micros,
    micros_between,
    period_start,
    shift_timestamp,
)
from quotewell.operators.grids import explode_ticks
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import Series
from quotewell.plans.serving import filter_by_endpoint, with_session_end
from quotewell.workspace import checkpoint_dataframe

_SLOTS_PER_HOUR = HOUR // POLL_INTERVAL
_SLOTS_PER_WORD = 60

_METRIC_COLUMNS = ("n_calls", "n_pushes", "peak_sessions", "n_shared_analyses")


def compute_hourly_load(
    requests: DataFrame, sessions: DataFrame, prices: DataFrame
) -> DataFrame:
    """For each hour with a request or open session, count requests, pushes, peak concurrent sessions and the
    analyses needed if all clients requesting a coin within one push interval shared a single result.

    Pushes are never exploded into rows. Each session covers a contiguous slot range per hour, encoded as a bitmap.
    """
    session_intervals = with_session_end(sessions, prices).select(
        "session_id", "coin_name", "opened_at", "ended_at"
    )
    session_intervals = session_intervals.filter("opened_at <= ended_at")
    session_hours = checkpoint_dataframe(
        explode_ticks(
            session_intervals,
            "hour_start",
            period_start("opened_at", HOUR),
            F.col("ended_at"),
            HOUR,
        )
    )
    n_later_pushes = floor_div(
        micros_between("opened_at", "ended_at"), micros(POLL_INTERVAL)
    )
    push_ranges = session_hours.select(
        "hour_start",
        "coin_name",
        F.greatest(_slot_index("opened_at"), F.lit(0)).alias("start"),
        F.least(
            _slot_index("opened_at") + n_later_pushes + 1, F.lit(_SLOTS_PER_HOUR)
        ).alias("end"),
    )
    requests_with_hour = requests.withColumn(
        "hour_start", period_start("requested_at", HOUR)
    )
    analysis_requests = filter_by_endpoint(requests_with_hour, "analysis").filter(
        "coin_name IS NOT NULL"
    )
    request_ranges = analysis_requests.select(
        "hour_start",
        "coin_name",
        _slot_index("requested_at"),
        _slot_index("requested_at") + 1,
    )
    metrics = requests_with_hour.select("hour_start", F.lit(1).alias("n_calls"))
    push_counts = push_ranges.selectExpr("hour_start", "end - start AS n_pushes")
    for metric in (
        push_counts,
        _compute_peak_concurrency(session_hours),
        _count_occupied_slots(push_ranges.union(request_ranges)),
    ):
        metrics = metrics.unionByName(metric, allowMissingColumns=True)
    return metrics.groupBy("hour_start").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _METRIC_COLUMNS)
    )


def _slot_index(ts_col: str) -> Column:
    return floor_div(micros_between("hour_start", ts_col), micros(POLL_INTERVAL))


def _compute_peak_concurrency(session_hours: DataFrame) -> DataFrame:
    """Compute peak concurrent sessions with a sweep line per hour, clipping sessions to the hour's boundaries."""
    open_event = F.struct(
        F.greatest("opened_at", "hour_start").alias("ts"), F.lit(1).alias("change")
    )
    close_ts = F.least(
        shift_timestamp("ended_at", MICROSECOND), shift_timestamp("hour_start", HOUR)
    )
    close_event = F.struct(close_ts.alias("ts"), F.lit(-1).alias("change"))
    events = session_hours.select(
        "hour_start", F.inline(F.array(open_event, close_event))
    )
    deltas = events.groupBy("hour_start", "ts").agg(F.sum("change").alias("change"))
    open_counts = with_running_aggregates(
        Series.by_range(deltas, ["hour_start"], ["ts"]), n_open=(F.sum, F.col("change"))
    )
    return open_counts.groupBy("hour_start").agg(F.max("n_open").alias("peak_sessions"))


def _count_occupied_slots(slot_ranges: DataFrame) -> DataFrame:
    """Count the slots covered by at least one range, per hour and coin."""

    def build_mask_below(slot_col: str, offset: int) -> Column:
        return F.expr(
            f"shiftleft(1L, int(least(greatest({slot_col} - {offset}, 0), {_SLOTS_PER_WORD}))) - 1"
        )

    masks = [
        build_mask_below("end", offset) - build_mask_below("start", offset)
        for offset in range(0, _SLOTS_PER_HOUR, _SLOTS_PER_WORD)
    ]
    n_slots = sum(F.bit_count(F.bit_or(mask)) for mask in masks)
    return slot_ranges.groupBy("hour_start", "coin_name").agg(
        n_slots.alias("n_shared_analyses")
    )
