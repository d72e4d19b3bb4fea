"""UTC timestamp arithmetic. Uses epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# How often collectors poll and dashboards are refreshed.
POLL_INTERVAL = 10 * SECOND


def micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + epoch_micros * MICROSECOND


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding toward negative infinity. Exact for 64-bit values."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift `ts` by a fixed duration; a day is 24 hours even across DST transitions."""
    return F.timestamp_micros(F.unix_micros(ts) + micros(offset))


def period_index(ts: Column | str, duration: timedelta) -> Column:
    """Return the number of complete periods of the given duration between the epoch and `ts`."""
    return floor_div(F.unix_micros(ts), micros(duration))


def period_index_to_timestamp(index: Column, duration: timedelta) -> Column:
    """Return the start of the period at `index`; the inverse of `period_index`."""
    return F.timestamp_micros(index.cast("long") * micros(duration))


def period_start(ts: Column | str, duration: timedelta) -> Column:
    """Truncate `ts` to the start of its epoch-aligned period."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(duration)))
    )


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_index(ts, DAY).cast("int"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / micros(SECOND)
