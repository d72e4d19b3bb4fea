"""Time ranges covered by a micro-batch, used to prune table scans."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import DAY, MINUTE, from_micros, micros, period_index

# Rows are aggregated into fixed time buckets, so the result size depends only on the time range covered.
STEP = 10 * MINUTE

# Above this limit, ranges are merged across the shortest gaps to keep filters cheap.
_MAX_RANGES = 32

# Sentinel for an open-ended range (about 146,000 years).
_UNBOUNDED = 2**62

# Partition column of stored price tables.
PRICE_DATE = "price_date"


@dataclass(frozen=True)
class Span:
    """Sorted half-open ranges [start, end) in epoch microseconds."""

    ranges: tuple[tuple[int, int], ...] = ()

    @classmethod
    def covering(
        cls, ranges: Iterable[tuple[int, int]], max_ranges: int = _MAX_RANGES
    ) -> "Span":
        """Merge `ranges` into a span of at most `max_ranges` ranges, which may also cover gaps between them."""
        sorted_ranges = sorted(ranges)
        if not sorted_ranges:
            return cls()
        gaps, (min_start, max_end) = [], sorted_ranges[0]
        for start, end in sorted_ranges:
            if start > max_end:
                gaps.append((max_end, start))
            max_end = max(max_end, end)
        longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_ranges - 1]
        bounds = [
            min_start,
            *(bound for gap in sorted(longest_gaps) for bound in gap),
            max_end,
        ]
        return cls(tuple(zip(bounds[::2], bounds[1::2])))

    @classmethod
    def since(cls, start: int) -> "Span":
        return cls(((start, _UNBOUNDED),))

    @classmethod
    def through(cls, last: int | None) -> "Span":
        """Return a span up to and including `last`, or an empty span if `last` is None."""
        return cls() if last is None else cls(((-_UNBOUNDED, last + 1),))

    @classmethod
    def of_steps(cls, buckets: Iterable[int]) -> "Span":
        return cls.covering(
            (bucket * micros(STEP), (bucket + 1) * micros(STEP)) for bucket in buckets
        )

    @classmethod
    def of(
        cls, rows: DataFrame, time_col: str = "ts", through: str | None = None
    ) -> "Span":
        """Return a span covering each row's `time_col`, or its interval from `time_col` to `through` inclusive."""
        buckets = (
            rows.groupBy(period_index(time_col, STEP))
            .agg(F.max(period_index(through or time_col, STEP)))
            .collect()
        )
        return cls.covering(
            (first * micros(STEP), (last + 1) * micros(STEP)) for first, last in buckets
        )

    def __bool__(self) -> bool:
        return bool(self.ranges)

    def __or__(self, other: "Span") -> "Span":
        return Span.covering(self.ranges + other.ranges)

    def meets(self, first: int, last: int) -> bool:
        """Return True if the span overlaps the closed interval [first, last]."""
        return any(start <= last and first < end for start, end in self.ranges)

    def widened(
        self, before: timedelta = timedelta(0), after: timedelta = timedelta(0)
    ) -> "Span":
        return Span.covering(
            (start - micros(before), end + micros(after)) for start, end in self.ranges
        )

    def whole_days(self) -> "Span":
        day_micros = micros(DAY)
        return Span.covering(
            (start - start % day_micros, end + -end % day_micros)
            for start, end in self.ranges
        )

    @property
    def days(self) -> list[date]:
        day_starts = (
            ts
            for start, end in self.whole_days().ranges
            for ts in range(start, end, micros(DAY))
        )
        return [from_micros(day_start).date() for day_start in day_starts]

    def holds(self, time_col: str) -> Column:
        """Return a predicate for rows within the span that can be pushed down to the file scan."""
        predicates = [
            f"{time_col} >= timestamp_micros({start}) AND {time_col} < timestamp_micros({end})"
            for start, end in self.ranges
        ]
        return F.expr(" OR ".join(predicates) or "false")

    def cut(self, prices: DataFrame) -> DataFrame:
        """Filter prices to the span. If present, `price_date` is used for partition pruning and then dropped."""
        if PRICE_DATE in prices.columns:
            day_ranges = [
                (start // micros(DAY), end // micros(DAY) - 1)
                for start, end in self.whole_days().ranges
            ]
            predicates = [
                f"{PRICE_DATE} BETWEEN date_from_unix_date({a}) AND date_from_unix_date({b})"
                for a, b in day_ranges
            ]
            prices = prices.filter(" OR ".join(predicates) or "false").drop(PRICE_DATE)
        return prices.filter(self.holds("ts"))
