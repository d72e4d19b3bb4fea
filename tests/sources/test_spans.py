"""Tests for Span, the time ranges that limit what a micro-batch reads."""

from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st

from quotewell.functions.times import HOUR
from quotewell.sources.spans import Span
from quotewell.sources.tables import read_prices
from tests.builders import at, make_df
from tests.compare import get_physical_plan


@settings(derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-5000, 5000), st.integers(1, 30)),
        min_size=60,
        max_size=120,
    )
)
def test_span_covers_all_intervals_with_bounded_range_count(intervals):
    span = Span.covering((start, start + length) for start, length in intervals)
    bounds = [bound for pair in span.ranges for bound in pair]
    assert len(span.ranges) <= 32 and bounds == sorted(set(bounds))
    for start, length in intervals:
        assert any(
            lower <= start and start + length <= upper for lower, upper in span.ranges
        )


def test_span_lists_only_overlapping_days(spark):
    span = Span.of(
        make_df(spark, [(at(minutes=5), "a", 1.0), (at(days=3, minutes=-1), "a", 1.0)])
    )
    assert span.days == [date(2025, 3, 3), date(2025, 3, 5)]
    assert span.widened(before=HOUR).days == [
        date(2025, 3, 2),
        date(2025, 3, 3),
        date(2025, 3, 5),
    ]
    assert not Span.of(make_df(spark, []))


def test_span_filter_is_pushed_down_to_scan(spark, odd_dir):
    filtered_df = read_prices(spark, odd_dir).filter(Span.of_steps([5]).holds("ts"))
    assert "PushedFilters: [IsNotNull(ts), GreaterThanOrEqual(ts" in get_physical_plan(
        filtered_df
    )
