"""With late rows and a restart before every batch, each stream ends at what SQL states over all its input."""

import pytest

from quotewell.jobs.catalog import load_sql
from quotewell.schemas import REQUESTS_SCHEMA, TABLE_SCHEMAS
from quotewell.sources.tables import read_prices
from quotewell.streaming.alerts import MoveAlerts
from quotewell.streaming.live import LiveAnalysis, LiveChart
from quotewell.streaming.requests import NextQuotes, union_requests_and_prices
from quotewell.streaming.windows import (
    Candles,
    FeedSpells,
    IngestHealth,
    SlidingAverage,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.jobs.runs import side_by_side
from tests.odd_tables import ROWS
from tests.streaming.feeds import Feed, split_with_late_arrivals

SQL_NAMES_BY_JOB = {
    MoveAlerts: "stream_move_alerts",
    LiveAnalysis: "live_analysis_stream",
    Candles: "stream_minute_candles",
    FeedSpells: "stream_feed_sessions",
    IngestHealth: "stream_ingest_health",
    LiveChart: "live_chart_stream",
    SlidingAverage: "stream_sliding_average",
}


@pytest.fixture(scope="module")
def results(spark, odd_dir, tmp_path_factory):
    scratch = tmp_path_factory.mktemp("streams")

    def final_rows(job):
        session = spark.newSession()
        table = (
            "price_history" if job in (MoveAlerts, SlidingAverage) else "price_messages"
        )
        history = (
            [read_prices(session, odd_dir)] if job in (LiveAnalysis, LiveChart) else []
        )
        feed = Feed(session, scratch / job.__name__, TABLE_SCHEMAS[table])
        destination = str(scratch / SQL_NAMES_BY_JOB[job])
        return collect_sorted_rows(
            feed.deliver(
                split_with_late_arrivals(ROWS[table]),
                lambda: job(session, destination, *history),
            )
        )

    with side_by_side(spark, final_rows, SQL_NAMES_BY_JOB) as results:
        yield results


def test_calls_meet_prices_that_come_before_or_after_them(
    spark, odd_dir, prices, destination, tmp_path
):
    requests = Feed(spark, tmp_path / "requests", REQUESTS_SCHEMA)
    early, late, stragglers = split_with_late_arrivals(ROWS["api_requests"])
    for calls, quotes in zip(
        [late, early, stragglers], split_with_late_arrivals(ROWS["price_history"])
    ):
        result = NextQuotes(spark, destination).catch_up(
            union_requests_and_prices(requests.land(calls), prices.land(quotes))
        )
    assert_same_rows(result, run_sql(odd_dir, load_sql("stream_request_quotes")))
