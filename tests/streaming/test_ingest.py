"""Tests that the collector and stream processor neither lose nor duplicate records."""

import json
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from quotewell.functions.times import SECOND
from quotewell.jobs import reports
from quotewell.jobs.catalog import load_sql
from quotewell.schemas import MESSAGES_SCHEMA, SNAPSHOTS_SCHEMA
from quotewell.sources import keyed_table
from quotewell.sources.tables import read_folder, read_prices
from quotewell.streaming import replay
from quotewell.streaming.collector import Collector
from quotewell.streaming.ingest import Ingest, apply_starting_offsets
from quotewell.streaming.oversight import BatchPreviews, DailyReports
from tests.builders import at, make_df, message, make_quote_message
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_tables import ROWS
from tests.streaming.feeds import Feed, split_with_late_arrivals


def parse_poll_quotes(status, body):
    try:
        coins = json.loads(body) if status < 400 else {}
    except (TypeError, ValueError):
        return {}
    return {
        coin: value for coin, value in dict(coins).items() if isinstance(value, dict)
    }


def test_collector_publishes_each_quote_once_partitioned_by_coin(
    spark, tmp_path, destination
):
    polls = ROWS["price_snapshots"]
    forwarded_counts = []
    published_df = Feed(spark, tmp_path / "polls", SNAPSHOTS_SCHEMA).deliver(
        [polls[:100], [], polls[80:]],
        lambda: Collector(
            spark,
            destination,
            forward=lambda batch_df: forwarded_counts.append(batch_df.count()),
        ),
    )
    expected = {
        (poll[0], coin): value
        for poll in polls
        for coin, value in parse_poll_quotes(*poll[-2:]).items()
    }
    records = published_df.collect()
    assert {
        (row.msg_offset, row.msg_key.decode()): json.loads(row.msg_value)
        for row in records
    } == expected
    assert len(records) == sum(forwarded_counts) == len(expected)
    assert len({(row.msg_key, row.msg_partition) for row in records}) == len(
        {row.msg_key for row in records}
    )


def test_ingest_does_not_depend_on_arrival_order(spark, odd_dir, messages, destination):
    def make_job():
        return Ingest(spark, destination, read_prices(spark, odd_dir))

    messages.deliver(
        reversed(split_with_late_arrivals(ROWS["price_messages"])), make_job
    )
    assert_same_rows(
        make_job().read_with_origin(), run_sql(odd_dir, load_sql("ingest_into_history"))
    )
    quarantined_df = make_job().quarantine.read()
    assert_same_rows(
        quarantined_df.select(
            "msg_partition", "msg_offset", "ts", "reason", F.octet_length("msg_value")
        ),
        run_sql(odd_dir, load_sql("message_rejects")),
    )


def test_ingest_reports_each_batch_and_writes_nothing_for_empty_batch(
    spark, messages, destination
):
    job = Ingest(spark, destination)
    valid = make_quote_message("a", 1.0, 0, at())
    malformed = message("a", "garbled", 1, at())
    assert job.catch_up(messages.land([])).isEmpty()
    assert not list(Path(destination).rglob("*.parquet"))
    messages.deliver(
        [
            [valid, valid, malformed],
            [valid, make_quote_message("b", 1.0, 2, at(hours=1))],
        ],
        lambda: job,
    )
    assert [report[1:-1] for report in collect_sorted_rows(job.read_reports())] == [
        (3, 1, 1, at(), at()),
        (2, 1, 0, at(), at(hours=1)),
    ]
    assert collect_sorted_rows(job.quarantine.read()) == [
        (0, 1, at(), b"a", b"garbled", "malformed")
    ]


def test_failed_write_stops_job_and_batch_is_retried_on_restart(
    spark, messages, destination
):
    delivered = []

    def failing_sink(_):
        raise ConnectionError("the database is down")

    def run_ingest(sink, coin, offset):
        return Ingest(spark, destination, forward=sink).catch_up(
            messages.land([make_quote_message(coin, 1.0, offset, at())])
        )

    def recording_sink(batch_df):
        delivered.append([row.coin_name for row in batch_df.collect()])

    run_ingest(recording_sink, "before", 0)
    with pytest.raises(StreamingQueryException, match="the database is down"):
        run_ingest(failing_sink, "during", 1)
    assert run_ingest(recording_sink, "after", 2).count() == 3
    assert delivered == [["before"], ["during"], ["after"]]


def test_lost_checkpoint_does_not_create_duplicates(
    spark, messages, destination, tmp_path
):
    Ingest(spark, destination).catch_up(
        messages.land([make_quote_message("a", 1.0, 0, at())])
    )
    prices_df = Ingest(spark, destination).catch_up(
        messages.land([make_quote_message("b", 2.0, 1, at())]), str(tmp_path / "new")
    )
    assert_same_rows(prices_df, [(at(), "a", 1.0), (at(), "b", 2.0)])


def test_latest_starting_offsets_are_not_recomputed_on_restart(
    spark, messages, destination
):
    def run_ingest(stream_df):
        checkpoint_dir = f"{destination}/progress"
        backlog_df = read_folder(spark, str(messages.folder), MESSAGES_SCHEMA)
        return Ingest(spark, destination).catch_up(
            apply_starting_offsets(stream_df, backlog_df, "latest", checkpoint_dir)
        )

    assert run_ingest(
        messages.land([make_quote_message("backlog", 1.0, 5, at())])
    ).isEmpty()
    prices_df = run_ingest(
        messages.land(
            [
                make_quote_message("while down", 1.0, 6, at()),
                make_quote_message("new partition", 1.0, 0, at(), 1),
            ]
        )
    )
    assert {row.coin_name for row in prices_df.collect()} == {
        "while down",
        "new partition",
    }


def test_running_job_ingests_files_as_they_arrive(spark, messages, destination):
    job = Ingest(spark, destination)
    query = job.start(
        messages.land([make_quote_message("a", 1.0, 0, at())]), trigger=SECOND / 5
    )
    try:
        query.processAllAvailable()
        messages.land([make_quote_message("b", 1.0, 1, at())])
        deadline = time.monotonic() + 60
        while job.read_reports().count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.read().count() == 2


def test_reports_read_ingested_table_and_later_batch_finalizes_day(
    spark, messages, destination, tmp_path
):
    def make_job():
        return DailyReports(
            spark, destination, table=str(tmp_path / "price_history.parquet")
        )

    quotes = [
        make_quote_message("a", price, hour, at(hours=hour))
        for hour, price in [(1, 100.0), (2, 150.0), (25, 300.0)]
    ]
    daily_reports_df = messages.deliver([[quote] for quote in quotes], make_job)
    assert_same_rows(
        daily_reports_df, [(at().date(), "a", 2, at(hours=2), 150.0, 50.0, None, None)]
    )
    assert_same_rows(
        reports.analysis_all_coins(spark, str(tmp_path)),
        [("a", at(hours=25), 300.0, 100.0, 200.0, None)],
    )
    assert len(read_prices(spark, str(tmp_path)).inputFiles()) == 2


def test_close_day_does_not_rewrite_large_history(
    spark, destination, configure, monkeypatch
):
    monkeypatch.setattr(keyed_table, "_FULL_ROWS", 30)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    job = DailyReports(
        spark,
        destination,
        make_df(spark, [(at(minutes=n), "a", 1.0) for n in range(100)]),
    )
    job.prepare()
    files_before = set(job.ingest.read().inputFiles())
    job.close_day(at())
    assert set(job.ingest.read().inputFiles()) == files_before
    assert_same_rows(
        job.read(), [(at().date(), "a", 100, at(minutes=99), 1.0, 0.0, None, None)]
    )


def test_preview_covers_entire_multi_file_replay_batch(spark, destination, monkeypatch):
    monkeypatch.setattr(replay, "_FILE_ROWS", 10, raising=False)
    quotes = [make_quote_message("a", 1.0 + n, n, at(minutes=n)) for n in range(30)]
    job = BatchPreviews(spark, destination, n_rows=1)
    assert list(
        replay.replay(
            make_df(spark, quotes + quotes[:5], MESSAGES_SCHEMA), job, job.period
        )
    ) == [(at(), None)]
    assert len(list(Path(destination, "replay").rglob("*.parquet"))) == 3
    assert_same_rows(
        job.read(), [(at(), 1, at(), "a", 1.0, 30, 0, at(), at(minutes=29))]
    )
    assert job.ingest.read().count() == 30


def test_preview_counts_duplicate_records_once(spark, messages, destination):
    valid = make_quote_message("a", 1.0, 0, at())
    malformed = message("a", "garbled", 1, at())
    previews_df = BatchPreviews(spark, destination).catch_up(
        messages.land([valid, malformed, valid, malformed])
    )
    assert_same_rows(previews_df, [(at(), 1, at(), "a", 1.0, 2, 1, at(), at())])
