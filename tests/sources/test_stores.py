"""Tests for the date-partitioned table, batch store, JSON Lines I/O and Kafka record conversion."""

import math

import pytest

from quotewell.plans.messages import encode
from quotewell.schemas import MESSAGES_SCHEMA, SNAPSHOTS_SCHEMA, column_names
from quotewell.sources import kafka
from quotewell.sources.batch_store import BatchStore
from quotewell.sources.day_table import DatePartitionedTable, PrimaryKeyViolation
from quotewell.sources.json_lines import read_records, write_records
from tests.builders import at, make_df, make_quote_message
from tests.compare import assert_same_rows

KAFKA_RECORDS_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def test_reload_overwrites_only_matching_date_partition(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path))
    table.load(
        make_df(
            spark,
            [(at(microseconds=-1), "a", None), (at(), "a", 1.0), (at(), "b", 1.0)],
        )
    )
    previous_day_files = list(tmp_path.glob("price_date=2025-03-02/*.parquet"))
    table.load(make_df(spark, [(at(hours=23), "a", 2.0)]))
    assert_same_rows(
        table.read().drop("price_date"),
        [(at(microseconds=-1), "a", None), (at(hours=23), "a", 2.0)],
    )
    assert len(previous_day_files) == 1 and previous_day_files[0].exists()


@pytest.mark.parametrize(
    "offender", [(None, "a", 1.0), (at(), None, 1.0), (at(), "a", 2.0)]
)
def test_load_with_null_or_duplicate_key_writes_nothing(spark, tmp_path, offender):
    with pytest.raises(PrimaryKeyViolation):
        DatePartitionedTable(spark, str(tmp_path)).load(
            make_df(spark, [(at(), "a", 1.0), offender])
        )
    assert not any(tmp_path.iterdir())


def test_retried_batch_overwrites_previous_attempt(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    duplicate_rows = [(at(), "b", math.inf)] * 2
    store.write_batch(make_df(spark, [(at(), "a", 1.0)]), 1)
    store.write_batch(make_df(spark, [(at(), "stray", 1.0)]), 2)
    store.write_batch(make_df(spark, duplicate_rows), 2)
    store.write_batch(make_df(spark, duplicate_rows), 2)
    assert_same_rows(
        store.read(), [(1, at(), "a", 1.0), *((2, *row) for row in duplicate_rows)]
    )


def test_json_lines_round_trip_preserves_microseconds_nulls_and_line_breaks(
    spark, tmp_path
):
    polls = [
        (1, 2, at(microseconds=7), "usd", None, None),
        (2, 2, at(), "", 200, '{\r\n" ": ""}'),
    ]
    write_records(make_df(spark, polls, SNAPSHOTS_SCHEMA), str(tmp_path / "landed"))
    assert_same_rows(
        read_records(spark, str(tmp_path / "landed"), SNAPSHOTS_SCHEMA), polls
    )


def test_converts_between_kafka_records_and_messages(spark):
    record = make_quote_message("a", 1.5, offset=9, ts=at(), partition=3)
    messages_df = kafka.from_records(make_df(spark, [record], KAFKA_RECORDS_SCHEMA))
    assert messages_df.columns == column_names(MESSAGES_SCHEMA)
    assert_same_rows(messages_df, [record])

    records_df = kafka.to_records(encode(make_df(spark, [(at(), "a", 1.5)]), "topic"))
    assert records_df.columns == ["key", "value", "topic", "timestamp"]
    assert_same_rows(records_df, [(b"a", b'{"usd":1.5}', "topic", at())])


def test_empty_retry_clears_only_its_own_batch(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    for batch_id, rows in [
        (1, [(at(), "a", 1.0)]),
        (2, [(at(), "stray", 1.0)]),
        (2, []),
    ]:
        store.write_batch(make_df(spark, rows), batch_id)
    assert_same_rows(store.read(), [(1, at(), "a", 1.0)])
