"""Tests for jobs that write output, which must round-trip and be unchanged by a rerun."""

import json
import math
import random
import struct

import pytest

from quotewell.jobs import collection, ingestion, reports
from quotewell.jobs.catalog import load_sql
from tests.builders import EDGE_CASE_NAMES, INVALID_PRICES, at
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import write_tables


def test_republished_prices_round_trip_exactly(spark, tmp_path):
    rng = random.Random(16)
    prices = [
        *INVALID_PRICES,
        5e-324,
        1.7976931348623157e308,
        2e23,
        *struct.unpack("2000d", rng.randbytes(16_000)),
    ]
    rows = [
        (at(microseconds=n), rng.choice(EDGE_CASE_NAMES), price)
        for n, price in enumerate(prices)
    ]
    written_df = ingestion.history_republish(
        spark, write_tables(tmp_path, {"price_history": rows})
    )

    finite_rows = [row for row in rows if row[2] is not None and math.isfinite(row[2])]
    expected = [
        (ts, coin.encode().hex().upper(), price) for ts, coin, price in finite_rows
    ]
    assert_same_rows(written_df.drop("value_text"), expected, tolerance=0)
    assert all(
        json.loads(row.value_text) == {"usd": row.price_usd}
        for row in written_df.collect()
    )


def test_published_messages_match_polled_usd_prices(spark, odd_dir):
    published_df = collection.collector_publish(spark, odd_dir, topic="other").filter(
        "price_usd IS NOT NULL"
    )
    usd_quotes_sql = f"FROM ({load_sql('snapshot_quotes')}) WHERE currency = 'usd'"
    expected = run_sql(
        odd_dir,
        f"SELECT snapshot_id, coin_name, 'other', polled_at, price {usd_quotes_sql}",
    )
    assert_same_rows(published_df.drop("value_text"), expected, tolerance=0)


def test_exported_json_includes_all_fields(spark, odd_dir):
    fields = [
        "coin_name",
        "current_price",
        "change_1h_pct",
        "change_24h_pct",
        "change_7d_pct",
    ]
    exported_df = reports.analysis_json_export(spark, odd_dir)
    assert_same_rows(
        exported_df.select(*fields),
        run_sql(odd_dir, load_sql("analysis_all_coins")).select(fields),
    )
    for row in exported_df.collect():
        assert list(json.loads(row.json_text).items()) == [
            (name, row[name]) for name in fields
        ]
        assert row.n_members == 5
