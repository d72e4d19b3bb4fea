"""Tests for the versioned per-coin state table."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotewell.sources import state_table
from quotewell.sources.state_table import StateTable
from tests.builders import make_df
from tests.compare import assert_same_rows

SCHEMA = "coin_name string, figure int"


def upsert(table, rows, load_id):
    batch_df = make_df(table.spark, rows, SCHEMA)
    table.upsert(batch_df, batch_df.select("coin_name").distinct(), load_id)


@pytest.fixture
def table(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), SCHEMA)
    table.initialize(make_df(spark, [("a", 1), ("a", 2), ("b", 1)], SCHEMA), "seed")
    return table


def test_upsert_replaces_only_batch_coins_and_is_idempotent(table):
    upsert(table, [("a", 3)], "first")
    upsert(table, [("a", 4)], "first")
    table.initialize(make_df(table.spark, [], SCHEMA), "seed")
    assert_same_rows(table.read(), [("a", 3), ("b", 1)])
    assert_same_rows(table.read_changed(), [("a", 3)])


def test_failed_write_preserves_previous_version(table):
    failing_df = table.read().withColumn(
        "figure", F.raise_error("disk full").cast("int")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.upsert(failing_df, failing_df.select("coin_name"), "first")
    assert table.last_load() == "seed" and table.read().count() == 3
    upsert(table, [("a", 3)], "first")
    assert_same_rows(table.read(), [("a", 3), ("b", 1)])


def test_retention_deletes_only_old_versions_from_current_run(
    table, tmp_path, monkeypatch
):
    monkeypatch.setattr(state_table, "_KEPT_VERSIONS", 2)
    restarted_table = StateTable(table.spark, table.path, SCHEMA)
    for n in range(4):
        upsert(restarted_table, [("a", n)], f"load-{n}")
    assert [
        version_dir.name.split(".")[1] for version_dir in sorted(tmp_path.iterdir())
    ] == ["seed", "load-2", "load-3"]
