"""Tests for KeyedTable, the insert and upsert target of streaming jobs."""

from contextlib import suppress
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from quotewell.settings import RETAINED_VERSIONS
from quotewell.sources import files, keyed_table
from quotewell.sources.keyed_table import KeyedTable
from quotewell.sources.spans import Span
from tests.builders import at, make_df
from tests.compare import assert_same_rows

SCHEMA = "ts timestamp, name string, total bigint"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path / "table"), SCHEMA, ["ts", "name"])


def upsert(table, rows, load_id, **options):
    batch_df = make_df(table.spark, rows, SCHEMA)
    table.upsert(batch_df, load_id, Span.of(batch_df), **options)


def added_up(stored, incoming):
    return F.struct((stored.total + incoming.total).alias("total"))


def data_files(table, span=None):
    return {Path(urlparse(file).path) for file in table.read(span).inputFiles()}


def test_insert_skips_existing_keys_including_nulls(table, spark):
    table.insert(make_df(spark, [(at(), "a", 1), (at(), None, 1)], SCHEMA), "first")
    table.insert(
        make_df(spark, [(at(), "a", 2), (at(), None, 2), (at(), "b", 2)], SCHEMA),
        "second",
    )
    assert_same_rows(table.read(), [(at(), "a", 1), (at(), None, 1), (at(), "b", 2)])
    assert_same_rows(table.read_added("second"), [(at(), "b", 2)])


def test_upsert_preserves_rows_outside_span_in_rewritten_file(table):
    upsert(table, [(at(hours=1), "a", 1), (at(hours=20), "a", 1)], "first")
    upsert(table, [(at(hours=1), "a", 2)], "second")
    assert_same_rows(table.read(), [(at(hours=1), "a", 2), (at(hours=20), "a", 1)])


def test_upsert_rewrites_only_file_with_changed_key(table):
    upsert(table, [(at(), "a", 1), (at(days=1), "a", 1)], "first")
    [target_file] = [
        file for file in data_files(table) if "day=2025-03-03" in file.parts
    ]
    upsert(table, [(at(), "b", 1)], "second")
    files_before = data_files(table)
    upsert(table, [(at(), "a", 2), (at(), "b", 1)], "third")
    assert files_before - data_files(table) == {target_file} and len(
        data_files(table)
    ) == len(files_before)


def test_deleted_key_is_absent_and_can_be_reinserted(table):
    upsert(table, [(at(), "a", 1)], "first")
    upsert(
        table,
        [(at(), "a", 0), (at(), "never stored", 0)],
        "second",
        remove=F.col("total") == 0,
    )
    assert table.read().isEmpty()
    upsert(table, [(at(), "a", 5)], "third", resolve=added_up)
    assert_same_rows(table.read(), [(at(), "a", 5)])


@pytest.mark.parametrize(
    "stored", [[], [(at(), "other", 1)], [(at(), "a", 1), (at(), "other", 1)]], ids=len
)
def test_retried_load_applies_exactly_once_after_failure_at_any_step(
    spark, tmp_path, monkeypatch, stored
):
    incoming = [(at(), "a", 10), (at(), "b", 10)]
    make_folder = files.make_folder
    expected_df = (
        make_df(spark, stored + incoming, SCHEMA).groupBy("ts", "name").sum("total")
    )
    for failure_step in count():
        table, steps = (
            KeyedTable(
                spark, str(tmp_path / str(failure_step)), SCHEMA, ["ts", "name"]
            ),
            count(),
        )
        upsert(table, stored, "first")

        def fail_at_step(*args, steps=steps, failure_step=failure_step):
            if next(steps) == failure_step:
                raise InterruptedError
            make_folder(*args)

        with monkeypatch.context() as patched:
            patched.setattr(files, "make_folder", fail_at_step)
            try:
                upsert(table, incoming, "second", resolve=added_up)
            except InterruptedError:
                assert not table.has_finished("second")
        first_attempt_succeeded = table.has_finished("second")
        upsert(table, incoming, "second", resolve=added_up)
        assert_same_rows(table.read(), expected_df)
        if first_attempt_succeeded:
            assert failure_step > 0
            break


def test_ignores_uncommitted_files_from_killed_writer(table):
    upsert(table, [(at(), "a", 1)], "first")
    [file] = data_files(table)
    orphan_file = file.parents[3] / "write=killed" / file.relative_to(file.parents[2])
    orphan_file.parent.mkdir(parents=True)
    orphan_file.write_bytes(file.read_bytes())
    upsert(table, [(at(), "b", 1)], "second")
    assert_same_rows(table.read(), [(at(), "a", 1), (at(), "b", 1)])


def test_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        upsert(
            KeyedTable(spark, str(tmp_path), SCHEMA, ["ts", "name"]),
            [(at(), "a", 1)],
            "first",
        )
    assert [file.name for file in tmp_path.iterdir()] == ["notes.txt"]


def test_file_count_stays_bounded_and_span_prunes_files(table, configure, monkeypatch):
    monkeypatch.setattr(keyed_table, "_MERGED_AT_ONCE", 3)
    configure(RETAINED_VERSIONS.key, 2)
    rows = [(at(minutes=10 * n), "a", n) for n in range(26)]
    for row in rows:
        table.insert(
            make_df(table.spark, [row], SCHEMA), f"load-{row[2]}", Span(), n_rows=1
        )
        assert len(data_files(table)) <= 6
    assert_same_rows(table.read(), rows)
    assert_same_rows(table.read_added("load-3"), rows[3:4])
    assert len(data_files(table, Span.of(make_df(table.spark, rows[-1:], SCHEMA)))) == 1
    assert len(list(Path(table.path).glob("*/*"))) <= 12


def test_reader_snapshot_is_isolated_from_updates_and_compaction(table):
    upsert(table, [(at(), "a", 1)], "first")
    upsert(table, [(at(), "b", 1)], "second")
    snapshot_df = table.read()
    upsert(table, [(at(), "a", 2)], "third")
    table.compact()
    assert len(data_files(table)) == 1
    assert_same_rows(snapshot_df, [(at(), "a", 1), (at(), "b", 1)])
    assert_same_rows(table.read(), [(at(), "a", 2), (at(), "b", 1)])


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(table, monkeypatch):
    rows = [(at(), "a", 1), (at(), "b", 1)]
    make_folder = files.make_folder
    for row in rows:
        upsert(table, [row], row[1])
    for failure_step in count():
        restarted_table, steps = (
            KeyedTable(table.spark, table.path, SCHEMA, table.key),
            count(),
        )

        def fail_at_step(*args, steps=steps, failure_step=failure_step):
            if next(steps) == failure_step:
                raise InterruptedError
            make_folder(*args)

        with monkeypatch.context() as patched, suppress(InterruptedError):
            patched.setattr(files, "make_folder", fail_at_step)
            restarted_table.compact()
        assert_same_rows(table.read(), rows)
        if len(data_files(table)) == 1:
            assert failure_step > 2
            break


def test_large_load_is_split_into_independently_updatable_files(table, monkeypatch):
    monkeypatch.setattr(keyed_table, "_ROWS_PER_CORE", 10, raising=False)
    rows = [(at(minutes=n), "a", n) for n in range(31)]
    upsert(table, rows[:1], "first")
    upsert(table, rows, "second")
    files_before = data_files(table)
    assert len(files_before) == 4
    upsert(table, [(at(minutes=30), "a", -1)], "third")
    assert len(files_before - data_files(table)) == 1
    assert_same_rows(table.read(), [*rows[:30], (at(minutes=30), "a", -1)])
