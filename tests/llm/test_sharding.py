"""Tests for sharding by the differencing method: balanced byte sizes, co-located groups and contiguous slots."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from quotewell.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from quotewell.settings import TASK_ROWS
from tests.builders import make_df
from tests.llm.builders import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


def compute_shard_loads(sizes, shards):
    loads = Counter()
    for size, shard in zip(sizes, shards, strict=True):
        loads[shard] += size
    return sorted(loads.values())


def validate_shard_loads(rows):
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in rows:
        assert row["size"] == len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.text].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    return compute_shard_loads(
        [row["size"] for row in rows], [row.shard for row in rows]
    )


@pytest.mark.parametrize(
    "n_shards, loads", [(1, [30]), (2, [14, 16]), (3, [8, 11, 11])]
)
def test_differencing_matches_textbook_partitions(n_shards, loads):
    sizes = [8, 7, 6, 5, 4]
    assert (
        compute_shard_loads(sizes, partition_by_differencing(sizes, [0] * n_shards))
        == loads
    )


def test_differencing_accounts_for_existing_shard_loads():
    assert partition_by_differencing([6, 3, 2], [0, 8, 5]) == [0, 2, 0]


@pytest.mark.parametrize(
    "n_copies", [500, 2500], ids=["a heavy group", "a group above a fair share"]
)
def test_blockwise_sharding_is_as_balanced_as_single_task(spark, configure, n_copies):
    configure(TASK_ROWS.key, 100)
    rng = random.Random(4)
    texts = [f"{n} " + "x" * int(rng.lognormvariate(4, 1.2)) for n in range(3000)] + [
        "hot" * 50
    ] * n_copies
    rows = assign_shards(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), 4, block_groups=256
    ).collect()
    loads = validate_shard_loads(rows)
    if n_copies == 2500:
        assert loads.pop() == 151 * n_copies
    assert loads[-1] - loads[0] <= 4 and len(rows) == len(texts + EDGE_CASE_TEXTS)


def test_handles_edge_case_rows_conflicting_columns_and_more_shards_than_groups(spark):
    docs = with_conflicting_columns(
        make_df(
            spark,
            [(1, "a"), (1, "a"), (None, "a"), (None, None), (2, None), (3, "é")],
            DOCS_SCHEMA,
        )
    )
    sharded_df = assign_shards(docs, 8)
    assert validate_shard_loads(sharded_df.collect()) == [2, 3, 6]
    assert_extra_columns_preserved(sharded_df, replaced=("size", "shard", "slot"))


def test_written_shards_colocate_sources_and_are_sorted_by_slot(spark, tmp_path):
    docs = make_df(
        spark,
        [(n, "x" * n, f"source {n % 7}") for n in range(200)],
        f"{DOCS_SCHEMA}, source string",
    )
    write_shards(assign_shards(docs, 3, group_by="source"), str(tmp_path / "shards"))
    shards = [
        pq.read_table(sorted(shard_dir.glob("*.parquet")))
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sorted(len(shard["source"].unique()) for shard in shards) == [2, 2, 3]
