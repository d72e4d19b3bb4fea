"""Partition a corpus into shards of nearly equal byte size using Karmarkar-Karp differencing."""

import heapq
import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.llm.columns import restore_input_columns, stash_input_columns
from quotewell.llm.ordering import with_exclusive_prefix_sum
from quotewell.llm.staging import Stage, staging
from quotewell.operators.joins import salted_join
from quotewell.workspace import checkpoint_dataframe

# A group is heavy if its size exceeds a block's average bytes per shard divided by this value.
_LIGHT_GROUPS_PER_SHARE = 8


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group_by: str = "text",
    seed: int = 0,
    block_groups: int = 2**14,
) -> DataFrame:
    """Assign each document to one of `n_shards` shards, keeping rows with the same `group_by` value together.

    Returns the input rows with `size` (UTF-8 bytes of the text, plus 1 for a newline), `shard` and `slot`
    (zero-based row number within the shard, shuffled by `seed`). Each task runs differencing on about
    `block_groups` groups at a time.

    Null or empty text has size 1, and all nulls in `group_by` form one group. A group or text larger than
    the average shard gets its own shard. Ties are broken by hash, so results are deterministic. Duplicate rows
    and null ids get slots like any other row. With fewer groups than shards, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    derived_columns = {
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "group": F.xxhash64(F.col(f"`{group_by}`")),
        "draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
    }
    df = stash_input_columns(docs, "doc_id", "text", group_by)
    df = df.select(
        *stash_input_columns(docs).columns,
        *(column.alias(name) for name, column in derived_columns.items()),
    )
    with staging(docs.sparkSession) as stage:
        groups_df = stage(
            df.groupBy("group").agg(
                F.sum("size").alias("bytes"), F.count("*").alias("n_rows")
            )
        )
        assignment_dfs, _ = _assign_groups_to_shards(
            groups_df,
            n_shards,
            max(block_groups, 8 * _LIGHT_GROUPS_PER_SHARE * n_shards),
            stage,
        )
        assignments_df = checkpoint_dataframe(
            reduce(DataFrame.unionByName, assignment_dfs).drop("bytes")
        )
    sharded_df = salted_join(df, assignments_df, ["group"], "inner", n_rows="n_rows")
    numbered_df = with_exclusive_prefix_sum(
        sharded_df, "shard", "draw", F.lit(1)
    ).withColumnRenamed("before", "slot")
    return restore_input_columns(numbered_df, docs, "size", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as a new Parquet table, partitioned by shard and sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def partition_by_differencing(sizes: list[int], loads: list[float]) -> list[int]:
    """Return the shard index for each size, given the existing shard loads.

    Each size starts as its own partial partition, and the loads form one more. The two with the largest
    spread are merged, pairing the largest subset of one with the smallest of the other, until one remains.
    """
    n_sizes, n_shards = len(sizes), len(loads)
    # A partition lists its non-empty subsets as (sum, max member), by descending sum. Shards are members too.
    initial_partition = sorted(
        ((load, n_sizes + shard) for shard, load in enumerate(loads)), reverse=True
    )
    heap = [(-size, member, [(size, member)]) for member, size in enumerate(sizes)]
    heap.append(
        (initial_partition[-1][0] - initial_partition[0][0], n_sizes, initial_partition)
    )
    heapq.heapify(heap)
    parents = list(range(n_sizes + n_shards))
    while len(heap) > 1:
        (_, partition_id, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        left_split = n_shards - len(right)
        right_split = n_shards - len(left)
        subsets = left[:left_split] + right[:right_split]
        for (left_sum, member), (right_sum, other_member) in zip(
            left[left_split:], reversed(right[right_split:])
        ):
            parents[min(member, other_member)] = max(member, other_member)
            subsets.append((left_sum + right_sum, max(member, other_member)))
        subsets.sort(reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == n_shards else 0
        heapq.heappush(heap, (min_sum - subsets[0][0], partition_id, subsets))
    for member in reversed(range(n_sizes)):
        parents[member] = parents[parents[member]]
    return [member - n_sizes for member in parents[:n_sizes]]


def _assign_groups_to_shards(
    groups_df: DataFrame, n_shards: int, block_groups: int, stage: Stage
) -> tuple[list[DataFrame], np.ndarray]:
    """Assign a `shard` to each group. Returns the assignments as a list of DataFrames, and the bytes per shard.

    Heavy groups are assigned first, as in single-machine differencing. They are at most a quarter of all groups,
    so the recursion terminates. Blocks of light groups then run in parallel, each correcting its share of the
    imbalance left by the heavy groups. One block is reserved for a final pass over the remaining imbalance.
    """
    n_groups, total_bytes = groups_df.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    n_blocks = max(math.ceil(n_groups / block_groups), 1)
    blocks_df = groups_df.withColumn("block", F.pmod("group", F.lit(n_blocks)))
    if n_blocks == 1:
        assignment_dfs = []
        loads = np.zeros(n_shards, np.int64)
        passes = [blocks_df]
    else:
        is_heavy = F.col("bytes") > total_bytes / (
            n_blocks * n_shards * _LIGHT_GROUPS_PER_SHARE
        )
        assignment_dfs, loads = _assign_groups_to_shards(
            groups_df.filter(is_heavy), n_shards, block_groups, stage
        )
        passes = [
            blocks_df.filter(~is_heavy).filter(predicate)
            for predicate in ("block > 0", "block = 0")
        ]
    for pass_df in passes:
        assignment_dfs.append(
            stage(
                _assign_blocks_by_differencing(
                    pass_df, loads.copy(), total_bytes - loads.sum()
                )
            )
        )
        for shard, n_bytes in (
            assignment_dfs[-1].groupBy("shard").sum("bytes").collect()
        ):
            loads[shard] += n_bytes
    return assignment_dfs, loads


def _assign_blocks_by_differencing(
    blocks_df: DataFrame, loads: np.ndarray, unassigned_bytes: int
) -> DataFrame:
    def assign_block(block: pa.Table) -> pa.Table:
        block = block.drop_columns("block").sort_by("group")
        sizes = block["bytes"].to_pylist()
        shards = partition_by_differencing(
            sizes, (loads * (sum(sizes) / unassigned_bytes)).tolist()
        )
        return block.append_column("shard", pa.array(shards, pa.int32()))

    return blocks_df.groupBy("block").applyInArrow(
        assign_block, "group long, bytes long, n_rows long, shard int"
    )
