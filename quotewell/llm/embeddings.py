"""Near-duplicate detection on embeddings, with a navigable small-world graph per shard.

Each pair of shards is processed in one task, where each shard's vectors query the other's graph. A task
returns link counts per vector and one edge per pair of linked nodes, never the individual links, so the
output grows linearly with the size of a duplicate cluster.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.llm.arrays import run_start_mask
from quotewell.llm.columns import select_columns
from quotewell.llm.ordering import get_shuffle_partitions
from quotewell.llm.staging import staging
from quotewell.llm.vector_shards import Shard, build_shard_index
from quotewell.operators.components import connected_components
from quotewell.operators.joins import salted_join
from quotewell.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class GraphSearchConfig:
    """Parameters for building and searching the graph indexes.

    A task holds two shards of about `shard_values` vector components each. A new node gets `degree`
    neighbours from a beam of width `build_beam`. The search beam width starts at `first_beam` and doubles
    until an audit against brute-force search reaches the target `recall`.
    """

    shard_values: int = 2**22
    min_shards: int = 4
    degree: int = 16
    build_beam: int = 48
    first_beam: int = 16
    recall: float = 0.98


def group_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    search: GraphSearchConfig = GraphSearchConfig(),
) -> DataFrame:
    """Link vectors with double-precision cosine similarity of at least `threshold`, and find the connected components.

    Reads `vec_id` and `embedding`. Returns one row per input row: `vec_id`, `n_links` (number of other rows
    linked directly), `component_id` (minimum reachable id), `kept` (whether this row has that id) and
    `audited_recall` (lowest final recall across audits of its shard's graph). Links may be missed, but there
    are no false positives.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Vectors of
    different dimensions are never linked to each other. Duplicate rows are linked, and only one is marked
    `kept`. Null ids sort last; a component with only null ids has a null `component_id` and still keeps one
    row. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    with staging(vectors_df.sparkSession) as stage:
        rows_df = stage(
            select_columns(vectors_df, "vec_id", "embedding").withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        n_values = rows_df.agg(F.sum(F.array_size("embedding"))).first()[0] or 0
        n_shards = max(math.ceil(n_values / search.shard_values), search.min_shards)
        index_df = stage(_build_shard_indexes(rows_df, n_shards, threshold, search))
        search_results_df = stage(
            _search_shard_indexes(index_df, n_shards, threshold, search)
        )
        roots_df = connected_components(
            search_results_df.filter("partner IS NOT NULL").selectExpr(
                "row AS node", "partner AS parent"
            )
        )
        recall_df = search_results_df.groupBy("shard").agg(
            F.min("recall").alias("audited_recall")
        )
        link_stats_df = (
            rows_df.select("row", "vec_id")
            .join(
                index_df.select("row", "leader", "shard").join(recall_df, "shard"),
                "row",
                "left",
            )
            .join(
                search_results_df.groupBy("row").agg(F.sum("n_links").alias("n_links")),
                "row",
                "left",
            )
            .withColumn("leader", F.coalesce("leader", "row"))
        )
        with_roots_df = salted_join(
            link_stats_df,
            roots_df.withColumnRenamed("node", "leader"),
            ["leader"],
            "left",
        )
        members_df = stage(
            with_roots_df.withColumn("root", F.coalesce("parent", "leader"))
        )
        representative = F.min(F.struct(F.isnull("vec_id"), "vec_id", "row")).alias(
            "first"
        )
        components_df = members_df.groupBy("root").agg(
            representative, F.count("*").alias("n_rows")
        )
        result_df = salted_join(
            members_df, components_df, ["root"], "inner", n_rows="n_rows"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "first.vec_id AS component_id",
            "row = first.row AS kept",
            "audited_recall",
        )
        return checkpoint_dataframe(result_df)


def _build_shard_indexes(
    rows_df: DataFrame, n_shards: int, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    def build_index(shard: pa.Table) -> pa.Table:
        return build_shard_index(shard, threshold, search.degree, search.build_beam)

    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    valid_df = rows_df.filter(
        is_finite & F.exists("embedding", lambda x: x != 0)
    ).select(
        "row",
        "embedding",
        F.size("embedding").alias("dimensions"),
        F.xxhash64("row").alias("draw"),
    )
    sharded_df = valid_df.withColumn(
        "shard", F.pmod("draw", F.lit(n_shards)).cast("int")
    ).repartitionById(n_shards, "shard")
    graph_schema = "node long, leader long, neighbours array<array<int>>"
    return sharded_df.groupBy("shard", "dimensions").applyInArrow(
        build_index,
        f"shard int, dimensions int, row long, embedding array<double>, {graph_schema}",
    )


def _search_shard_indexes(
    index_df: DataFrame, n_shards: int, threshold: float, search: GraphSearchConfig
) -> DataFrame:
    def search_pair(pair_table: pa.Table) -> pa.Table:
        return _search_shard_pair(pair_table, threshold, search)

    n_tasks = min(
        n_shards * (n_shards + 1) // 2,
        max(get_shuffle_partitions(index_df.sparkSession), n_shards),
    )
    pairs_df = (
        index_df.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        .withColumns(
            {
                "low": F.least("shard", "other"),
                "high": F.greatest("shard", "other").cast("long"),
            }
        )
        .withColumn("task", F.expr(f"int((high * (high + 1) DIV 2 + low) % {n_tasks})"))
    )
    grouped_pairs = pairs_df.repartitionById(n_tasks, "task").groupBy(
        "task", "low", "high", "dimensions"
    )
    return grouped_pairs.applyInArrow(
        search_pair, "shard long, recall double, row long, n_links long, partner long"
    )


def _search_shard_pair(
    pair_table: pa.Table, threshold: float, search: GraphSearchConfig
) -> pa.Table:
    """Search two shards against each other, or one shard against itself.

    Returns three kinds of rows: a recall audit (`shard`, `recall`), a vector's link count (`row`, `n_links`),
    and an edge between the leader rows of two nodes (`row`, `partner`).
    """
    schema = pa.schema(
        {
            "shard": "int64",
            "recall": "float64",
            "row": "int64",
            "n_links": "int64",
            "partner": "int64",
        }
    )
    shard_ids = sorted({pair_table["low"][0].as_py(), pair_table["high"][0].as_py()})
    shard_tables = [
        pair_table.filter(pc.field("shard") == shard_id) for shard_id in shard_ids
    ]
    if not all(shard_tables):
        return schema.empty_table()
    shards = [Shard(table, threshold) for table in shard_tables]
    results, node_pairs = [], []
    for shard_id, index_shard, query_shard in zip(shard_ids, shards, reversed(shards)):
        beam_width, recall = index_shard.audit(
            query_shard.units, search.first_beam, search.recall
        )
        query_indices, nodes = index_shard.near_nodes(query_shard.units, beam_width)
        node_pairs.append(np.stack([nodes, query_shard.nodes[query_indices]]))
        results.append({"shard": [shard_id], "recall": [recall]})
    # Deduplicate node pairs across both search directions so that each is verified once.
    candidates = [node_pairs[0], node_pairs[-1][::-1]]
    if len(shards) == 1:
        candidates.append(np.stack([shards[0].nodes] * 2))
    results += _verify_candidate_pairs(
        shards[0], shards[-1], np.unique(np.concatenate(candidates, axis=1), axis=1)
    )
    return pa.concat_tables(
        [schema.empty_table(), *map(pa.table, results)], promote_options="default"
    )


def _verify_candidate_pairs(
    left: Shard, right: Shard, node_pairs: np.ndarray
) -> list[dict]:
    """Count links per vector across the sorted node pairs, and emit an edge for each pair with at least one link."""
    if left is right:
        node_pairs = node_pairs[
            :, (node_pairs[0] != node_pairs[1]) | (left.sizes[node_pairs[0]] > 1)
        ]
    left_nodes, right_nodes = node_pairs
    left_counts = np.zeros(len(left.rows), np.int64)
    right_counts = np.zeros(len(right.rows), np.int64)
    is_linked = np.zeros(len(left_nodes), bool)
    run_starts = np.flatnonzero(run_start_mask(left_nodes))
    for start, end in zip(run_starts, [*run_starts[1:], len(left_nodes)]):
        query_indices = right.members(right_nodes[start:end])
        query_counts, member_counts = left.links_with(
            left_nodes[start], right.units[query_indices]
        )
        left_counts[left.members(left_nodes[start : start + 1])] += member_counts
        right_counts[query_indices] += query_counts
        is_linked[start:end] = np.isin(
            right_nodes[start:end], right.nodes[query_indices[query_counts > 0]]
        )
    edges = {
        "row": left.rows[left.firsts[left_nodes[is_linked]]],
        "partner": right.rows[right.firsts[right_nodes[is_linked]]],
    }
    # Within one shard, each link was counted from both ends, and vectors that share a node also matched themselves.
    intra_shard_counts = [(left, left_counts - (left.sizes[left.nodes] > 1))]
    link_counts = (
        intra_shard_counts
        if left is right
        else [(left, left_counts), (right, right_counts)]
    )
    return [
        edges,
        *({"row": shard.rows[n > 0], "n_links": n[n > 0]} for shard, n in link_counts),
    ]
