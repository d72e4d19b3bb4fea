"""Approximate nearest neighbour search over unit vectors using an inverted file (IVF) index.

Centroids are sampled from the vectors, so dense regions get more cells. Each vector is indexed under its
nearest centroid and probes several nearby cells. The probe count is calibrated by running a brute-force
search for a few sample queries and checking which cells hold their true neighbours. Duplicate vectors are
queried once, and oversized cells are split into shards, all of which are searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.operators.joins import salted_join
from quotewell.workspace import checkpoint_dataframe

_MAX_CELLS = 65_536
_TRIALS = 256
_SCORE_BATCH_SIZE = 4_000_000

# ID of a fallback cell that every query probes, so that no query ends up with too few matches.
_RESERVE = -1


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each item's approximate top `k` matches in other groups by dot product, with a target `recall`.

    Each item has a `group`, a `name` that is unique within the group, and a unit `vector`.
    """

    k: int
    recall: float = 0.97
    shard_rows: int = 2_000

    def run(self, items: DataFrame) -> DataFrame:
        """Return matches as `group`, `name`, `place` (rank), `match_group`, `match_name` and exact `similarity`."""
        if self.k < 1:
            raise ValueError(f"at least one match must be asked for, not {self.k}")
        items = checkpoint_dataframe(items)
        # Keep at most k duplicates of a vector per group; more cannot improve any query's matches.
        capped_items = _first(items, ["group", "vector"], ["name"], self.k, "copy_no")
        centroids = _compute_centroids(items)
        assigned = checkpoint_dataframe(
            _assign_nearest_centroids(
                capped_items, centroids, self._probes_needed(items, centroids)
            )
        )
        queries = assigned.filter("copy_no = 1")

        indexed = assigned.selectExpr("group", "name", "vector", "cells[0] AS cell")
        probes = queries.selectExpr(
            "group",
            "name",
            "vector",
            f"explode(array_append(cells, {_RESERVE})) AS cell",
        )
        candidates = (
            self._search_cells(probes, indexed.unionByName(self._reserve(indexed)))
            .groupBy("group", "name", "match_group", "match_name")
            .agg(F.max("similarity").alias("similarity"))
        )
        by_similarity = [F.desc("similarity"), "match_group", "match_name"]
        top_matches = _first(
            candidates, ["group", "name"], by_similarity, self.k, "place"
        )
        matches_by_vector = top_matches.join(queries, ["group", "name"]).drop("name")
        return salted_join(
            items, matches_by_vector, ["group", "vector"], "inner", fan_out=self.k
        ).select("group", "name", "place", "match_group", "match_name", "similarity")

    def _probes_needed(self, items: DataFrame, centroids: np.ndarray) -> int:
        """Estimate from sample queries how many cells must be probed to reach the target recall."""
        sample_queries = (
            items.orderBy(F.xxhash64("group", "name")).limit(_TRIALS).toArrow()
        )
        if sample_queries.num_rows == 0:
            return 1
        vectors = _as_matrix(sample_queries["vector"].combine_chunks())
        groups = sample_queries["group"].to_numpy()
        k = self.k

        def find_top_k_per_batch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                candidate_groups = batch["group"].to_numpy(zero_copy_only=False)
                query_idx, match_idx, similarity = _find_top_k_matches(
                    vectors, groups, _as_matrix(batch["vector"]), candidate_groups, k
                )
                yield pa.record_batch(
                    {
                        "trial": query_idx,
                        "vector": batch["vector"].take(match_idx),
                        "similarity": similarity,
                    }
                )

        batch_matches = items.mapInArrow(
            find_top_k_per_batch,
            "trial bigint, vector array<double>, similarity double",
        )
        cell_ranks = [0]
        for match in _first(
            batch_matches, ["trial"], [F.desc("similarity")], k, "place"
        ).collect():
            centroid_scores = centroids @ vectors[match.trial]
            cell_ranks.append(
                (
                    centroid_scores
                    > centroid_scores[np.argmax(centroids @ match.vector)]
                ).sum()
            )
        return int(np.quantile(cell_ranks, self.recall, method="higher")) + 1

    def _reserve(self, indexed: DataFrame) -> DataFrame:
        """Build the fallback cell: up to 2k items, at most k per group, so each query gets k matches if they exist."""
        fallback_items = (
            _first(indexed, ["group"], ["name"], self.k, "no")
            .orderBy("no", "group")
            .limit(2 * self.k)
        )
        return fallback_items.drop("no").withColumn("cell", F.lit(_RESERVE))

    def _search_cells(self, probes: DataFrame, indexed: DataFrame) -> DataFrame:
        combined = probes.withColumn("asks", F.lit(True)).unionByName(
            indexed.withColumn("asks", F.lit(False))
        )
        is_query = F.col("asks")

        def count_shards(on_side: Column) -> Column:
            return F.greatest(F.ceil(F.count_if(on_side) / self.shard_rows), F.lit(1))

        def assign_shards(on_hashed_side: Column, shard_count_col: str) -> Column:
            hashed_shard = F.array(F.pmod(F.xxhash64("group", "name"), shard_count_col))
            return F.explode(
                F.when(on_hashed_side, hashed_shard).otherwise(
                    F.sequence(F.lit(0), F.col(shard_count_col) - 1)
                )
            )

        # Small enough to broadcast: one row per cell, bounded by _MAX_CELLS.
        shard_counts = combined.groupBy("cell").agg(
            count_shards(is_query).alias("n_asking"),
            count_shards(~is_query).alias("n_filed"),
        )
        group_type = probes.schema["group"].dataType.simpleString()
        k = self.k
        return (
            combined.join(F.broadcast(shard_counts), "cell")
            .withColumn("asking_shard", assign_shards(is_query, "n_asking"))
            .withColumn("filed_shard", assign_shards(~is_query, "n_filed"))
            .groupBy("cell", "asking_shard", "filed_shard")
            .applyInArrow(
                lambda shard: _search_shard(shard, k),
                f"group {group_type}, name string, match_group {group_type}, match_name string, similarity double",
            )
        )


def _compute_centroids(items: DataFrame) -> np.ndarray:
    """Sample centroids, choosing a count that roughly balances assignment cost against search cost."""
    vectors = items.select("vector").distinct()
    vector_hash = F.xxhash64("vector")
    n_vectors = vectors.count()
    n_cells = min(_MAX_CELLS, 3 * math.isqrt(n_vectors) + 1)
    # Pre-filter by hash; otherwise every partition would return a full set of candidates.
    candidates = vectors.filter(
        F.pmod(vector_hash, F.lit(n_vectors // (4 * n_cells) + 1)) == 0
    )
    return np.array(
        [row.vector for row in candidates.orderBy(vector_hash).take(n_cells)]
    )


def _assign_nearest_centroids(
    items: DataFrame, centroids: np.ndarray, n_probes: int
) -> DataFrame:
    """Add a `cells` column with each vector's `n_probes` nearest cells, nearest first."""
    broadcast_centroids = items.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<int>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            _as_matrix(vectors),
            math.ceil(
                len(vectors) * len(broadcast_centroids.value) / _SCORE_BATCH_SIZE
            ),
        )
        cells = np.concatenate(
            [
                _top_k_indices(batch @ broadcast_centroids.value.T, n_probes)
                for batch in batches
            ]
        )
        return pa.array(list(cells.astype(np.int32)), pa.list_(pa.int32()))

    return items.withColumn("cells", nearest_cells("vector"))


def _first(
    df: DataFrame,
    keys: list[str],
    order_by: list[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= limit)


def _search_shard(shard: pa.Table, k: int) -> pa.Table:
    is_query = shard["asks"].to_numpy()
    groups = shard["group"].to_numpy()
    matrix = _as_matrix(shard["vector"].combine_chunks())
    ids = shard.select(["group", "name"])
    query_idx, match_idx, similarity = _find_top_k_matches(
        matrix[is_query], groups[is_query], matrix[~is_query], groups[~is_query], k
    )
    return pa.table(
        [
            *ids.filter(is_query).take(query_idx).columns,
            *ids.filter(~is_query).take(match_idx).columns,
            similarity,
        ],
        ["group", "name", "match_group", "match_name", "similarity"],
    )


def _find_top_k_matches(
    queries: np.ndarray,
    query_groups: np.ndarray,
    candidates: np.ndarray,
    candidate_groups: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, candidate indices and dot products for each query's top `k` matches in other groups."""
    scores = np.clip(queries @ candidates.T, -1.0, 1.0)
    scores[query_groups[:, None] == candidate_groups] = -np.inf
    top_indices = _top_k_indices(scores, k)
    i = np.repeat(np.arange(len(queries)), top_indices.shape[1])
    j = top_indices.ravel()
    is_valid = np.isfinite(scores[i, j])
    return i[is_valid], j[is_valid], scores[i, j][is_valid]


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's `k` highest scores, highest first."""
    if scores.shape[1] <= k:
        return np.argsort(-scores, axis=1)
    top_indices = np.argpartition(-scores, k, axis=1)[:, :k]
    return np.take_along_axis(
        top_indices,
        np.argsort(-np.take_along_axis(scores, top_indices, axis=1), axis=1),
        axis=1,
    )
