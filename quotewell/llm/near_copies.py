"""Near-duplicate detection on word shingles using SetSketch LSH banding, a likelihood test and exact verification.

LSH buckets are never expanded into all pairs. Identical sets are first deduplicated into one node. Each bucket's
members are then compared with its most central member, which connects large near-duplicate groups in linear time.
This leaves pairs that share a bucket but are in different components. An exact prefix filter prunes most of them
and the rest are compared, so recall is no lower than with an all-pairs comparison within every bucket.
"""

import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.llm.arrays import (
    rows_to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    to_list_array,
    mix64,
    segment_ids,
    ranges,
)
from quotewell.llm.columns import (
    DOC_KEY_COLUMNS,
    restore_input_columns,
    add_doc_key,
    stash_input_columns,
    select_columns,
)
from quotewell.llm.set_sketch import JointLikelihood, SetSketch
from quotewell.llm.staging import Stage, staging
from quotewell.llm.texts import SpanHasher, Words, concat_text_bytes, map_text_batches
from quotewell.operators.components import connected_components
from quotewell.operators.joins import salted_join
from quotewell.workspace import checkpoint_dataframe

# These columns together form a 128-bit hash of a shingle set.
_DIGEST_COLUMNS = ["sum", "mixed_sum"]

# When salting a hot key, a row carrying a sketch or shingle set counts as this many ordinary rows.
_WIDE_ROW = 200

# Approximate number of nodes per block when comparing the remaining candidates.
_BLOCK_NODES = 512


@dataclass(frozen=True)
class Likeness:
    """Near-duplicate settings. Documents match if their shingle sets have a Jaccard similarity of at least `threshold`.

    LSH banding and the likelihood test each have a false negative rate of at most `miss` for pairs
    exactly at the threshold, and a much lower rate for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss: float = 1e-6
    sketch: SetSketch = SetSketch()

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), to avoid rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def group_near_duplicates(docs: DataFrame, config: Likeness = Likeness()) -> DataFrame:
    """Group near-duplicate documents into connected components. Every match is verified on the full shingle sets.

    ASCII letters are lowercased, and a text shorter than the shingle size is a single shingle. Returns one row per
    input row: `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept` (this row has that id).

    Null texts and texts without words have no shingles and never match. Texts are never truncated.
    Rows with the same id and text get the same result; if different texts share the minimum id, one is kept.
    Null ids sort last, so `component_id` is null only if all ids in the component are null. Empty input returns
    no rows.
    """
    return _assign_duplicate_groups(docs, config).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(docs: DataFrame, config: Likeness = Likeness()) -> DataFrame:
    """Return the unchanged input rows that `group_near_duplicates` marks as `kept`, deduplicated by id and text."""
    kept_keys = (
        _assign_duplicate_groups(docs, config).filter("kept").select(*DOC_KEY_COLUMNS)
    )
    keyed_docs = add_doc_key(stash_input_columns(docs, "doc_id", "text")).drop(
        "doc_id", "text"
    )
    return restore_input_columns(
        keyed_docs.join(
            kept_keys.hint("merge"), DOC_KEY_COLUMNS, "left_semi"
        ).dropDuplicates(DOC_KEY_COLUMNS),
        docs,
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the shingle count per text."""
    words = Words(pc.ascii_lower(texts))
    lengths = np.minimum(words.counts, shingle_words)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingles = SpanHasher(words.hashes())(
        ranges(words.bounds[:-1], counts), np.repeat(lengths, counts)
    )
    for start, end in itertools.pairwise(lengths_to_offsets(counts).tolist()):
        shingles[start:end].sort()
    row_ids = segment_ids(counts)
    distinct_mask = run_start_mask(shingles, row_ids)
    return shingles[distinct_mask], np.bincount(
        row_ids[distinct_mask], minlength=len(texts)
    )


def _assign_duplicate_groups(docs: DataFrame, config: Likeness) -> DataFrame:
    texts = add_doc_key(select_columns(docs, "doc_id", "text"))
    with staging(docs.sparkSession) as stage:
        sketches = stage(_compute_sketches(texts, config))
        nodes = stage(_deduplicate_sets(sketches))
        roots = _SimilarityLinker(nodes, texts, config, stage).roots()
        nodes_with_root = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("parent", "node")
        )
        canonical_docs = nodes_with_root.groupBy("root").agg(
            F.min("first").alias("least"), F.count("*").alias("n_nodes")
        )
        canonical_by_digest = salted_join(
            nodes_with_root.select(*_DIGEST_COLUMNS, "n_rows", "root"),
            canonical_docs,
            ["root"],
            "inner",
            n_rows="n_nodes",
        )
        assignments = salted_join(
            sketches.drop("registers"),
            stage(canonical_by_digest),
            _DIGEST_COLUMNS,
            "inner",
            n_rows="n_rows",
        )
        kept_expr = "id = least.id AND checksum = least.checksum AS kept"
        return checkpoint_dataframe(
            assignments.selectExpr(
                *DOC_KEY_COLUMNS,
                "doc_id",
                "n_shingles",
                "least.doc_id AS component_id",
                kept_expr,
            )
        )


def _compute_sketches(texts: DataFrame, config: Likeness) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes = build_shingle_sets(batch["text"], config.shingle_words)
        digest = {}
        for name, key, hashes in zip(
            _DIGEST_COLUMNS, DOC_KEY_COLUMNS, (shingles, mix64(shingles))
        ):
            # Use the document key as the digest of an empty set, so that empty documents do not match each other.
            sums = np.diff(
                lengths_to_offsets(hashes.view(np.int64))[lengths_to_offsets(sizes)]
            )
            digest[name] = np.where(sizes > 0, sums, batch[key].to_numpy())
        return {
            **{name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
            **digest,
            "n_shingles": sizes,
            "registers": rows_to_binary_array(config.sketch.registers(shingles, sizes)),
        }

    long_fields = ", ".join(
        f"{name} long"
        for name in ("doc_id", *DOC_KEY_COLUMNS, *_DIGEST_COLUMNS, "n_shingles")
    )
    return map_text_batches(
        texts, sketch_batch, f"{long_fields}, registers binary", max_bytes=2**18
    )


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with a unique `node` id and its `first` document by key order."""
    distinct_sets = sketches.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
        F.count("*").alias("n_rows"),
        F.first("n_shingles").alias("size"),
        F.first("registers").alias("registers"),
    )
    return distinct_sets.withColumn("node", F.monotonically_increasing_id())


class _SimilarityLinker:
    """Builds the similarity graph over distinct sets. Shingles are recomputed only for nodes that share a bucket."""

    def __init__(
        self, nodes: DataFrame, texts: DataFrame, config: Likeness, stage: Stage
    ) -> None:
        self.likeness, self.stage = config, stage
        buckets = _compute_lsh_buckets(nodes.filter("size > 0"), config)
        shared_buckets = stage(
            buckets.groupBy("bucket")
            .agg(F.count("*").alias("n_members"))
            .filter("n_members > 1")
        )
        self.members = stage(
            salted_join(
                buckets, shared_buckets, ["bucket"], "inner", n_rows="n_members"
            )
        )
        self.centrality = self.members.groupBy("node").agg(
            F.sum("n_members").alias("centrality")
        )
        candidate_nodes = nodes.join(self.centrality, "node", "left_semi")
        self.sketches = stage(
            candidate_nodes.select(
                "node", "size", "registers", "first.id", "first.checksum"
            )
        )
        candidate_texts = texts.join(
            self.sketches.select(*DOC_KEY_COLUMNS, "node"), DOC_KEY_COLUMNS
        ).dropDuplicates(DOC_KEY_COLUMNS)
        self.sets = stage(
            _compute_shingles(candidate_texts.select("node", "text"), config)
        )

    def roots(self) -> DataFrame:
        """Map each non-root `node` to its `parent`, the root (minimum node id) of its connected component."""
        pivot_expr = F.max_by("node", F.struct("centrality", "node")).alias("parent")
        pivots = (
            self.members.join(self.centrality, "node")
            .groupBy("bucket")
            .agg(pivot_expr, F.count("*").alias("n"))
        )
        pivot_pairs = salted_join(
            self.members, pivots, ["bucket"], "inner", n_rows="n"
        ).filter("node != parent")
        pivot_pairs = self.stage(pivot_pairs.select("bucket", "node", "parent"))
        roots = connected_components(self._links(pivot_pairs))
        unresolved_nodes = self._undecided(pivot_pairs.drop("parent"), roots)
        if unresolved_nodes.isEmpty():
            return roots
        candidate_pairs = self._possible_pairs(self._prefixes(unresolved_nodes))
        return connected_components(roots.unionByName(self._links(candidate_pairs)))

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return the (`node`, `parent`) pairs that pass the likelihood test and then the exact Jaccard check."""
        sketches = self.sketches.select("node", "size", "registers")
        pairs = self.stage(pairs.select("node", "parent").distinct())
        likely_pairs = self.stage(
            _filter_likely_pairs(_join_pair_nodes(pairs, sketches), self.likeness)
        )
        numerator, denominator = self.likeness.ratio
        intersection_size = F.size(
            F.array_intersect("node_shingles", "parent_shingles")
        ).cast("long")
        total_size = F.size("node_shingles").cast("long") + F.size("parent_shingles")
        edges = _join_pair_nodes(likely_pairs, self.sets).filter(
            intersection_size * (numerator + denominator) >= total_size * numerator
        )
        return self.stage(edges.select("node", "parent"))

    def _undecided(self, members: DataFrame, roots: DataFrame) -> DataFrame:
        """Return each `node` that still shares a bucket with another component, along with its `root`."""
        members_with_root = members.join(roots, "node", "left").selectExpr(
            "bucket", "node", "coalesce(parent, node) AS root"
        )
        return self.stage(
            _filter_multi_group_keys(members_with_root, "bucket")
            .select("node", "root")
            .distinct()
        )

    def _prefixes(self, unresolved_nodes: DataFrame) -> DataFrame:
        """Return each set's prefix: shingles that could be the rarest one shared with a match in another component.

        The overlap is then limited to that shingle and the more frequent ones, which gives an upper bound,
        `reach`, on the size of a matching set (Xiao et al. 2008). Documents that only share a passage, and copies
        that differ too much from their original, produce no candidates through their frequent shingles.
        """
        numerator, denominator = self.likeness.ratio
        shingle_sets = self.sets.join(unresolved_nodes, "node")
        postings = shingle_sets.select(
            "node",
            "root",
            F.size("shingles").alias("size"),
            F.explode("shingles").alias("shingle"),
        )
        max_overlap = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("n"), "shingle")
        )
        prefixes = self.stage(
            _filter_multi_group_keys(postings, "shingle")
            .withColumn("n_left", max_overlap.cast("long"))
            .selectExpr(
                *postings.columns,
                f"n_left * {numerator + denominator} DIV {numerator} - size AS reach",
            )
            .filter(f"reach * {denominator} >= bigint(size) * {numerator}")
        )
        agg_exprs = (
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("n"),
        )
        prefixes_with_bounds = salted_join(
            prefixes,
            prefixes.groupBy("shingle").agg(*agg_exprs),
            ["shingle"],
            "inner",
            n_rows="n",
        )
        return self.stage(
            prefixes_with_bounds.filter(
                "reach >= least_size AND size <= most_reach"
            ).select(*prefixes.columns)
        )

    def _possible_pairs(self, prefixes: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that share a prefix shingle and satisfy each other's size bound.

        For each shingle, members of its largest component are never joined with each other, and the remaining
        pairs are compared in tiles of bounded size.
        """
        component_sizes = prefixes.groupBy("shingle", "root").count()
        tile_grids = component_sizes.groupBy("shingle").agg(
            F.max_by("root", F.struct("count", "root")).alias("largest"),
            F.sum("count").alias("n"),
            F.ceil((F.sum("count") - F.max("count")) / _BLOCK_NODES).alias("n_rows"),
            F.ceil(F.sum("count") / _BLOCK_NODES).alias("n_columns"),
        )
        members = self.stage(
            salted_join(
                prefixes,
                tile_grids.filter("n_rows > 0"),
                ["shingle"],
                "inner",
                n_rows="n",
            )
        )

        def assign_tiles(
            rows: DataFrame, hashed_axis: str, replicated_axis: str
        ) -> DataFrame:
            tile_indices = F.explode(
                F.sequence(F.lit(0), F.col(f"n_{replicated_axis}s") - 1)
            )
            return rows.withColumn(
                hashed_axis, F.pmod(F.xxhash64("node"), f"n_{hashed_axis}s")
            ).withColumn(replicated_axis, tile_indices)

        left = assign_tiles(members.filter("root != largest"), "row", "column")
        right = assign_tiles(members, "column", "row")
        return (
            left.alias("one")
            .join(right.alias("other").hint("merge"), ["shingle", "row", "column"])
            .filter("other.root = other.largest OR one.root < other.root")
            .filter("one.size <= other.reach AND other.size <= one.reach")
            .selectExpr("one.node AS node", "other.node AS parent")
        )


def _compute_lsh_buckets(nodes: DataFrame, config: Likeness) -> DataFrame:
    band_width = config.sketch.band_width(config.threshold, config.miss)
    band = F.explode(
        F.sequence(F.lit(0), F.lit(config.sketch.n_registers // band_width - 1))
    ).alias("band")
    band_registers = F.substring(
        "registers", F.col("band") * 2 * band_width + 1, 2 * band_width
    )
    return nodes.select("node", "registers", band).select(
        "node", F.xxhash64("band", band_registers).alias("bucket")
    )


def _compute_shingles(texts: DataFrame, config: Likeness) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles, sizes = build_shingle_sets(batch["text"], config.shingle_words)
        return {
            "node": batch["node"],
            "shingles": to_list_array(
                shingles.view(np.int64), lengths_to_offsets(sizes)
            ),
        }

    return map_text_batches(texts, shingle_batch, "node long, shingles array<long>")


def _filter_multi_group_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs with more than one `root`, adding that key's row count as `n`."""
    key_stats = rows.groupBy(key).agg(
        (F.min("root") < F.max("root")).alias("spread"), F.count("*").alias("n")
    )
    return salted_join(
        rows, key_stats.filter("spread"), [key], "inner", n_rows="n"
    ).drop("spread")


def _join_pair_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the columns of `nodes` onto both endpoints of each pair, salting high-degree nodes to avoid skew."""
    joined = pairs
    for endpoint in ("node", "parent"):
        endpoint_nodes = nodes.toDF(
            *(
                endpoint if name == "node" else f"{endpoint}_{name}"
                for name in nodes.columns
            )
        )
        endpoint_nodes = endpoint_nodes.join(pairs.groupBy(endpoint).count(), endpoint)
        joined = salted_join(
            joined, endpoint_nodes, [endpoint], "inner", _WIDE_ROW, n_rows="count"
        ).drop("count")
    return joined


def _filter_likely_pairs(pairs: DataFrame, config: Likeness) -> DataFrame:
    def apply_likelihood_test(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = ("node", "parent")
            registers = (
                concat_text_bytes(batch[f"{endpoint}_registers"])[0]
                .view("<u2")
                .reshape(len(batch), -1)
                for endpoint in endpoints
            )
            sizes = np.stack(
                [batch[f"{endpoint}_size"].to_numpy() for endpoint in endpoints]
            )
            likelihood = JointLikelihood(config.sketch, *registers, sizes)
            yield batch.select(endpoints).filter(
                likelihood.may_reach(config.threshold, config.miss)
            )

    numerator, denominator = config.ratio
    size_filter = f"least(node_size, parent_size) * {denominator} >= greatest(node_size, parent_size) * {numerator}"
    return pairs.filter(size_filter).mapInArrow(
        apply_likelihood_test, "node long, parent long"
    )
