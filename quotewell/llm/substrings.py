"""Substring deduplication: find and remove word sequences that occur more than once in a corpus.

Querying every shard's index with every document would cost O(shards * corpus size), so the data is sharded
by content instead. Each window of words has an anchor (minimizer): its shorter n-gram with the smallest hash.
A passage is a run of consecutive windows sharing an anchor. Identical windows have identical anchors, so a
passage is only matched against the shard that owns its anchor, and is skipped if that anchor occurs only once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.llm.arrays import lengths_to_offsets, run_start_mask, segment_ids, ranges
from quotewell.llm.columns import (
    DOC_KEY_COLUMNS,
    restore_input_columns,
    add_doc_key,
    stash_input_columns,
    select_columns,
)
from quotewell.llm.fm_index import FMIndex
from quotewell.llm.spans import SPANS_SCHEMA, between, merge_spans
from quotewell.llm.staging import Stage, staging
from quotewell.llm.texts import SpanHasher, Words, map_text_batches, split_words
from quotewell.operators.joins import salted_join
from quotewell.workspace import checkpoint_dataframe

_PASSAGE_KEY_COLUMNS = ["anchor", "wording"]


def remove_repeated_substrings(
    docs: DataFrame, window: int = 50, shard_words: int = 2**19, max_wordings: int = 128
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that occurs more than once in the corpus.

    All occurrences are removed, including repeats within a document. Returns the input rows with `text` set to
    the remaining words joined by single spaces, plus `n_words`, `n_removed` and `removed_spans` (zero-based word
    positions, end exclusive). Text without repeats, including null, is unchanged. Texts are searched in full
    regardless of length. Duplicate rows count as repeats, null ids are treated like any other id, and empty
    input returns no rows. See `find_repeated_spans` for the other parameters.
    """
    spans_df = find_repeated_spans(docs, window, shard_words, max_wordings)
    joined_df = add_doc_key(stash_input_columns(docs, "doc_id", "text")).join(
        spans_df.hint("merge"), DOC_KEY_COLUMNS, "left"
    )
    removed_spans = F.coalesce("spans", F.array().cast(SPANS_SCHEMA))
    deduplicated_text = F.array_join(
        F.flatten(between(F.col("words"), removed_spans)), " "
    )
    output_columns = {
        "n_words": F.size("words").cast("long"),
        "n_removed": F.aggregate(
            removed_spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        ),
        "removed_spans": removed_spans,
        "text": F.when(F.size(removed_spans) > 0, deduplicated_text).otherwise(
            F.col("text")
        ),
    }
    return restore_input_columns(
        joined_df.withColumn("words", split_words("text")).withColumns(output_columns),
        docs,
        *output_columns
    )


def find_repeated_spans(
    docs: DataFrame, window: int, shard_words: int, max_wordings: int
) -> DataFrame:
    """Return `DOC_KEY_COLUMNS` and sorted, disjoint `spans` for each document with repeated windows.

    Each index holds about `shard_words` words. A skewed anchor with more than `max_wordings` distinct passages,
    such as a boilerplate line, is split using whole windows as anchors. Neither parameter affects the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts_df = add_doc_key(select_columns(docs, "doc_id", "text")).select(
        *DOC_KEY_COLUMNS, "text", F.lit(1).alias("copies")
    )
    with staging(docs.sparkSession) as stage:
        intervals_df = _RepeatFinder(
            window, shard_words, max_wordings, stage
        ).intervals(texts_df, anchor_words=(window + 2) // 3)
        return checkpoint_dataframe(_merge_spans_by_document(intervals_df))


class _RepeatFinder:
    def __init__(
        self, window: int, shard_words: int, max_wordings: int, stage: Stage
    ) -> None:
        self.window = window
        self.shard_words = shard_words
        self.max_wordings = max_wordings
        self.stage = stage

    def intervals(self, texts_df: DataFrame, anchor_words: int) -> DataFrame:
        """Return `DOC_KEY_COLUMNS`, `start` and `end` of repeated spans. Each text counts `copies` times (1 or 2)."""
        occurrences_df = self._shared_places(texts_df, anchor_words)
        passages_df = self._distinct_passages(occurrences_df, texts_df)
        is_skewed = F.col("n_wordings") > self.max_wordings
        matches_df = self.stage(
            _matched(passages_df.filter(~is_skewed), self.window, self.shard_words)
        )
        if not passages_df.filter(is_skewed).isEmpty():
            skewed_texts_df = passages_df.filter(is_skewed).select(
                *_alias_columns(_PASSAGE_KEY_COLUMNS, DOC_KEY_COLUMNS), "text", "copies"
            )
            skewed_matches_df = self.intervals(
                skewed_texts_df, anchor_words=self.window
            )
            matches_df = matches_df.unionByName(
                self.stage(
                    _merge_spans_by_document(skewed_matches_df).select(
                        *_alias_columns(DOC_KEY_COLUMNS, _PASSAGE_KEY_COLUMNS),
                        F.inline("spans")
                    )
                )
            )
        joined_df = salted_join(
            occurrences_df.select(*_PASSAGE_KEY_COLUMNS, *DOC_KEY_COLUMNS, "offset"),
            matches_df,
            _PASSAGE_KEY_COLUMNS,
            "inner",
        )
        return joined_df.selectExpr(
            *DOC_KEY_COLUMNS, "offset + start AS start", "offset + end AS end"
        )

    def _shared_places(self, texts_df: DataFrame, anchor_words: int) -> DataFrame:
        """Return the locations of passages whose anchor occurs more than once."""
        with staging(texts_df.sparkSession) as temp_stage:
            occurrences_df = temp_stage(
                _locate_passages(texts_df, self.window, anchor_words)
            )
            repeated_anchors_df = (
                occurrences_df.groupBy("anchor")
                .agg(F.sum("copies").alias("n_places"))
                .filter("n_places > 1")
            )
            return self.stage(
                salted_join(
                    occurrences_df,
                    temp_stage(repeated_anchors_df),
                    ["anchor"],
                    "inner",
                    n_rows="n_places",
                )
            )

    def _distinct_passages(
        self, occurrences_df: DataFrame, texts_df: DataFrame
    ) -> DataFrame:
        """Deduplicate passages and extract each one's text from its first occurrence."""
        first_occurrences_df = self.stage(
            occurrences_df.groupBy(*_PASSAGE_KEY_COLUMNS)
            .agg(
                F.min(F.struct(*DOC_KEY_COLUMNS, "offset", "n_words")).alias("first"),
                F.sum("copies").alias("copies"),
            )
            .select(
                *_PASSAGE_KEY_COLUMNS,
                "first.*",
                F.least("copies", F.lit(2)).cast("int").alias("copies")
            )
        )
        passage_counts_df = first_occurrences_df.groupBy("anchor").agg(
            F.count("*").alias("n_wordings")
        )
        slices_df = (
            salted_join(
                first_occurrences_df,
                passage_counts_df,
                ["anchor"],
                "inner",
                n_rows="n_wordings",
            )
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                F.collect_list(
                    F.struct(
                        *_PASSAGE_KEY_COLUMNS,
                        "offset",
                        "n_words",
                        "copies",
                        "n_wordings"
                    )
                ).alias("cuts")
            )
        )
        sources_df = (
            texts_df.select(*DOC_KEY_COLUMNS, "text")
            .join(slices_df.hint("merge"), DOC_KEY_COLUMNS)
            .dropDuplicates(DOC_KEY_COLUMNS)
        )
        exploded_df = sources_df.select(
            "cuts", split_words("text").alias("words")
        ).select(F.inline("cuts"), "words")
        text = F.array_join(F.slice("words", F.col("offset") + 1, "n_words"), " ")
        return self.stage(
            exploded_df.select(
                *_PASSAGE_KEY_COLUMNS,
                "n_words",
                "copies",
                "n_wordings",
                text.alias("text")
            )
        )


def _merge_spans_by_document(intervals_df: DataFrame) -> DataFrame:
    return intervals_df.groupBy(*DOC_KEY_COLUMNS).agg(
        merge_spans(F.collect_set(F.struct("start", "end"))).alias("spans")
    )


def _alias_columns(names: list[str], new_names: list[str]) -> list[Column]:
    return [F.col(name).alias(new_name) for name, new_name in zip(names, new_names)]


def _locate_passages(texts_df: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Group each text's windows into passages, keyed by anchor hash (`anchor`) and content hash (`wording`)."""

    def split_into_passages(batch: pa.RecordBatch) -> dict:
        words = Words(batch["text"])
        hasher = SpanHasher(words.hashes())
        n_windows = np.maximum(words.counts - window + 1, 0)
        window_starts = ranges(words.bounds[:-1], n_windows)
        ngram_hashes = hasher(
            np.arange(max(words.bounds[-1] - anchor_words + 1, 0)), anchor_words
        )
        anchor_positions = _sliding_window_argmin(
            ngram_hashes, window - anchor_words + 1
        )[window_starts]
        first_windows = np.flatnonzero(run_start_mask(anchor_positions))
        starts = window_starts[first_windows]
        row_indices = segment_ids(n_windows)[first_windows]
        lengths = np.diff(first_windows, append=len(window_starts)) + window - 1
        return {
            "anchor": ngram_hashes[anchor_positions[first_windows]].view(np.int64),
            "wording": hasher(starts, lengths).view(np.int64),
            "offset": (starts - words.bounds[row_indices]).astype(np.int32),
            "n_words": lengths.astype(np.int32),
            **{
                name: batch[name].take(row_indices)
                for name in (*DOC_KEY_COLUMNS, "copies")
            },
        }

    schema = "anchor long, wording long, offset int, n_words int, id long, checksum long, copies int"
    return map_text_batches(texts_df, split_into_passages, schema)


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of `width` hashes, comparing the upper 32 bits."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def _matched(passages_df: DataFrame, window: int, shard_words: int) -> DataFrame:
    """Build an FM-index per shard, query it with the shard's passages, and return matches of at least `window` words."""

    def find_matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _rebatch_into_shards(batches, shard_words):
            words = Words(shard["text"])
            _, symbols = words.encoded()
            # Every passage matches itself, which only counts as a repeat if it represents multiple copies.
            min_occurrences = 3 - shard["copies"].to_numpy()
            lengths = FMIndex(symbols, words.bounds).matching_statistics(
                symbols, words.bounds, min_occurrences
            )
            starts = np.flatnonzero(lengths >= window)
            starts = starts[run_start_mask(starts + lengths[starts])]
            row_indices = np.searchsorted(words.bounds, starts, "right") - 1
            relative_starts = starts - words.bounds[row_indices]
            span_columns = {
                "start": relative_starts.astype(np.int32),
                "end": (relative_starts + lengths[starts]).astype(np.int32),
            }
            yield pa.record_batch(
                {name: shard[name].take(row_indices) for name in _PASSAGE_KEY_COLUMNS}
                | span_columns
            )

    partitioned_df = (
        passages_df.drop("n_wordings")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return partitioned_df.mapInArrow(
        find_matches, "anchor long, wording long, start int, end int"
    )


def _rebatch_into_shards(
    batches: Iterable[pa.RecordBatch], shard_words: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by anchor, ending each shard at the first anchor boundary once it has `shard_words` words."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while True:
            is_full = (
                lengths_to_offsets(buffer["n_words"].to_numpy())[:-1] >= shard_words
            )
            split_points = np.flatnonzero(
                is_full & run_start_mask(buffer["anchor"].to_numpy())
            )
            if not split_points.size:
                break
            yield buffer.slice(0, split_points[0])
            buffer = buffer.slice(split_points[0])
    if buffer:
        yield buffer
