"""Column expressions for arrays of spans: structs with a zero-based `start` and an exclusive `end`."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewell.functions.arrays import bind_once

SPANS_SCHEMA = "array<struct<start:int,end:int>>"

# Text is processed in chunks because a per-character array uses about 60 times the memory of the string.
_CHUNK_CHARACTERS = 256


def span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted separately, there is a gap wherever the i-th end precedes the next start.
    """

    def merge_boundaries(boundaries: Column) -> Column:
        starts, ends = boundaries[0], boundaries[1]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    return bind_once(
        spans,
        lambda arr: bind_once(
            F.array(F.sort_array(arr["start"]), F.sort_array(arr["end"])),
            merge_boundaries,
        ),
    )


def between(items: Column, spans: Column) -> Column:
    """Return the array slices before, between and after sorted, disjoint spans."""
    return _map_gaps(
        spans, F.size(items), lambda start, end: F.slice(items, start + 1, end - start)
    )


def text_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after sorted, disjoint spans of code points.

    Spark locates a code point by linear scan, so each substring is extracted from only the chunks it overlaps.
    """

    def extract_substring(chunks: Column, start: Column, end: Column) -> Column:
        first_chunk, last_chunk = (
            (position / _CHUNK_CHARACTERS).cast("int") for position in (start, end)
        )
        chunk_text = F.array_join(
            F.slice(chunks, first_chunk + 1, last_chunk - first_chunk + 1), ""
        )
        return F.substring(chunk_text, start % _CHUNK_CHARACTERS + 1, end - start)

    return bind_once(
        _chunks(text),
        lambda chunks: _map_gaps(
            spans,
            F.length(text),
            lambda start, end: extract_substring(chunks, start, end),
        ),
    )


def fold_characters(
    text: Column, start: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold over a text from left to right, calling `step(acc, characters)` on each chunk's character array."""
    return F.aggregate(
        _chunks(text), start, lambda acc, chunk: step(acc, F.split(chunk, ""))
    )


def prefix_sums(numbers: Column) -> Column:
    """Return the cumulative sums of an array, with a leading 0.

    Appending to an array copies it, so the sums are built in about sqrt(n) blocks of sqrt(n) elements each.
    """

    def scan_block(block: Column, start: Column) -> Column:
        sums = F.aggregate(
            block,
            _singleton_array(start),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.slice(sums, 2, F.size(block))

    def scan_in_blocks(values: Column) -> Column:
        block_size = F.sqrt(F.size(values)).cast("int") + 1
        blocks = F.transform(
            F.sequence(F.lit(0), block_size - 1),
            lambda i: F.slice(values, i * block_size + 1, block_size),
        )
        return F.aggregate(
            blocks,
            _singleton_array(F.lit(0)),
            lambda acc, block: F.concat(acc, scan_block(block, F.element_at(acc, -1))),
        )

    return bind_once(numbers, scan_in_blocks)


def _map_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    return F.zip_with(
        F.array_prepend(spans["end"], 0), F.array_append(spans["start"], length), func
    )


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARACTERS}}}+"), 0)


def _singleton_array(number: Column) -> Column:
    return F.array(number).cast("array<int>")
