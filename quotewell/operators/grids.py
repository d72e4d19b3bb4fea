"""Expand time spans into regularly spaced timestamps (ticks)."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import micros

_TICKS_PER_CHUNK = 4096


def explode_ticks(
    spans: DataFrame, output_col: str, start: Column, end: Column, step: timedelta
) -> DataFrame:
    """Return one row per span and tick, from `start` to `end` inclusive. Spans that end before they start are dropped.

    Long spans are split into chunks and repartitioned across all tasks before the chunks are exploded.
    """
    step_micros = micros(step)
    if step_micros <= 0:
        raise ValueError(f"the step must be positive, but is {step}")
    chunk_micros = step_micros * _TICKS_PER_CHUNK
    chunks = spans.filter(start <= end).select(
        "*",
        F.unix_micros(end).alias("_end"),
        F.explode(
            F.sequence(F.unix_micros(start), F.unix_micros(end), F.lit(chunk_micros))
        ).alias("_start"),
    )
    ticks = F.sequence(
        "_start",
        F.least("_end", F.col("_start") + (chunk_micros - step_micros)),
        F.lit(step_micros),
    )
    return (
        chunks.repartition(
            spans.sparkSession.sparkContext.defaultParallelism, *spans.columns, "_start"
        )
        .select(*spans.columns, F.explode(ticks).alias(output_col))
        .withColumn(output_col, F.timestamp_micros(output_col))
    )
