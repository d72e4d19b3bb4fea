"""Resample corpus sources to match target mixture weights, with a cap on the number of epochs per source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    select_columns,
)
from quotewell.llm.ordering import numbered, with_exclusive_prefix_sum
from quotewell.llm.staging import staging
from quotewell.llm.texts import split_words
from quotewell.operators.joins import join_summary
from quotewell.workspace import checkpoint_dataframe


def mix_sources(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Return the mixed corpus, with each input row repeated unchanged as many times as `plan_mix` specifies."""
    mix_plan = _with_copy_counts(docs, weights, scale, max_epochs, seed)
    return restore_input_columns(
        mix_plan.withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ),
        docs,
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute the number of copies of each document so that the mix has `scale` times the corpus word count.

    `weights` has the columns `source` and `weight`. The word budget is allocated by weight, with each source
    capped at `max_epochs` times its own size. Every document is included once per full epoch of its source. The
    fractional epoch samples documents in an order shuffled by `seed` and stops as close to the target as
    possible, so each source is within half a document of its target.

    Returns the input rows with `size` (word count), `source_size`, `target` (per source) and `copies`.
    Null is treated as a regular source, and sources without a positive weight get no copies. Null or empty
    texts have size 0; a source with only such texts is not sampled. Rows with the same id and text all count and
    get the same number of copies. The mix is smaller if the caps prevent filling the budget. Empty input returns
    no rows.
    """
    return restore_input_columns(
        _with_copy_counts(docs, weights, scale, max_epochs, seed),
        docs,
        "size",
        "source_size",
        "target",
        "copies",
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `weight_cycle` round-robin to the sources, sorted by code point with nulls last."""
    with staging(docs.sparkSession) as stage:
        sources = numbered(
            select_columns(docs, "source").distinct(), F.asc_nulls_last("source"), stage
        )
        weight = F.lit([float(weight) for weight in weight_cycle])[
            F.col("number") % len(weight_cycle)
        ]
        return checkpoint_dataframe(sources.select("source", weight.alias("weight")))


def solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the words per unit of `weight` needed to fill the budget, with each source limited to its `cap`.

    Iteratively clamps sources that reach their cap and redistributes the remaining budget until convergence.
    """
    sources = sources.filter("weight > 0")
    level = 0.0
    prev_n_clamped = -1
    while True:
        is_clamped = F.col("cap") <= F.col("weight") * level
        n_clamped, clamped_words, unclamped_weight = sources.agg(
            F.count_if(is_clamped),
            F.sum(F.when(is_clamped, F.col("cap"))),
            F.sum(F.when(~is_clamped, F.col("weight"))),
        ).first()
        if n_clamped == prev_n_clamped or not unclamped_weight:
            return level
        level = max(level, (budget - (clamped_words or 0.0)) / unclamped_weight)
        prev_n_clamped = n_clamped


def _with_copy_counts(
    docs: DataFrame, weights: DataFrame, scale: float, max_epochs: float, seed: int
) -> DataFrame:
    if scale < 0 or max_epochs < 0:
        raise ValueError("neither the scale nor the epochs can be negative")
    # Wrap the source in an array for a null-safe join key: [null] matches [null], but null does not match null.
    source_key = F.array("source").alias("origin")
    keyed_docs = stash_input_columns(docs, "doc_id", "text", "source").select(
        "*",
        source_key,
        F.size(split_words("text")).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    source_weights = (
        select_columns(weights, "source", "weight")
        .groupBy(source_key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    with staging(docs.sparkSession) as stage:
        sizes_by_hash = stage(
            keyed_docs.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
        )
        source_sizes = sizes_by_hash.groupBy("origin").agg(
            F.sum("size").alias("source_size")
        )
        sources = stage(source_sizes.join(source_weights, "origin", "left"))
        quotas = _compute_quotas(sources, scale, max_epochs)
        candidates = join_summary(
            sizes_by_hash,
            quotas.filter("fraction > 0").select("origin", "fraction"),
            ["origin"],
        )
        hash_cutoffs = (
            with_exclusive_prefix_sum(candidates, "origin", "draw", F.col("size"))
            .filter("before + size / 2 < fraction")
            .groupBy("origin")
            .agg(F.max("draw").alias("last_draw"))
        )
        keyed_docs = join_summary(
            keyed_docs, quotas.join(hash_cutoffs, "origin", "left"), ["origin"]
        )
    return keyed_docs.withColumn(
        "copies", F.expr("epochs + if(draw <= last_draw, 1, 0)")
    )


def _compute_quotas(sources: DataFrame, scale: float, max_epochs: float) -> DataFrame:
    """Compute each source's `target` word count, split into full `epochs` and a remainder of `fraction` words."""
    total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    sources = sources.withColumn("cap", F.col("source_size") * float(max_epochs))
    uncapped_target = F.greatest("weight", F.lit(0.0)) * solve_water_filling(
        sources, scale * total_words
    )
    return (
        sources.select(
            "origin", "source_size", F.least("cap", uncapped_target).alias("target")
        )
        .withColumn(
            "epochs", F.expr("int(coalesce(try_divide(target, source_size), 0))")
        )
        .withColumn("fraction", F.expr("target - epochs * source_size"))
    )
