"""Score documents by their likelihood under a unigram subword model, marginalized over all segmentations.

A text's probability is the product of its word probabilities, so the forward algorithm runs once per
distinct word in the corpus. Frequent words are then sent to every task and only rare words go through a
shuffle join, which avoids hot keys.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.llm.arrays import lengths_to_offsets, to_list_array
from quotewell.llm.columns import select_columns
from quotewell.llm.lattice import END, WORD_START, Vocabulary, build_lattices
from quotewell.llm.ordering import select_most_frequent
from quotewell.llm.staging import staging
from quotewell.llm.texts import Words, map_text_batches
from quotewell.workspace import checkpoint_dataframe

_COUNT_BATCH_BYTES = 8 * 2**20

# Per-token columns that are summed for each document.
_SCORE_COLUMNS = ("n_known", "log_counts", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    refits: int = 2,
    frequent_words: int = 2**18,
) -> DataFrame:
    """Score the full text of every document, training only on rows where `held_out` is not true.

    ASCII letters are lowercased. Each text is tokenized into its words plus an end-of-text token. The
    vocabulary's pieces are fixed; their scores are refitted to the training words with `refits` iterations of
    expectation maximization, or used as given if that is 0. At most `frequent_words` words are sent to every task.

    Returns one row per input row:
    - `doc_id`, `held_out`, `n_tokens`, and `n_known`, the number of its tokens seen in training;
    - `train_tokens`, the total number of training tokens;
    - `base_score`, the baseline log10 probability under add-one smoothed counts of whole tokens;
    - `score`, the log10 marginal probability under the subword model.

    A null or empty text has only the end-of-text token. Scores are finite regardless of text length or
    script. Duplicate rows are each counted and scored, null ids are preserved, and empty input returns no
    rows. Without training data, the vocabulary's original scores are used.
    """
    flagged_docs = docs.select(
        F.coalesce(held_out, F.lit(False)).alias("held_out"), "*"
    )
    texts = select_columns(flagged_docs, "doc_id", "held_out", "text")
    with staging(docs.sparkSession) as stage:
        token_counts = stage(_count_tokens(texts))
        train_counts = token_counts.filter("n_train > 0")
        n_distinct, n_train = train_counts.agg(
            F.count("*"), F.coalesce(F.sum("n_train"), F.lit(0))
        ).first()
        token_scores = stage(
            _score_tokens(
                token_counts, _refit_vocabulary(vocabulary, train_counts, refits)
            )
        )
        frequent_scores = select_most_frequent(
            token_scores.filter("length(token) <= 256"), "n_all", frequent_words
        ).drop("n_all")
        frequent_sums = stage(
            _sum_frequent_token_scores(texts, frequent_scores.toArrow()).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )
        rare_sums = (
            frequent_sums.select("row", F.explode("rare").alias("token"))
            .join(token_scores.hint("merge"), "token")
            .groupBy("row")
            .agg(*(F.sum(name).alias(f"rare_{name}") for name in _SCORE_COLUMNS))
        )
        n_known, log_counts, score = (
            F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
            for name in _SCORE_COLUMNS
        )
        scored_docs = frequent_sums.join(rare_sums, "row", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(n_train).cast("long").alias("train_tokens"),
            (
                log_counts - F.col("n_tokens") * math.log10(n_train + n_distinct + 1)
            ).alias("base_score"),
            score.alias("score"),
        )
        return checkpoint_dataframe(scored_docs)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct tokens in lattice format, each occurrence's dictionary code, and the token count per text."""
    words = Words(pc.ascii_lower(texts))
    distinct_words, codes = words.encoded()
    tokens = pa.concat_arrays(
        [pc.binary_join_element_wise(WORD_START, distinct_words, b""), pa.array([END])]
    )
    return (
        tokens,
        np.insert(codes, words.bounds[1:], len(distinct_words)),
        words.counts + 1,
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        tokens, codes, lengths = _tokenize(batch["text"])
        train_mask = np.repeat(
            ~batch["held_out"].to_numpy(zero_copy_only=False), lengths
        )
        n_train = np.bincount(codes[train_mask], minlength=len(tokens))
        return {"token": tokens, "n_train": n_train, "n_all": np.bincount(codes)}

    partial_counts = map_text_batches(
        docs, count_batch, "token binary, n_train long, n_all long", _COUNT_BATCH_BYTES
    )
    return partial_counts.groupBy("token").agg(
        F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
    )


def _refit_vocabulary(
    vocabulary: Vocabulary, train_counts: DataFrame, refits: int
) -> Vocabulary:
    """Refit piece scores with EM.

    The original scores act as a prior averaging one pseudocount per piece, so no piece gets zero probability.
    """
    prior = np.exp(vocabulary.scores) * len(vocabulary.scores)
    for _ in range(refits):
        piece_counts = prior + _expected_piece_counts(vocabulary, train_counts)
        vocabulary = replace(
            vocabulary, scores=np.log(piece_counts / piece_counts.sum())
        )
    return vocabulary


def _expected_piece_counts(
    vocabulary: Vocabulary, train_counts: DataFrame
) -> np.ndarray:
    def run_e_step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(vocabulary.scores))
        for batch in batches:
            token_counts = batch["n_train"].to_numpy()
            for lattice, token_indices in build_lattices(batch["token"], vocabulary):
                piece_counts += lattice.expected_uses(token_counts[token_indices])
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    partial_counts = train_counts.select("token", "n_train").mapInArrow(
        run_e_step, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(vocabulary.scores)
    )


def _score_tokens(token_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    @F.arrow_udf("double")
    def log_marginal(tokens: pa.Array) -> pa.Array:
        log_probs = np.zeros(len(tokens))
        for lattice, token_indices in build_lattices(tokens, vocabulary):
            np.add.at(log_probs, token_indices, lattice.log_marginals())
        return pa.array(log_probs)

    return token_counts.select(
        "token",
        "n_all",
        (F.col("n_train") > 0).cast("long").alias("n_known"),
        F.log10(F.col("n_train") + 1).alias("log_counts"),
        (log_marginal("token") / math.log(10)).alias("score"),
    )


def _sum_frequent_token_scores(docs: DataFrame, frequent_scores: pa.Table) -> DataFrame:
    """Sum the score columns over each document's frequent tokens and list the remaining tokens in `rare`."""
    frequent_tokens = frequent_scores["token"].combine_chunks().cast(pa.binary())
    score_arrays = {
        name: np.append(frequent_scores[name].to_numpy(), 0) for name in _SCORE_COLUMNS
    }

    def sum_batch_scores(batch: pa.RecordBatch) -> dict:
        tokens, codes, lengths = _tokenize(batch["text"])
        lookup_indices = (
            pc.index_in(tokens, frequent_tokens)
            .fill_null(len(frequent_tokens))
            .to_numpy()[codes]
        )
        rare_positions = np.flatnonzero(lookup_indices == len(frequent_tokens))
        offsets = lengths_to_offsets(lengths)
        return {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": lengths,
            **{
                name: np.add.reduceat(values[lookup_indices], offsets[:-1])
                for name, values in score_arrays.items()
            },
            "rare": to_list_array(
                tokens.take(codes[rare_positions]),
                np.searchsorted(rare_positions, offsets),
            ),
        }

    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, log_counts double, score double"
    return map_text_batches(
        docs, sum_batch_scores, f"{schema}, rare array<binary>", _COUNT_BATCH_BYTES
    )
