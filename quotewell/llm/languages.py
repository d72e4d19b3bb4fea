"""Language identification by minimum cross-entropy over per-language character n-gram models."""

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.llm.arrays import lengths_to_offsets
from quotewell.llm.columns import (
    restore_input_columns,
    stash_input_columns,
    select_columns,
)
from quotewell.llm.kneser_ney import KneserNey, iter_ngram_blocks
from quotewell.llm.ordering import select_most_frequent
from quotewell.llm.staging import staging
from quotewell.llm.texts import map_text_batches, iter_batch_slices, use_small_batches
from quotewell.operators.joins import join_summary

UNDETERMINED = "und"

_PREDICTION_COLUMN_TYPES = {
    "lang_pred": "string",
    "score": "double",
    "cross_entropy": "double",
    "rejected": "boolean",
}

# One in this many texts is held out of the n-gram counts while calibrating the rejection thresholds.
_CALIBRATION_EVERY = 8

# About two standard deviations of per-character surprisal. A text of n characters may exceed its
# language's threshold by _NOISE_BITS / sqrt(n).
_NOISE_BITS = 4.0

_MIN_NGRAMS_PER_LANGUAGE = 1000


@dataclass(frozen=True)
class LanguageModels:
    """Per-language models and the cross-entropy thresholds (bits per character) above which texts are rejected."""

    order: int
    models: dict[str, KneserNey]
    limits: dict[str, float] = field(default_factory=dict)

    def judge(self, texts: pa.Array) -> pa.StructArray:
        """Predict the language of each text in a batch. See `identify_languages` for the output fields."""
        languages = np.array(sorted(self.models), object)
        bits, counts = self._surprisals(texts, languages)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.full(len(texts), np.nan)
        rejected = counts == 0
        if self.models and counts.any():
            rows = np.flatnonzero(counts)
            language_entropies = bits[:, rows] / counts[rows]
            best = language_entropies.argmin(axis=0)
            min_entropy = language_entropies.min(axis=0)
            thresholds = np.array(
                [self.limits.get(language, np.inf) for language in languages]
            )
            labels[rows], entropies[rows] = languages[best], min_entropy
            scores[rows] = 1 / np.exp2(min_entropy - language_entropies).sum(axis=0)
            rejected[rows] = min_entropy > thresholds[best] + _NOISE_BITS / np.sqrt(
                counts[rows]
            )
        results = [
            pa.array(labels, pa.string()),
            scores,
            pa.array(entropies, from_pandas=True),
            rejected,
        ]
        return pa.StructArray.from_arrays(results, list(_PREDICTION_COLUMN_TYPES))

    def _surprisals(
        self, texts: pa.Array, languages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total surprisal in bits (one row per language) and its scored character count.

        Each distinct n-gram is looked up once per block and language.
        """
        sums = np.zeros((len(languages), len(texts)))
        counts = np.zeros(len(texts), np.int64)
        for keys, lengths in iter_ngram_blocks(texts, self.order):
            encoded = pa.array(keys).dictionary_encode()
            rows = np.flatnonzero(lengths)
            distinct = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy().astype(np.intp)
            key_order = np.argsort(distinct)
            bits = np.empty(len(distinct))
            for language, language_sums in zip(languages, sums):
                bits[key_order] = -np.log2(
                    self.models[language].probabilities(distinct[key_order])
                )
                language_sums[rows] += np.add.reduceat(
                    bits[codes], lengths_to_offsets(lengths)[rows]
                )
            counts += lengths
        return sums, counts


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Predict each document's language from the characters of its full text, without a shuffle.

    Returns the input rows with `lang_pred` (the language with the lowest cross-entropy, ties broken by
    name), `cross_entropy` (bits per character), `score` (that language's normalized per-character
    likelihood, from 0 to 1) and `rejected` (the cross-entropy exceeds that language's rejection threshold).

    Null texts and texts without letters are labelled `und` with score 0 and rejected. If no models were
    trained, all other texts are also `und` but are not rejected. Identical texts get identical results
    regardless of id, and empty input returns no rows.
    """

    @F.arrow_udf(
        ", ".join(
            f"{name} {data_type}"
            for name, data_type in _PREDICTION_COLUMN_TYPES.items()
        )
    )
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [models.judge(texts[part]) for part in iter_batch_slices(texts, 2**20)]
        )

    use_small_batches(docs.sparkSession)
    # Mark the UDF as nondeterministic so the optimizer does not evaluate it again in a downstream filter.
    predictions = stash_input_columns(docs, "text").withColumn(
        "verdict", predict.asNondeterministic()("text")
    )
    return restore_input_columns(
        predictions.select("*", "verdict.*"), docs, *_PREDICTION_COLUMN_TYPES
    )


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Filter out rows rejected by `identify_languages` and return the rest unchanged."""
    return restore_input_columns(
        identify_languages(stash_input_columns(docs, "text"), models).where(
            "NOT rejected"
        ),
        docs,
    )


def fit_languages(
    labelled_docs: DataFrame,
    order: int = 4,
    documents_per_language: int = 20_000,
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.01,
) -> LanguageModels:
    """Train language models on the `text` and `lang` columns, ignoring rows with a null `lang` or no letters.

    Each model is trained on a hash-based sample of about `documents_per_language` full texts, or on all
    texts if there are fewer. Texts are deduplicated so that a heavily repeated one cannot dominate a model.
    The `max_ngrams` budget is split evenly across languages, and each keeps its most frequent n-grams.

    Each language's rejection threshold is calibrated on held-out texts. It is the midpoint between their
    median cross-entropy and that of the same texts reversed, a proxy for a foreign language in the same
    script. The threshold is raised if it would reject more than `false_rejection_rate` of the held-out
    texts. A language with too few texts for a holdout gets no threshold.
    """
    if not 1 <= order <= 6:
        raise ValueError("the order must be from 1 to 6")
    docs = select_columns(labelled_docs, "lang", "text").where("lang IS NOT NULL")
    with staging(labelled_docs.sparkSession) as stage:
        doc_counts = stage(docs.groupBy("lang").count())
        ngrams_per_lang = max_ngrams // max(doc_counts.count(), 1)
        if ngrams_per_lang < _MIN_NGRAMS_PER_LANGUAGE:
            raise ValueError("max_ngrams is too small for this many languages")
        hashed_docs = join_summary(docs, doc_counts, ["lang"]).withColumn(
            "draw", F.xxhash64("text")
        )
        sample = stage(
            hashed_docs.where(
                F.pmod(F.shiftright("draw", 8), "count") < documents_per_language
            )
            .dropDuplicates(["draw", "lang"])
            .select(
                "lang",
                "text",
                (F.col("draw") % _CALIBRATION_EVERY == 0).alias("spared"),
            )
        )
        counts = select_most_frequent(
            stage(_count_ngrams(sample, order)), "n_all", ngrams_per_lang, ["lang"]
        ).toArrow()
        uncalibrated = LanguageModels(order, _fit_models(counts, "n_fit", order))
        thresholds = _calibrate_thresholds(
            sample.where("spared"), uncalibrated, false_rejection_rate
        )
    return LanguageModels(order, _fit_models(counts, "n_all", order), thresholds)


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language, over all texts (`n_all`) and excluding the calibration holdout (`n_fit`)."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        languages = batch["lang"].dictionary_encode()
        group_ids = 2 * languages.indices.to_numpy() + batch["spared"].to_numpy(
            zero_copy_only=False
        )
        block_counts = []
        for keys, lengths in iter_ngram_blocks(batch["text"], order):
            ngram_group_ids = np.repeat(group_ids, lengths)
            for group_id in np.unique(group_ids):
                ngrams, counts = np.unique(
                    keys[ngram_group_ids == group_id], return_counts=True
                )
                block_counts.append((np.full(len(ngrams), group_id), ngrams, counts))
        group_ids, ngrams, counts = (
            np.concatenate(column) for column in zip(*block_counts)
        )
        return {
            "lang": languages.dictionary.take(group_ids // 2),
            "ngram": ngrams,
            "n_all": counts,
            "n_fit": counts * (group_ids % 2 == 0),
        }

    partial_counts = map_text_batches(
        sample,
        count_batch,
        "lang string, ngram long, n_all long, n_fit long",
        max_bytes=2 * 2**20,
    )
    return partial_counts.groupBy("lang", "ngram").agg(
        F.sum("n_all").alias("n_all"), F.sum("n_fit").alias("n_fit")
    )


def _fit_models(counts: pa.Table, count_col: str, order: int) -> dict[str, KneserNey]:
    counts = counts.filter(pc.field(count_col) > 0)
    groups = {
        lang: counts.filter(pc.field("lang") == lang)
        for lang in counts["lang"].unique().to_pylist()
    }
    return {
        lang: KneserNey(group["ngram"].to_numpy(), group[count_col].to_numpy(), order)
        for lang, group in groups.items()
    }


def _calibrate_thresholds(
    holdout: DataFrame, models: LanguageModels, false_rejection_rate: float
) -> dict[str, float]:
    with_reversed = holdout.selectExpr(
        "lang", "stack(2, false, text, true, reverse(text)) AS (backwards, text)"
    )
    scored = (
        identify_languages(with_reversed, models)
        .select("lang", "backwards", "cross_entropy")
        .dropna()
    )
    forward, backward = (
        F.when(F.col("backwards") == flag, F.col("cross_entropy"))
        for flag in (False, True)
    )
    midpoint = (
        F.percentile_approx(forward, 0.5) + F.percentile_approx(backward, 0.5)
    ) / 2
    thresholds = scored.groupBy("lang").agg(
        F.greatest(midpoint, F.percentile_approx(forward, 1 - false_rejection_rate))
    )
    return {
        lang: threshold
        for lang, threshold in thresholds.collect()
        if lang in models.models
    }
