"""Distinguish random strings from ordinary identifiers using two first-order character-level Markov models.

Counting and scoring use native Spark expressions. Only transition counts over a fixed alphabet are collected.
"""

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.arrays import bind_once
from quotewell.llm.columns import select_columns
from quotewell.llm.spans import fold_characters

# Character classes used in keys and identifiers. State 0 represents all other characters, as well as the
# start and end of a token.
_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
TOKEN_CHARACTER_PATTERN = "[A-Za-z0-9+/_-]"

_ALPHABET = "".join(_CHARACTER_CLASSES)
_STATE_TO_CLASS = [0] + [
    class_id
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1)
    for _ in characters
]
_N_STATES = len(_STATE_TO_CLASS)

# Interpolation weight of a coarser model over character classes. It keeps words from languages missing
# from the training samples from being classified as random.
_COARSE_WEIGHT = 0.3

# Words commonly used in source code identifiers.
_CODE_WORDS = """
    account action add admin api application array auth backup base batch block buffer build cache change
    check class client cluster code column config connection context controller count create current data
    database date default delete document download element engine entry error event exception export factory
    field file filter find format function get group handler header host http image import index info input
    instance internal item job json key last length level library limit link list load local lock log manager
    map max message method model module name network next node number object offset option order output
    package page parse path payment pool product project provider public query queue read record release
    remove report request resource response result retry row run schema search server service session set
    size source start state status storage stream string system table task test text thread time timeout type
    update url user util value version view window worker write xml zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """The log2 likelihood ratio of each state transition in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    def evidence(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio in bits. Positive values favor a random string."""
        lookup_table = F.split(
            F.lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")

        def add_transition(acc: Column, state: Column) -> Column:
            return F.struct(
                (acc.bits + lookup_table[acc.state * _N_STATES + state]).alias("bits"),
                state.alias("state"),
            )

        def score_characters(acc: Column, characters: Column) -> Column:
            return F.aggregate(_encode_states(characters), acc, add_transition)

        # The trailing space adds the final transition to state 0.
        return fold_characters(
            F.concat(token, F.lit(" ")),
            F.expr("struct(0D AS bits, 0 AS state)"),
            score_characters,
        ).bits


def fit_randomness(samples: DataFrame) -> RandomnessModel:
    """Train both models on the `token` and `is_random` columns, dropping rows where either is null."""
    transitions = (
        select_columns(samples, "token", "is_random")
        .dropna()
        .select("is_random", F.explode(_steps(F.col("token"))))
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, transition, count in (
        transitions.groupBy(*transitions.columns).count().collect()
    ):
        counts[is_random][divmod(transition, _N_STATES)] = count
    random_probs = _transition_probabilities(counts[True])
    ordinary_probs = _transition_probabilities(counts[False])
    return RandomnessModel(
        tuple(
            math.log2(p_random / p_ordinary)
            for p_random, p_ordinary in zip(random_probs, ordinary_probs)
        )
    )


def generate_synthetic_samples(
    docs: DataFrame, max_documents: int = 2000, max_words: int = 4000
) -> DataFrame:
    """Generate labelled training samples for an unlabelled corpus.

    Negative samples are identifiers in common naming styles, built from programming terms and at most
    `max_words` plain words from about `max_documents` documents. Positive samples are hashes in common
    key encodings. Sampling is hash-based, so the output is deterministic.
    """
    sampled_texts = select_columns(docs, "text").filter(
        F.pmod(F.xxhash64("text"), F.lit(max(docs.count(), 1))) < max_documents
    )
    word_pattern = r"(?<![\p{L}\p{N}+/_-])[A-Za-z][a-z]{2,30}(?![\p{L}\p{N}+/_-])"
    matches = sampled_texts.select(
        F.explode(F.regexp_extract_all("text", F.lit(word_pattern), 0)).alias("word")
    )
    corpus_words = (
        matches.select(F.lower("word").alias("word"))
        .distinct()
        .withColumn("seed", F.xxhash64("word"))
    )
    code_words = (
        docs.sparkSession.range(max_words)
        .toDF("seed")
        .select(_sample_code_word(0).alias("word"), "seed")
    )
    words = corpus_words.orderBy("seed").limit(max_words).unionByName(code_words)
    labelled_samples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, _generate_identifiers()), (True, _keys()))
        for token in tokens
    ]
    return words.select(F.inline(F.array(*labelled_samples)))


def _sample_code_word(salt: int) -> Column:
    words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    return words[F.pmod(F.xxhash64("seed", F.lit(salt)), F.lit(len(_CODE_WORDS)))]


def _generate_identifiers() -> list[Column]:
    word = F.col("word")
    prefix = _sample_code_word(1)
    suffix = _sample_code_word(2)
    digits = F.shiftrightunsigned(F.xxhash64("seed"), 1).cast("string")
    return [
        F.concat(prefix, word),
        F.concat(prefix, F.initcap(word), F.initcap(suffix)),
        F.concat(F.initcap(word), F.initcap(suffix), F.right(digits, F.lit(2))),
        F.concat_ws("_", prefix, word, suffix),
        F.upper(F.concat_ws("_", word, suffix)),
        F.concat_ws(
            "-", word, prefix, F.right(digits, F.lit(4)), F.left(digits, F.lit(2))
        ),
        F.concat_ws("/", suffix, word, prefix),
        F.concat(F.lit("-----"), F.upper(word), F.lit("____")),
        digits,
    ]


def _keys() -> list[Column]:
    hex_digest = F.sha2(F.col("seed").cast("string"), 256)
    base64 = F.left(F.base64(F.unhex(hex_digest)), F.lit(40))
    alphanumeric = F.translate(base64, "+/", "")
    short_hex = F.left(hex_digest, F.lit(32))
    url_safe = F.translate(base64, "+/", "-_")
    return [
        short_hex,
        F.upper(short_hex),
        base64,
        url_safe,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    ]


def _steps(token: Column) -> Column:
    """Return the index of each state transition in a token, starting and ending in state 0."""

    def encode_transitions(states: Column) -> Column:
        return F.zip_with(
            F.array_prepend(states, 0),
            F.array_append(states, 0),
            lambda a, b: a * _N_STATES + b,
        )

    return bind_once(_encode_states(F.split(token, "")), encode_transitions)


def _encode_states(characters: Column) -> Column:
    return F.transform(
        characters, lambda character: F.instr(F.lit(_ALPHABET), character)
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return the smoothed transition matrix P(next state | state), flattened in row-major order."""
    state_totals = Counter()
    class_totals = Counter()
    class_transitions = Counter()
    class_sizes = Counter(_STATE_TO_CLASS)
    for (state, next_state), count in counts.items():
        state_totals[state] += count
        class_totals[_STATE_TO_CLASS[state]] += count
        class_transitions[_STATE_TO_CLASS[state], _STATE_TO_CLASS[next_state]] += count

    def estimate_probability(state: int, next_state: int) -> float:
        char_class = _STATE_TO_CLASS[state]
        next_class = _STATE_TO_CLASS[next_state]
        p_coarse = (
            (class_transitions[char_class, next_class] + 1)
            / (class_totals[char_class] + len(class_sizes))
            / class_sizes[next_class]
        )
        p_fine = (
            counts[state, next_state] / state_totals[state]
            if state_totals[state]
            else p_coarse
        )
        # Mix in a uniform distribution so that a single rare transition cannot dominate a token's score.
        return (
            0.98 * (_COARSE_WEIGHT * p_coarse + (1 - _COARSE_WEIGHT) * p_fine)
            + 0.02 / _N_STATES
        )

    return [
        estimate_probability(state, next_state)
        for state in range(_N_STATES)
        for next_state in range(_N_STATES)
    ]
