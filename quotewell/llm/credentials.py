"""Secret detection and redaction using only built-in Spark expressions, with no shuffle.

Three regular expressions match well-known formats. Any other long token is classified as a secret if it is
much more likely under a Markov model of random strings than under one of ordinary identifiers.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.functions.arrays import bind_once
from quotewell.llm.columns import restore_input_columns, stash_input_columns
from quotewell.llm.markov import TOKEN_CHARACTER_PATTERN, RandomnessModel
from quotewell.llm.spans import (
    fold_characters,
    merge_spans,
    prefix_sums,
    span,
    text_outside_spans,
)

# Finding kinds in tie-break order. The last one is detected by the Markov models.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Patterns for a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal string.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
HEX_PATTERN = "[0-9a-f]{24,}"
MIN_ASSIGNED_LENGTH = 6

_FINDING_FIELDS = ("kind", "start", "end", "secret_start")
_FINDINGS_SCHEMA = (
    "array<struct<start:int,rank:int,kind:string,end:int,secret_start:int>>"
)


@dataclass(frozen=True)
class Scanner:
    """Detects secrets. A random token must meet `min_length`, and its evidence `min_bits` and `min_bits_per_character`.

    It also needs `min_distinct` distinct characters, because a first-order model cannot detect repeating patterns.
    """

    model: RandomnessModel
    min_length: int = 16
    min_distinct: int = 8
    min_bits: float = 16.0
    min_bits_per_character: float = 0.5

    def findings(self, text: Column) -> Column:
        """Return an array of (`kind`, `start`, `end`, `secret_start`) structs, ordered by start and then by kind."""

        def get_value_length(match: Column) -> Column:
            return F.length(F.regexp_extract(match, ASSIGNMENT_PATTERN, 2))

        all_findings = F.concat(
            _matches(
                text,
                "assign",
                ASSIGNMENT_PATTERN,
                lambda m: get_value_length(m) >= MIN_ASSIGNED_LENGTH,
                get_value_length,
            ),
            _matches(text, "access", ACCESS_KEY_PATTERN),
            _matches(text, "hex", HEX_PATTERN),
            _matches(
                text,
                "random",
                f"{TOKEN_CHARACTER_PATTERN}{{{self.min_length},}}={{0,2}}",
                self.looks_random,
            ),
        )
        return F.transform(
            F.sort_array(all_findings),
            lambda f: F.struct(*(f[name].alias(name) for name in _FINDING_FIELDS)),
        )

    def looks_random(self, token: Column) -> Column:
        required_bits = F.greatest(
            F.lit(self.min_bits), F.length(token) * self.min_bits_per_character
        )
        distinct_chars = fold_characters(
            token, F.array().cast("array<string>"), F.array_union
        )
        return (F.size(distinct_chars) >= self.min_distinct) & (
            self.model.evidence(token) >= required_bits
        )


def scan_secrets(docs_df: DataFrame, scanner: Scanner) -> DataFrame:
    """Return the input rows with a `secrets` column listing the findings in each document's full text.

    Offsets are zero-based code points, end-exclusive. Findings of the same kind are leftmost, non-overlapping
    matches; different kinds may overlap. For an assignment, `start` points to the name and `secret_start` to
    the value. Null or empty text has no findings. Each row is scanned independently, regardless of its id,
    and empty input returns no rows.
    """
    return restore_input_columns(
        _with_secret_findings(docs_df, scanner), docs_df, "secrets"
    )


def redact_secrets(
    docs_df: DataFrame, scanner: Scanner, mask: str = "[REDACTED]"
) -> DataFrame:
    """Return the input rows with each secret detected by `scan_secrets` replaced by `mask`.

    Overlapping or adjacent secrets share one mask. Text without secrets, including null, is left unchanged.
    """
    secret_spans = merge_spans(
        F.transform("secrets", lambda finding: span(finding.secret_start, finding.end))
    )
    redacted_text = F.array_join(
        bind_once(secret_spans, lambda spans: text_outside_spans(F.col("text"), spans)),
        mask,
    )
    text = F.when(F.size("secrets") > 0, redacted_text).otherwise(F.col("text"))
    return restore_input_columns(
        _with_secret_findings(docs_df, scanner).withColumn("text", text),
        docs_df,
        "text",
    )


def _with_secret_findings(docs_df: DataFrame, scanner: Scanner) -> DataFrame:
    return stash_input_columns(docs_df, "text").withColumn(
        "secrets", scanner.findings(F.coalesce("text", F.lit("")))
    )


def _matches(
    text: Column,
    kind: str,
    pattern: str,
    is_secret: Callable[[Column], Column] = lambda match: F.lit(True),
    get_secret_length: Callable[[Column], Column] = F.length,
) -> Column:
    """Return a finding for each match of `pattern` that satisfies `is_secret`.

    Spark returns the matched strings but not their offsets, so offsets are computed as prefix sums of the
    match and gap lengths. Only the few texts with a finding incur this cost.
    """

    def locate_matches(matches: Column) -> Column:
        segment_lengths = F.zip_with(
            F.slice(F.split(text, pattern), 1, F.size(matches)),
            matches,
            lambda gap, m: F.length(gap) + F.length(m),
        )
        return F.array_compact(
            F.zip_with(
                matches,
                F.slice(prefix_sums(segment_lengths), 2, F.size(matches)),
                build_finding,
            )
        )

    def build_finding(match: Column, end: Column) -> Column:
        fields = (
            end - F.length(match),
            F.lit(SECRET_KINDS.index(kind)),
            F.lit(kind),
            end,
            end - get_secret_length(match),
        )
        return F.when(is_secret(match), F.struct(*fields))

    def locate_if_any_secret(matches: Column) -> Column:
        empty_findings = F.array().cast(_FINDINGS_SCHEMA)
        return F.when(
            F.exists(matches, is_secret), locate_matches(matches).cast(_FINDINGS_SCHEMA)
        ).otherwise(empty_findings)

    return bind_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_any_secret
    )
