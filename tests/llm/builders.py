"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import tracemalloc
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    " padded\ttext\n",
    "no break here \x1c\x85 \x00",
    "Éclair ÉCLAIR éclair \U0001f319 日本語 İ",
    "<|endoftext|> it's   spaced  \n\n  out ",
    "x" * 30_000,
    "again " * 3_000,
]

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = """
    id checksum size group draw shard slot range amount before origin copies target score secrets spans start end
    node root kept n_rows count verdict rejected length input_0 input_1 _salt _key held_out row ID Size a.b
""".split()


def make_random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return words


def make_documents_df(spark: SparkSession, texts: list) -> DataFrame:
    return make_df(spark, enumerate(texts), DOCS_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column with its own name as the value, plus a map column that Spark cannot hash."""
    notes = F.create_map(F.lit("key"), F.lit("value")).alias("notes")
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS), notes
    )


def assert_extra_columns_preserved(
    df: DataFrame, replaced: tuple[str, ...] = ()
) -> None:
    first_row = df.first()
    preserved_columns = [
        name for name, value in zip(df.columns, first_row) if name == value
    ]
    assert preserved_columns == [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced
    ]


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and NumPy while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def get_tokenizer_path(name: str) -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"
