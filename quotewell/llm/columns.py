"""Helpers that prevent name collisions between input columns and an operator's internal columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COLUMN_TYPES = {
    "doc_id": "long",
    "text": "string",
    "lang": "string",
    "source": "string",
    "vec_id": "long",
    "embedding": "array<double>",
}

# Composite key that distinguishes documents even if their ids are null or duplicated. Sorts by id, nulls last.
DOC_KEY_COLUMNS = ["id", "checksum"]


def stash_input_columns(df: DataFrame, *names: str) -> DataFrame:
    """Rename all input columns by position, and add the requested columns, cast to their standard types if defined."""
    stashed_df = df.toDF(
        *(_stashed_column_name(index) for index in range(len(df.columns)))
    )
    requested_columns = {
        name: F.col(_stashed_column_name(df.columns.index(name))) for name in names
    }
    return stashed_df.withColumns(
        {
            name: col.cast(_COLUMN_TYPES[name]) if name in _COLUMN_TYPES else col
            for name, col in requested_columns.items()
        }
    )


def restore_input_columns(
    stashed_df: DataFrame, input_df: DataFrame, *result_names: str
) -> DataFrame:
    """Undo `stash_input_columns(input_df)`. Result columns replace same-named input columns or are appended."""
    remaining_names, columns = list(result_names), []
    for index, name in enumerate(input_df.columns):
        if name.lower() in remaining_names:
            remaining_names.remove(name.lower())
            columns.append(name.lower())
        elif name.lower() not in result_names:
            columns.append(F.col(_stashed_column_name(index)).alias(name))
    return stashed_df.select(*columns, *remaining_names)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select only the requested columns, cast to their standard types if defined."""
    return stash_input_columns(df, *names).select(*names)


def add_doc_key(docs_df: DataFrame) -> DataFrame:
    """Add the `DOC_KEY_COLUMNS`. Rows share a key only if they have the same `doc_id` and `text`."""
    return docs_df.withColumns(
        {
            "id": F.coalesce("doc_id", F.lit(2**63 - 1)),
            "checksum": F.xxhash64("doc_id", "text"),
        }
    )


def _stashed_column_name(index: int) -> str:
    return f"input_{index}"
