"""Skew-tolerant joins between a table and a per-key summary of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewell.operators.slices import COIN_KEY
from quotewell.settings import BROADCAST_BYTES, TASK_ROWS
from quotewell.workspace import checkpoint_dataframe

# Maximum number of hot keys to salt. Any less frequent key has too small a share of the rows to skew a join.
_HOT_KEYS = 100_000


class Summary:
    """A checkpointed DataFrame with one row per key. `figures` holds extra aggregates from the size estimation pass."""

    def __init__(self, rows: DataFrame, *extra_aggs: Column) -> None:
        self.rows = checkpoint_dataframe(rows)
        # The JSON size counts long strings in full and tends to overestimate.
        n_bytes, *self.figures = self.rows.agg(
            F.expr("sum(octet_length(to_json(struct(*))))"), *extra_aggs
        ).first()
        self._is_small = (n_bytes or 0) <= BROADCAST_BYTES.of(rows.sparkSession)

    def join(
        self, rows: DataFrame, keys: Sequence[str] = COIN_KEY, how: str = "inner"
    ) -> DataFrame:
        """Join `rows` to the summary, broadcasting a small summary to avoid shuffling `rows`.

        Otherwise use a salted join, which shuffles both sides and spreads hot keys over several tasks.
        """
        if self._is_small:
            return rows.join(F.broadcast(self.rows), list(keys), how)
        return salted_join(rows, self.rows, keys, how)


def join_summary(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str] = COIN_KEY,
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to a per-key `summary`, choosing a broadcast or salted join based on the summary's size."""
    return Summary(summary).join(rows, keys, how)


def salted_join(
    rows: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    how: str,
    fan_out: int = 1,
    n_rows: str | None = None,
) -> DataFrame:
    """Join on salted keys, with one salt per task a key's rows need and its summary row replicated to each salt.

    `fan_out` is the number of rows each joined row later expands to, which adds work to the same task.
    If the summary already has a row count per key, pass that column's name as `n_rows` to save a scan of `rows`.
    """
    key_hash = F.xxhash64(*keys).alias("_key")
    counts = (
        summary.select(key_hash, F.col(n_rows).alias("count"))
        if n_rows
        else rows.groupBy(key_hash).count()
    )
    rows_per_salt = max(TASK_ROWS.of(rows.sparkSession) // fan_out, 1)
    hot_keys = (
        counts.select("_key", F.ceil(F.col("count") / rows_per_salt).alias("_n_salts"))
        .filter("_n_salts > 1")
        .orderBy(F.desc("_n_salts"), "_key")
        .limit(_HOT_KEYS)
    )
    left, right = (
        side.select("*", key_hash).join(F.broadcast(hot_keys), "_key", "left")
        for side in (rows, summary)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_rows = left.select(
        *rows.columns, F.pmod(row_hash(rows), n_salts).alias("_salt")
    )
    replicated_summary = right.select(
        *summary.columns, F.explode(F.sequence(F.lit(0), n_salts - 1)).alias("_salt")
    )
    return salted_rows.join(
        replicated_summary.hint("merge"), [*keys, "_salt"], how
    ).drop("_salt")


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns except those containing maps or variants, which Spark cannot hash."""
    return F.xxhash64(
        *(
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        )
    )
