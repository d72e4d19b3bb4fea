"""Latest-N and as-of lookups per series, and exact medians of large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.times import floor_div
from quotewell.operators.joins import join_summary, salted_join
from quotewell.operators.sequences import with_running_aggregates
from quotewell.operators.slices import COIN_KEY, SLICE_COL, Series

_PAGE_ROWS = 128


def get_latest_points(prices: DataFrame, limit: int) -> DataFrame:
    """Return the latest `limit` rows per coin, with `point_no` starting at 1 for the oldest row returned."""
    if limit < 0:
        raise ValueError(f"the limit must not be negative, but is {limit}")
    if limit > int(
        prices.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return _get_latest_points_large_limit(prices, limit)
    # Up to that threshold Spark applies the limit in every input partition, before the shuffle.
    coin_window = Window.partitionBy(*COIN_KEY)
    return (
        prices.withColumn(
            "_age", F.row_number().over(coin_window.orderBy(F.desc("ts")))
        )
        .filter(F.col("_age") <= limit)
        .withColumn("point_no", F.max("_age").over(coin_window) - F.col("_age") + 1)
        .drop("_age")
    )


def _get_latest_points_large_limit(prices: DataFrame, limit: int) -> DataFrame:
    numbered = with_running_aggregates(
        Series.by_time(prices), _row_no=(F.sum, F.lit(1))
    )
    skip_counts = prices.groupBy(*COIN_KEY).agg(
        F.greatest(F.count("*") - limit, F.lit(0)).alias("_too_old")
    )
    return (
        join_summary(numbered, skip_counts)
        .filter("_row_no > _too_old")
        .select(
            *prices.columns,
            (F.col("_row_no") - F.col("_too_old")).cast("int").alias("point_no"),
        )
    )


def get_latest_points_as_of(
    lookups: DataFrame,
    points: DataFrame,
    as_of_col: str,
    limit_col: str,
    keys: Sequence[str] = COIN_KEY,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """For each lookup, return the latest rows of its series with `ts` at or before its as-of time.

    `as_of_col` and `limit_col` name the lookup's timestamp and row limit; `ties` break ties on `ts`.
    The result has the columns of both inputs, `n_points`, and `point_no` starting at 1 for the oldest row.
    An unmatched lookup produces a single row padded with nulls.

    Rows are numbered within their series, so each lookup maps to a range of row numbers. The range is
    fetched from fixed-size pages by an equi-join, so the cost scales with the output size.
    """
    payload_cols = [name for name in points.columns if name not in keys]
    lookup_times = (
        lookups.filter(F.col(limit_col) > 0)
        .select(*keys, F.col(as_of_col).alias("ts"))
        .dropna()
        .distinct()
    )
    pages, last_row_numbers = _paginate(points, lookup_times, keys, payload_cols, ties)

    n_points = F.when(
        (F.col(limit_col) > 0) & (F.col("_last") > 0), F.least(limit_col, "_last")
    ).cast("int")
    first_row_no = F.col("_last") - F.col("n_points") + 1
    last_row_no = F.col("_last")
    page_numbers = F.sequence(
        floor_div(first_row_no, _PAGE_ROWS), floor_div(last_row_no, _PAGE_ROWS)
    )
    page_requests = (
        salted_join(
            lookups,
            last_row_numbers.withColumnRenamed("ts", as_of_col),
            [*keys, as_of_col],
            "left",
        )
        .withColumn("n_points", n_points)
        .withColumn("_page", F.explode_outer(page_numbers))
    )
    return (
        salted_join(page_requests, pages, [*keys, "_page"], "left", fan_out=_PAGE_ROWS)
        .select(*lookups.columns, "n_points", "_last", F.inline_outer("_rows"))
        .filter(F.isnull("n_points") | F.col("_no").between(first_row_no, last_row_no))
        .select(
            *lookups.columns,
            *payload_cols,
            "n_points",
            (F.col("_no") - first_row_no + 1).cast("int").alias("point_no"),
        )
    )


def _paginate(
    points: DataFrame,
    lookup_times: DataFrame,
    keys: Sequence[str],
    payload_cols: Sequence[str],
    ties: Sequence[Column],
) -> tuple[DataFrame, DataFrame]:
    """Return the pages of numbered rows, and the `_last` row number at or before each lookup time."""
    timeline = points.withColumn("_is_call", F.lit(False)).unionByName(
        lookup_times.withColumn("_is_call", F.lit(True)), allowMissingColumns=True
    )
    series = Series.by_time(timeline, keys, ties=["_is_call", *ties])
    numbered = with_running_aggregates(
        series, _no=(F.sum, (~F.col("_is_call")).cast("long"))
    )
    pages = (
        numbered.filter("NOT _is_call")
        .groupBy(*keys, SLICE_COL, floor_div(F.col("_no"), _PAGE_ROWS).alias("_page"))
        .agg(F.collect_list(F.struct("_no", *payload_cols)).alias("_rows"))
    )
    # Referencing the payload makes both consumers of `numbered` read the same columns, so Spark reuses its shuffle.
    is_lookup = " AND ".join(
        ["_is_call", *(f"{name} IS NULL" for name in payload_cols if name != "ts")]
    )
    return pages, numbered.filter(is_lookup).selectExpr(*keys, "ts", "_no AS _last")


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact `median` of `value_col` per key, averaging the two middle values for an even count.

    Spark's built-in `median` holds a whole group in one task's memory. This counts duplicate values first,
    ranks the distinct values across tasks, and aggregates only the middle ones.
    """
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_copies"))
    series = Series.by_range(value_counts, keys, [value_col])
    totals = series.rows.groupBy(*keys).agg(F.sum("_copies").alias("_total"))
    ranked = join_summary(
        with_running_aggregates(series, _up_to=(F.sum, F.col("_copies"))), totals, keys
    )
    middle_values = ranked.filter(
        "2 * _up_to >= _total AND 2 * (_up_to - _copies) <= _total"
    )
    return middle_values.groupBy(*keys).agg(F.avg(value_col).alias("median"))
