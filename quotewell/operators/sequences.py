"""Bounded window functions, running aggregates and runs of equal values over sliced series."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotewell.operators.slices import SLICE_COL, Series

Aggregate = Callable[[Column | str], Column]


def with_bounded_window_columns(
    series: Series,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns from `build_columns` that read at most `before` preceding and `after` following rows.

    Interior rows are computed within their slice. Boundary rows are computed in a second window over the
    rows near all slice boundaries, where each has the same neighbours as in the full series.
    """
    slice_window = series.within_slice

    def has_full_frame(preceding: int, following: int) -> Column:
        return (
            F.lag(SLICE_COL, preceding).over(slice_window).isNotNull()
            & F.lead(SLICE_COL, following).over(slice_window).isNotNull()
        )

    margin = before + after
    flagged = series.rows.withColumns(
        {
            "_inner": has_full_frame(before, after),
            "_deep": has_full_frame(margin, margin),
        }
    )
    interior_rows = flagged.withColumns(dict(build_columns(slice_window))).filter(
        "_inner"
    )
    boundary_rows = (
        flagged.filter("NOT _deep")
        .withColumns(dict(build_columns(series.across_slices)))
        .filter("NOT _inner")
    )
    return interior_rows.unionByName(boundary_rows).drop("_inner", "_deep", SLICE_COL)


def with_previous(series: Series, *col_names: str) -> DataFrame:
    """Add a lagged `previous_<name>` for each named column; it is null for the first row of a series."""
    return with_bounded_window_columns(
        series,
        lambda window: {
            f"previous_{name}": F.lag(name).over(window) for name in col_names
        },
        before=1,
    )


def with_running_aggregates(
    series: Series, **aggregations: tuple[Aggregate, Column]
) -> DataFrame:
    """Add aggregates over each series up to and including the current row.

    Each is given as `name=(aggregate, value)`. The aggregate must be able to merge its own partial results,
    like `sum`, `min` and `max`. The result for preceding slices is carried in as one extra leading row.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(name).over(window)
            for name, (aggregate, _) in aggregations.items()
        }

    df = series.rows.withColumns(
        {name: value for name, (_, value) in aggregations.items()}
    )
    preceding_window = (
        Window.partitionBy(*series.keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = (
        df.groupBy(*series.keys, SLICE_COL)
        .agg(
            *(
                aggregate(name).alias(name)
                for name, (aggregate, _) in aggregations.items()
            )
        )
        .withColumns({**aggregate_over(preceding_window), "_carried": F.lit(True)})
    )
    running_window = (
        Window.partitionBy(*series.keys, SLICE_COL)
        .orderBy(F.asc_nulls_last("_carried"), *series.order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns(aggregate_over(running_window))
        .filter("_carried IS NULL")
        .drop("_carried")
    )


def find_equal_value_runs(
    series: Series, value_col: str, summed: Sequence[str] = ()
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same non-null `value_col`.

    For each order column, `first_<name>` and `last_<name>` give the run's bounds and `next_<name>` the row
    after it. `n_rows` is the run length, and the `summed` columns hold run totals. Runs are first found
    within each slice; only those at a slice boundary can span slices and need a second pass to merge.
    """
    first_cols, last_cols, next_cols = (
        [f"{prefix}_{name}" for name in series.order]
        for prefix in ("first", "last", "next")
    )
    slice_runs = _aggregate_runs_within_slices(series, value_col, summed)
    is_at_boundary = F.col("_leading") | F.isnull(next_cols[0])

    series_window = Window.partitionBy(*series.keys).orderBy(*first_cols)
    sort_key = F.struct(*first_cols)
    is_continuation = F.col("_leading") & (
        F.lag(value_col).over(series_window) == F.col(value_col)
    )
    run_no = F.sum(F.when(is_continuation, 0).otherwise(1)).over(
        series_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    merged_runs = (
        slice_runs.filter(is_at_boundary)
        .withColumns(
            {
                name: F.coalesce(name, F.lead(first_col).over(series_window))
                for name, first_col in zip(next_cols, first_cols)
            }
        )
        .withColumn("_run", run_no)
        .groupBy(*series.keys, "_run")
        .agg(
            *(
                F.min_by(name, sort_key).alias(name)
                for name in [value_col, *first_cols]
            ),
            *(
                F.max_by(name, sort_key).alias(name)
                for name in [*last_cols, *next_cols]
            ),
            *(F.sum(name).alias(name) for name in ["n_rows", *summed]),
        )
        .drop("_run")
    )
    return (
        slice_runs.filter(~is_at_boundary)
        .select(*merged_runs.columns)
        .unionByName(merged_runs)
    )


def _aggregate_runs_within_slices(
    series: Series, value_col: str, summed: Sequence[str]
) -> DataFrame:
    """Return the last row of each run in a slice, with run aggregates computed as differences of running totals."""
    slice_window = series.within_slice
    running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
    flagged = series.rows.select(
        "*",
        (~F.equal_null(value_col, F.lag(value_col).over(slice_window))).alias("_opens"),
        (~F.equal_null(value_col, F.lead(value_col).over(slice_window))).alias(
            "_closes"
        ),
        F.row_number().over(slice_window).cast("long").alias("_row_no"),
        *(F.sum(name).over(running_window).alias(f"_total_{name}") for name in summed),
        *(
            F.lead(name).over(slice_window).alias(f"next_{name}")
            for name in series.order
        ),
    )

    def get_run_start_value(expression: str) -> Column:
        return F.last(F.expr(f"if(_opens, {expression}, NULL)"), ignorenulls=True).over(
            running_window
        )

    return flagged.select(
        *series.keys,
        value_col,
        "_closes",
        (get_run_start_value("_row_no") == 1).alias("_leading"),
        (F.col("_row_no") - get_run_start_value("_row_no") + 1).alias("n_rows"),
        *(
            (
                F.col(f"_total_{name}") - get_run_start_value(f"_total_{name} - {name}")
            ).alias(name)
            for name in summed
        ),
        *(get_run_start_value(name).alias(f"first_{name}") for name in series.order),
        *(F.col(name).alias(f"last_{name}") for name in series.order),
        *(f"next_{name}" for name in series.order),
    ).filter("_closes")
