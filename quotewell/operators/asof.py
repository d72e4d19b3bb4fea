"""As-of joins: find the latest price at or before a timestamp, or the first one at or after it.

Prices and query rows are unioned into one timeline, and a range window over each time slice finds the
matches. Prices that a slice's lookups reach in other slices are replicated into it, along with the nearest
price beyond those, so lookups work across gaps of any length. Row pairs are never materialized.

Every timeline row has a timestamp `_ts` and is a query (`_asks`), a quote with a `_price` (`_quotes`), or both.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.functions.times import MICROSECOND, micros
from quotewell.operators.joins import join_summary
from quotewell.operators.slices import COIN_KEY, SLICE_COL, Series, Slicing
from quotewell.workspace import checkpoint_dataframe


@dataclass(frozen=True)
class Lookup:
    """A lookup of the last price at or before a row's timestamp plus `offset`; if `forward`, the first at or after it.

    The match is returned as `<name>_ts` and `<name>_price`, both null if there is none.
    """

    name: str
    offset: timedelta = timedelta(0)
    forward: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(f"{self.name!r} cannot be part of a column name")

    @property
    def ts(self) -> str:
        return f"{self.name}_ts"

    @property
    def price(self) -> str:
        return f"{self.name}_price"


PREVIOUS = Lookup("previous", -MICROSECOND)


def with_lookups(prices: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Resolve `lookups` for each price row against the prices of the same coin."""
    return series_with_lookups(prices, lookups).rows.drop(SLICE_COL)


def series_with_lookups(prices: DataFrame, lookups: Sequence[Lookup]) -> Series:
    """Like `with_lookups`, but preserve the slice partitioning so that a subsequent window needs no shuffle."""
    timeline = prices.withColumnsRenamed({"ts": "_ts", "price_usd": "_price"})
    timeline = timeline.selectExpr("*", "true AS _asks", "true AS _quotes")
    resolved = _resolve_lookups(timeline, lookups, Slicing.measure(prices))
    return Series(
        resolved.withColumnsRenamed({"_ts": "ts", "_price": "price_usd"}),
        COIN_KEY,
        ["ts"],
    )


def asof_join(
    queries: DataFrame,
    prices: DataFrame,
    lookups: Sequence[Lookup],
    ts_col: str = "ts",
    keys: Sequence[str] = COIN_KEY,
) -> DataFrame:
    """Resolve `lookups` for each row of `queries`, as of `ts_col`, against the prices with the same `keys`.

    The timestamp must not be null. If queries are skewed on individual timestamps, each is looked up only once.
    """
    timeline = _build_timeline(queries, prices, ts_col, keys)
    return _joined(
        queries,
        prices,
        lookups,
        ts_col,
        timeline,
        Slicing.measure(timeline, keys, "_ts"),
    )


def chained_asof_join(
    queries: DataFrame,
    prices: DataFrame,
    anchor: Lookup,
    lookups: Sequence[Lookup],
    ts_col: str,
) -> DataFrame:
    """Resolve `anchor` from each query's timestamp, then `lookups` from the timestamp of that match.

    A sliced series takes two passes, so only those that are too long for one task are sliced.
    """

    def join_unsliced(line: DataFrame) -> DataFrame:
        # Without slicing, changing a query's timestamp keeps it in the same partition, so no extra shuffle is needed.
        anchor_ts = F.expr(f"if(_asks, coalesce({anchor.ts}, _ts), _ts)")
        anchored = _with_matches(line, [anchor], COIN_KEY).withColumn("_ts", anchor_ts)
        return (
            _with_matches(anchored, lookups, COIN_KEY)
            .filter("_asks")
            .drop("_asks", "_quotes", "_ts", "_price")
        )

    def join_sliced(queries: DataFrame, prices: DataFrame) -> DataFrame:
        matched = _joined(
            queries,
            prices,
            [anchor],
            ts_col,
            _build_timeline(queries, prices, ts_col, COIN_KEY),
            slicing,
        )
        return lookups_from_match(matched, prices, anchor, lookups, ts_col)

    timeline = _build_timeline(queries, prices, ts_col, COIN_KEY)
    slicing = Slicing.measure(timeline, COIN_KEY, "_ts")
    if slicing.all_short or slicing.too_long == []:
        return join_unsliced(timeline)
    if slicing.too_long is None:
        return join_sliced(queries, prices)
    is_long = slicing.is_too_long()
    return join_unsliced(timeline.filter(~is_long)).unionByName(
        join_sliced(
            queries.filter(is_long), checkpoint_dataframe(prices.filter(is_long))
        )
    )


def lookups_from_match(
    queries: DataFrame,
    prices: DataFrame,
    anchor: Lookup,
    lookups: Sequence[Lookup],
    ts_col: str,
) -> DataFrame:
    """Run the second stage of `chained_asof_join`. Queries with no `anchor` match fall back to their own timestamp."""
    anchored = checkpoint_dataframe(queries).withColumn(
        "_from", F.coalesce(anchor.ts, ts_col)
    )
    return asof_join(anchored, prices, lookups, "_from").drop("_from")


def _build_timeline(
    queries: DataFrame, prices: DataFrame, ts_col: str, keys: Sequence[str]
) -> DataFrame:
    quote_rows = prices.selectExpr(
        *keys, "ts AS _ts", "price_usd AS _price", "false AS _asks", "true AS _quotes"
    )
    query_rows = queries.selectExpr(
        "*", f"{ts_col} AS _ts", "true AS _asks", "false AS _quotes"
    )
    return query_rows.unionByName(quote_rows, allowMissingColumns=True)


def _joined(
    queries: DataFrame,
    prices: DataFrame,
    lookups: Sequence[Lookup],
    ts_col: str,
    line: DataFrame,
    slicing: Slicing,
) -> DataFrame:
    if slicing.fits or slicing.all_short:
        return _resolve_lookups(line, lookups, slicing).drop("_ts", "_price", SLICE_COL)
    join_keys = [*slicing.keys, ts_col]
    resolved = _resolve_lookups(
        _build_timeline(
            queries.select(*join_keys).distinct(), prices, ts_col, slicing.keys
        ),
        lookups,
        slicing,
    )
    match_cols = [name for lookup in lookups for name in (lookup.ts, lookup.price)]
    return join_summary(
        queries, resolved.select(*join_keys, *match_cols), join_keys, "left"
    ).select(*queries.columns, *match_cols)


def _resolve_lookups(
    line: DataFrame, lookups: Sequence[Lookup], slicing: Slicing
) -> DataFrame:
    """Return the timeline's query rows with their matching quotes."""
    if slicing.all_short:
        unsliced = _with_matches(line, lookups, slicing.keys).withColumn(
            SLICE_COL, F.lit(0).cast("long")
        )
        return unsliced.filter("_asks").drop("_asks", "_quotes")
    with_bits = line.withColumn("_bits", slicing.bits_of_row())
    offsets = sorted({0, *(micros(lookup.offset) for lookup in lookups)})
    source_slice = _slice_at(0)
    target_slices = [_slice_at(-offset) for offset in offsets]
    is_replicated = f"_quotes AND {target_slices[0]} != {target_slices[-1]}"
    slices = f"if({is_replicated}, array_distinct(array({', '.join(target_slices)})), array({source_slice}))"
    return (
        with_bits.selectExpr("*", f"explode({slices}) AS {SLICE_COL}")
        .withColumn("_asks", F.expr(f"_asks AND {SLICE_COL} = {source_slice}"))
        .drop("_bits")
        .unionByName(
            _find_boundary_matches(with_bits, lookups, slicing, target_slices),
            allowMissingColumns=True,
        )
        .transform(_with_matches, lookups, [*slicing.keys, SLICE_COL])
        .filter("_asks")
        .drop("_asks", "_quotes")
    )


def _find_boundary_matches(
    line: DataFrame,
    lookups: Sequence[Lookup],
    slicing: Slicing,
    target_slices: Sequence[str],
) -> DataFrame:
    """For each slice with query rows, return the prices its lookups match from just outside its boundaries.

    Each such price is the first or last of a segment, a run of rows replicated to the same slices. The same
    as-of search therefore applies, on a timeline reduced to slice boundaries and segment endpoints.
    """
    boundary_timeline = _build_boundary_timeline(
        line, lookups, slicing.keys, target_slices
    )
    if slicing.is_fine:
        boundaries = _resolve_lookups(boundary_timeline, lookups, slicing.coarsened())
    else:
        boundaries = _with_matches(boundary_timeline, lookups, slicing.keys).filter(
            "_asks"
        )
    match_cols = ", ".join(f"{lookup.ts}, {lookup.price}" for lookup in lookups)
    stack_expr = f"stack({len(lookups)}, {match_cols}) AS (_ts, _price)"
    return boundaries.selectExpr(
        *slicing.keys, f"_home AS {SLICE_COL}", stack_expr, "true AS _quotes"
    ).filter("_ts IS NOT NULL")


def _build_boundary_timeline(
    line: DataFrame,
    lookups: Sequence[Lookup],
    keys: Sequence[str],
    target_slices: Sequence[str],
) -> DataFrame:
    """Build a timeline with segment endpoints as quotes and the boundaries of each `_home` slice as queries."""
    # Target slice IDs are non-decreasing within a series, so their sum changes exactly when one of them does.
    segment_id = F.expr(" + ".join(target_slices))
    segments = line.groupBy(
        *keys, "_bits", F.expr(f"{_slice_at(0)} AS _home"), segment_id
    ).agg(
        F.expr("bool_or(_asks) AS _asks"),
        *(
            F.expr(f"{agg_fn}(if(_quotes, _ts, NULL)) AS _{agg_fn}_ts")
            for agg_fn in ("min", "max")
        ),
        *(
            F.expr(f"{agg_fn}_by(_price, if(_quotes, _ts, NULL)) AS _{agg_fn}_price")
            for agg_fn in ("min", "max")
        ),
    )
    row_exprs = []
    for forward in sorted({lookup.forward for lookup in lookups}):
        agg_fn, boundary = (
            ("min", "shiftleft(_home + 1, _bits)")
            if forward
            else ("max", "shiftleft(_home, _bits) - 1")
        )
        row_exprs.append(f"_{agg_fn}_ts, _{agg_fn}_price, false, true")
        row_exprs.append(
            f"if(_asks, timestamp_micros({boundary}), NULL), NULL, true, false"
        )
    stack_expr = f"stack({len(row_exprs)}, {', '.join(row_exprs)}) AS (_ts, _price, _asks, _quotes)"
    return segments.selectExpr(*keys, "_home", stack_expr).filter("_ts IS NOT NULL")


def _with_matches(
    line: DataFrame, lookups: Sequence[Lookup], partition: Sequence[str]
) -> DataFrame:
    """Add each lookup's match columns. Forward lookups sort descending, as expanding frames run in linear time."""
    partition_clause = f"PARTITION BY {', '.join(partition)}" if partition else ""
    match_exprs = []
    for lookup in lookups:
        agg_fn, order, sign = (
            ("min", "DESC", -1) if lookup.forward else ("max", "ASC", 1)
        )
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {sign * micros(lookup.offset)} FOLLOWING"
        window = f"OVER ({partition_clause} ORDER BY _at {order} {frame})"
        match_exprs += [
            f"timestamp_micros({agg_fn}(_quoted_at) {window}) AS {lookup.ts}",
            f"{agg_fn}_by(_price, _quoted_at) {window} AS {lookup.price}",
        ]
    # Shuffle the timestamp only once, as the epoch microseconds that the range frames are ordered by.
    with_micros = line.selectExpr(
        "*",
        "unix_micros(_ts) AS _at",
        "if(_quotes, unix_micros(_ts), NULL) AS _quoted_at",
    )
    return (
        with_micros.selectExpr("*", *match_exprs)
        .withColumn("_ts", F.timestamp_micros("_at"))
        .drop("_at", "_quoted_at")
    )


def _slice_at(offset_micros: int) -> str:
    """Return a SQL expression for the slice containing a row's timestamp plus `offset_micros`."""
    return f"shiftright(unix_micros(_ts) + {offset_micros}, _bits)"
