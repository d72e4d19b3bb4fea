"""A table's minimum and maximum timestamps, as literals that Spark can push down into later scans."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class TimeExtent(NamedTuple):
    first: Column
    last: Column


def time_extent(df: DataFrame, ts_col: str = "ts") -> TimeExtent:
    """Compute the minimum and maximum of `ts_col` in one aggregation. Both are null for an empty table."""
    bounds = df.agg(F.unix_micros(F.min(ts_col)), F.unix_micros(F.max(ts_col))).first()
    return TimeExtent(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in bounds)
    )
