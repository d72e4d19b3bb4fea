"""Integer sets encoded as bitmaps of 64-bit words, for exact, mergeable distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotewell.functions.times import floor_div

_WORD_BITS = 64


def word_index(value: Column) -> Column:
    return floor_div(value, _WORD_BITS)


def bit_mask(value: Column) -> Column:
    """Return the single-bit mask for `value` within its word."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(value, F.lit(_WORD_BITS)).cast("int")
    )
