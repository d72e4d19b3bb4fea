"""Price validation and comparison helpers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(price: Column) -> Column:
    """Return true for finite values, false for NaN and infinities, and null for null.

    Spark orders NaN above infinity, so two comparisons suffice, and both are pushed down to the file scan.
    """
    return (price > -math.inf) & (price < math.inf)


def is_valid_price(price: Column) -> Column:
    """Return true for a finite, positive price, which is safe to use in ratios and logarithms."""
    return (price > 0.0) & (price < math.inf)


def finite_or_null(price: Column) -> Column:
    return F.when(is_finite(price), price)


def percent_change(new: Column, old: Column) -> Column:
    """Return the percent change from `old` to `new`; null if either is not finite or `old` is zero."""
    return F.when(is_finite(new) & is_finite(old), F.try_divide(new - old, old) * 100)


def filter_finite_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(is_finite(F.col("price_usd")))


def filter_valid_prices(prices: DataFrame) -> DataFrame:
    return prices.filter(is_valid_price(F.col("price_usd")))
