"""Helpers for array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so it is evaluated once. The optimizer would inline a plain column into every filter on it."""
    return F.explode(F.array(value))


def standardize(values: Column) -> Column:
    """Normalize an array to zero mean and unit L2 norm. The values must not all be equal."""

    def sum_by(array: Column, func: Callable[[Column], Column]) -> Column:
        return F.aggregate(array, F.lit(0.0), lambda acc, x: acc + func(x))

    def subtract_mean(array: Column) -> Column:
        mean_expr = sum_by(array, lambda x: x) / F.size(array)
        return bind_once(mean_expr, lambda mean: F.transform(array, lambda x: x - mean))

    def l2_normalize(array: Column) -> Column:
        return bind_once(
            F.sqrt(sum_by(array, lambda x: x * x)),
            lambda norm: F.transform(array, lambda x: x / norm),
        )

    # Min-max scale first so that very small or large values don't underflow or overflow when squared.
    min_max = F.array(F.array_min(values), F.array_max(values))
    scaled = bind_once(
        min_max,
        lambda bounds: F.transform(
            values, lambda x: (x - bounds[0]) / (bounds[1] - bounds[0])
        ),
    )
    return bind_once(bind_once(scaled, subtract_mean), l2_normalize)
