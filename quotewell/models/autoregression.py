"""Per-coin least-squares AR(1) models that predict each hour's price ratio from the previous hour's."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotewell.functions.times import HOUR, shift_timestamp
from quotewell.plans.periods import compute_hourly_ratios


def fit_autoregressions(prices: DataFrame, min_pairs: int = 24) -> DataFrame:
    """Fit an AR(1) model per coin. A positive `slope` indicates momentum, a negative one mean reversion."""
    window = Window.partitionBy("coin_name").orderBy("hour_start")
    is_consecutive = F.lag("hour_start").over(window) == shift_timestamp(
        "hour_start", -HOUR
    )
    return (
        compute_hourly_ratios(prices)
        .withColumn("earlier", F.when(is_consecutive, F.lag("ratio").over(window)))
        .groupBy("coin_name")
        .agg(
            F.count("earlier").alias("n_pairs"),
            F.regr_slope("ratio", "earlier").alias("slope"),
            F.regr_intercept("ratio", "earlier").alias("intercept"),
            F.max_by("ratio", "hour_start").alias("newest_ratio"),
            (F.min("earlier") < F.max("earlier")).alias("varies"),
        )
        .filter((F.col("n_pairs") >= min_pairs) & F.col("varies"))
        .selectExpr(
            "coin_name",
            "n_pairs",
            "slope",
            "intercept",
            "intercept + slope * newest_ratio AS next_ratio",
        )
    )
