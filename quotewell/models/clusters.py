"""Cluster coins by price behaviour, such as pegged, low-volatility and high-volatility."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.plans.periods import compute_hourly_ratios
from quotewell.workspace import checkpoint_dataframe

FEATURE_COLUMNS = ["typical_move", "up_share", "flat_share"]

_SEEDS = range(1, 6)


def extract_behaviour_features(prices: DataFrame, min_returns: int = 24) -> DataFrame:
    """Compute each coin's median absolute hourly return and its fractions of positive and zero returns."""
    hourly_return = F.col("ratio") - 1
    return (
        compute_hourly_ratios(prices)
        .groupBy("coin_name")
        .agg(
            F.count("*").alias("n_returns"),
            F.median(F.abs(hourly_return)).alias("typical_move"),
            F.avg((hourly_return > 0).cast("int")).alias("up_share"),
            F.avg((hourly_return == 0).cast("int")).alias("flat_share"),
        )
        .filter(F.col("n_returns") >= min_returns)
        .drop("n_returns")
    )


def cluster_coins(features: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Add a `cluster_no` column by running k-means on the standardized features."""
    features = checkpoint_dataframe(features)
    stat_exprs = [
        F.array(F.avg(name), F.stddev_pop(name), F.max(name) - F.min(name))
        for name in FEATURE_COLUMNS
    ]
    n_points, *feature_stats = features.agg(
        F.count_distinct(*FEATURE_COLUMNS), *stat_exprs
    ).first()
    k = min(n_clusters, n_points)
    if k < 2:
        return features.withColumn("cluster_no", F.lit(0))
    standardized = [
        (F.col(name) - mean) / stddev if value_range else F.lit(0.0)
        for name, (mean, stddev, value_range) in zip(FEATURE_COLUMNS, feature_stats)
    ]
    points = features.withColumn("features", array_to_vector(F.array(*standardized)))
    # A poor initialization can leave a cluster empty; if so, retry with the next seed.
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, initSteps=k, maxIter=100, predictionCol="cluster_no"
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            break
    return model.transform(points).drop("features")
