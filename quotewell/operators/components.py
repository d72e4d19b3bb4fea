"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewell.operators.joins import join_summary
from quotewell.workspace import checkpoint_dataframe


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges (`node`, `parent`) so that each node points directly to the minimum node of its component.

    These root nodes get no row of their own. The number of steps grows with the logarithm of the longest
    path, and each step is checkpointed.
    """
    edges = checkpoint_dataframe(_canonicalize_edges(edges))
    while not _is_star_forest(edges):
        edges = checkpoint_dataframe(
            _small_star(checkpoint_dataframe(_large_star(edges)))
        )
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    return ordered.filter("node != parent").distinct()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's children to its minimum parent."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    return join_summary(edges, grandparents, ["parent"], "left").select(
        "node", F.coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = join_summary(edges, _min_parents(edges), ["node"])
    return _canonicalize_edges(
        joined.select(child.alias("node"), F.col("least").alias("parent"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, n_parents)")
    degrees = endpoints.groupBy("node").agg(
        F.sum("n_parents").alias("n_parents"), F.count("*").alias("degree")
    )
    return degrees.filter("n_parents > 0 AND degree > 1").isEmpty()
