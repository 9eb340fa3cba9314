"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter, and the number of
edges never grows. Each step is an aggregation and a join, so no adjacency lists are collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from gridlake.operators.joins import skew_join_aggregate
from gridlake.storage import IterationState


def _get_min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors = _get_min_neighbors(edges).withColumnRenamed("high", "low")
    joined = skew_join_aggregate(edges, min_neighbors, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        skew_join_aggregate(edges, _get_min_neighbors(edges), ["high"])
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_all_stars(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbor has exactly one edge."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    return (
        endpoints.groupBy("node")
        .agg((bool_or(col("end") == "high") & (count("*") > 1)).alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the minimum node of its ``component``.

    The minimum nodes themselves and isolated nodes are omitted from the result.
    """
    src, dst = edge_list.columns
    oriented = edge_list.select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    state = IterationState("edges")
    edges = state.store(oriented.filter(col("high") != col("low")).distinct())
    while not _is_all_stars(edges):
        edges = state.store(_small_star(_large_star(edges)))
    return edges.select(col("high").alias("node"), col("low").alias("component"))
