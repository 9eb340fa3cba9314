"""Cluster route runners by their route distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
)

from gridlake.football import UNDEFINED_ROUTE
from gridlake.models.features import SEED, build_sparse_vector
from gridlake.operators.numbering import with_row_number
from gridlake.session import run_concurrently
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize
from gridlake.tables.frames import get_first_frames

NUM_STYLES = 4
MIN_ROUTE_RUNS = 10

_KMEANS_RESTARTS = 3


def _compute_route_shares(tracking: DataFrame) -> DataFrame:
    """Return each route's ``share`` of ``runs`` for players with at least ``MIN_ROUTE_RUNS``."""
    return (
        get_first_frames(tracking, ["route"])
        .filter(col("route") != UNDEFINED_ROUTE)
        .groupBy("nfl_id", "route")
        .count()
        .withColumn("runs", F.sum("count").over(Window.partitionBy("nfl_id")))
        .filter(col("runs") >= MIN_ROUTE_RUNS)
        .select("nfl_id", "runs", "route", (col("count") / col("runs")).alias("share"))
    )


def _build_route_features(shares: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector of each player's shares, with one dimension per route."""
    routes = with_row_number(shares.select("route").distinct(), ["route"], "number")
    entries = sort_array(
        collect_list(struct((col("number") - 1).alias("index"), "share"))
    )
    features = build_sparse_vector(routes.count(), entries["index"], entries["share"])
    return shares.join(routes, "route").groupBy("nfl_id").agg(features)


def _assign_styles(shares: DataFrame, num_styles: int) -> DataFrame:
    """Assign each player a ``style`` cluster using the lowest-cost of several k-means restarts."""
    if shares.isEmpty():
        return shares.limit(0).select("nfl_id", lit(0).alias("style"))
    features_df = materialize(_build_route_features(shares), "mixes")
    models = run_concurrently(
        shares.sparkSession,
        lambda seed: KMeans(k=num_styles, seed=seed, predictionCol="style").fit(
            features_df
        ),
        range(SEED, SEED + _KMEANS_RESTARTS),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select("nfl_id", "style")


def cluster_receiver_styles(
    spark: SparkSession, source: Source, num_styles: int = NUM_STYLES
) -> DataFrame:
    """Return each qualifying route runner's style cluster and Euclidean distance to its centroid.

    The distance covers every route, including those the player never ran. It starts from the
    centroid's squared norm and adds a correction for each route the player did run.
    """
    shares = materialize(
        _compute_route_shares(read_season(spark, source).tracking), "route-shares"
    )
    assignments = _assign_styles(shares, num_styles)
    clustered_shares = shares.join(assignments, "nfl_id")
    centroids = (
        clustered_shares.groupBy("style", "route")
        .agg(F.sum("share").alias("total"))
        .join(assignments.groupBy("style").count(), "style")
        .select("style", "route", (col("total") / col("count")).alias("mean"))
    )
    share, mean = col("share"), col("mean")
    squared_norms = centroids.groupBy("style").agg(
        F.sum(mean**2).alias("squared_length")
    )
    squared_distance = F.max("squared_length") + F.sum((share - mean) ** 2 - mean**2)
    return (
        clustered_shares.join(
            centroids.join(squared_norms, "style"), ["style", "route"]
        )
        .groupBy("nfl_id", "runs", "style")
        .agg(sqrt(greatest(squared_distance, lit(0.0))).alias("distance"))
    )
