"""Approximate statistics over all frames, shuffling only counters and sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    stack,
    xxhash64,
)

from gridlake.football import TRACK_KEY
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize, make_scratch_path
from gridlake.tables.frames import without_ball

SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The maximum relative rank error of a quantile is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# HyperLogLog (HLL) sketches use 2**SKETCH_BITS buckets, for a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_SHARE = 0.002


def approx_speed_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact top speed and approximate p50, p90 and p99 speeds for each position."""
    quantiles = percentile_approx(
        "speed", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        without_ball(read_season(spark, source).tracking)
        .filter(col("position").isNotNull() & col("speed").isNotNull())
        .groupBy("position")
        .agg(
            count("*").alias("frames"),
            F.max("speed").alias("top_speed"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(SPEED_QUANTILES)
            ),
        )
    )


def store_week_sketches(tracking: DataFrame, games: DataFrame, path: str) -> None:
    """Write one row of HLL sketches per week in ``tracking``, overwriting only those partitions.

    Sketches are built per game before joining the schedule, so raw frames are never shuffled.
    """
    (
        without_ball(tracking)
        .groupBy("game_id")
        .agg(
            count("*").alias("frame_rows"),
            hll_sketch_agg("nfl_id", SKETCH_BITS).alias("players"),
            hll_sketch_agg(xxhash64(*TRACK_KEY), SKETCH_BITS).alias("player_plays"),
        )
        .join(games, "game_id")
        .groupBy("week")
        .agg(
            F.sum("frame_rows").alias("frame_rows"),
            hll_union_agg("players").alias("players"),
            hll_union_agg("player_plays").alias("player_plays"),
        )
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy="week")
    )


def estimate_weekly_distinct_counts(spark: SparkSession, path: str) -> DataFrame:
    """Estimate weekly and season-to-date distinct counts using only the stored sketches."""
    schema = "week int, frame_rows bigint, players binary, player_plays binary"
    # An unpartitioned window is safe here because the table has only one row per week.
    cumulative_sketch = hll_union_agg("players").over(Window.orderBy("week"))
    return (
        spark.read.schema(schema)
        .parquet(path)
        .select(
            "week",
            "frame_rows",
            hll_sketch_estimate("players").alias("players"),
            hll_sketch_estimate("player_plays").alias("player_plays"),
            hll_sketch_estimate(cumulative_sketch).alias("players_to_date"),
        )
    )


def approx_weekly_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct players and player-plays per week, and distinct players to date."""
    season = read_season(spark, source)
    path = make_scratch_path(spark, "week-sketches")
    store_week_sketches(season.tracking, season.games, path)
    return estimate_weekly_distinct_counts(spark, path)


def approx_heavy_keys(
    spark: SparkSession, source: Source, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return games and players with at least ``min_share`` of all rows, a sign of mislabeled data.

    The counts are in fact exact: each file has few games and players, so exact counters are
    smaller than a frequency sketch and merge in parallel rather than in a single task.
    """
    keys = stack(lit(2), lit("game"), "game_id", lit("player"), "nfl_id")
    counts = materialize(
        read_season(spark, source)
        .tracking.select(keys.alias("kind", "key_id"))
        .dropna()
        .groupBy("kind", "key_id")
        .agg(count("*").alias("estimated_rows")),
        "key-counts",
    )
    total_rows = (
        counts.filter(col("kind") == "game").select(F.sum("estimated_rows")).scalar()
    )
    return counts.withColumn("total_rows", total_rows).filter(
        col("estimated_rows") / col("total_rows") >= min_share
    )
