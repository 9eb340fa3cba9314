"""Streaming metrics for player load and time on the field.

Both streams keep one partial aggregate per track and short time bucket. These are unaffected by
duplicate or out-of-order frames and are merged at read time.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    count_distinct,
    count_if,
    lag,
    lit,
    size,
    struct,
    timestamp_seconds,
)

from gridlake.football import FRAME_KEY, TRACK_KEY
from gridlake.functions.times import time_bucket, seconds_between
from gridlake.sources.season import Source, read_season
from gridlake.streaming.live_table import LiveTable
from gridlake.streaming.replay import replay_tracking
from gridlake.tables.frames import without_ball

LOAD_WINDOW_SECONDS = 600
LOAD_SLIDE_SECONDS = 300
SESSION_GAP_SECONDS = 180

_PARTIAL_AGG_KEY = [*TRACK_KEY, "period"]


def _pre_aggregate(frames: DataFrame, bucket_seconds: int, *aggs: Column) -> DataFrame:
    bucket = time_bucket(col("frame_time"), bucket_seconds)
    return (
        without_ball(frames)
        .withColumn("period", bucket)
        .groupBy(*_PARTIAL_AGG_KEY)
        .agg(*aggs)
    )


def _aggregate_by_window(partial_aggs: DataFrame) -> DataFrame:
    bucket_start = timestamp_seconds(col("period") * LOAD_SLIDE_SECONDS)
    window = F.window(
        bucket_start, f"{LOAD_WINDOW_SECONDS} seconds", f"{LOAD_SLIDE_SECONDS} seconds"
    )
    return (
        partial_aggs.withColumn("period_start", window["start"])
        .groupBy("nfl_id", "period_start")
        .agg(
            F.sum("frames").alias("frames"),
            (F.sum("total_speed") / F.sum("frames")).alias("mean_speed"),
            F.max("top_speed").alias("top_speed"),
        )
    )


def live_player_load(frames: DataFrame, path: str) -> LiveTable:
    """Compute each player's frame count, mean speed and top speed over sliding windows.

    Windows are ten minutes long and slide every five minutes.
    """
    speeds = collect_set(struct("frame_id", "speed"))["speed"]
    partial_aggs = _pre_aggregate(
        frames.filter(col("speed").isNotNull()),
        LOAD_SLIDE_SECONDS,
        size(speeds).alias("frames"),
        aggregate(speeds, lit(0.0), lambda total, speed: total + speed).alias(
            "total_speed"
        ),
        F.max("speed").alias("top_speed"),
    )
    return LiveTable(partial_aggs, _PARTIAL_AGG_KEY, path, finish=_aggregate_by_window)


def _sessionize_stints(partial_aggs: DataFrame) -> DataFrame:
    """Split stints at gaps between time buckets. Elapsed time bounds the buckets per player."""
    bucket_key = ["game_id", "nfl_id", "period"]
    player_window = Window.partitionBy("game_id", "nfl_id").orderBy("period")
    gap_seconds = seconds_between(lag("end").over(player_window), col("start"))
    stints = (
        partial_aggs.groupBy(*bucket_key)
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("rested", gap_seconds > SESSION_GAP_SECONDS)
        .select(*bucket_key, count_if("rested").over(player_window).alias("stint"))
    )
    return (
        partial_aggs.join(stints, bucket_key)
        .groupBy("game_id", "nfl_id", "stint")
        .agg(
            F.min("start").alias("stint_start"),
            F.max("end").alias("stint_end"),
            F.sum("frames").alias("frames"),
            count_distinct("play_id").alias("plays"),
        )
        .drop("stint")
    )


def live_player_stints(frames: DataFrame, path: str) -> LiveTable:
    """Sessionize frames into stints per player and game, split at gaps of over three minutes.

    Time buckets are no longer than the session gap, so a stint boundary never falls inside one.
    A late frame just adds a partial aggregate; if it bridges two stints, they merge at read time.
    """
    partial_aggs = _pre_aggregate(
        frames,
        SESSION_GAP_SECONDS,
        F.min("frame_time").alias("start"),
        F.max("frame_time").alias("end"),
        size(collect_set("frame_id")).alias("frames"),
    )
    return LiveTable(partial_aggs, _PARTIAL_AGG_KEY, path, finish=_sessionize_stints)


def stream_player_load(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all tracking data through :func:`live_player_load`."""
    columns = [*FRAME_KEY, "frame_time", "speed"]
    return replay_tracking(read_season(spark, source), columns, live_player_load)


def stream_player_stints(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all tracking data through :func:`live_player_stints`."""
    columns = [*FRAME_KEY, "frame_time"]
    return replay_tracking(read_season(spark, source), columns, live_player_stints)
