"""Compute quarterback time to throw from streaming tracking events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, struct, when

from gridlake.football import PLAY_KEY, SACK_EVENT, SNAP_EVENT, THROW_EVENT
from gridlake.functions.times import seconds_between
from gridlake.sources.season import Source, read_season
from gridlake.streaming.live_table import LiveTable
from gridlake.streaming.replay import replay_tracking

MAX_HOLD_SECONDS = 30


def live_time_to_throw(frames: DataFrame, path: str) -> LiveTable:
    """Compute the time from each play's first snap to the next throw or sack within the hold limit.

    A play's few distinct end events are all kept in state, because a late-arriving snap can change
    which one applies or invalidate them all. Timestamp ties resolve to the throw.
    """

    def is_valid_end_event(end_event: Column) -> Column:
        hold_seconds = seconds_between(col("snap_time"), end_event["frame_time"])
        return (hold_seconds > 0) & (hold_seconds <= MAX_HOLD_SECONDS)

    is_snap = col("event") == SNAP_EVENT
    end_event = struct(
        "frame_time", (col("event") == SACK_EVENT).alias("is_sack"), "event"
    )
    plays = (
        frames.filter(col("event").isin(SNAP_EVENT, THROW_EVENT, SACK_EVENT))
        .groupBy(*PLAY_KEY)
        .agg(
            F.min(when(is_snap, col("frame_time"))).alias("snap_time"),
            collect_set(when(~is_snap, end_event)).alias("endings"),
        )
        .withColumn("end", array_min(F.filter("endings", is_valid_end_event)))
        .select(
            *PLAY_KEY,
            "snap_time",
            col("end.frame_time").alias("end_time"),
            col("end.event").alias("end_event"),
            seconds_between(col("snap_time"), col("end.frame_time")).alias("seconds"),
        )
    )
    return LiveTable(
        plays, PLAY_KEY, path, finish=lambda df: df.dropna(subset=["seconds"])
    )


def stream_time_to_throw(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all tracking data through :func:`live_time_to_throw`."""
    columns = [*PLAY_KEY, "frame_time", "event"]
    return replay_tracking(read_season(spark, source), columns, live_time_to_throw)
