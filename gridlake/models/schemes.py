"""Classify coverage as man or zone using only player movement.

A defender in man coverage follows one receiver, finishes close to them and mirrors their movement.
These metrics are computed from snap to release and compared with fixed thresholds, so no label
depends on another play. Later frames are weighted more, as defenders start with a cushion.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    hypot,
    max_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gridlake.football import (
    DEFENDERS,
    PLAY_KEY,
    SACK_EVENT,
    SNAP_EVENT,
    THROW_EVENT,
    TRACK_KEY,
    UNGROUPED_BACKS,
)
from gridlake.functions.geometry import distance, has_coordinates
from gridlake.functions.plays import has_position
from gridlake.movement.matchups import find_nearest_opponents
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import get_track_steps, get_tracks_at_position, without_ball
from gridlake.tables.moments import first_frame_with, filter_within_spans

# Man coverage must meet all four thresholds. Separations are in yards.
MIN_MATCHUP_SHARE = 0.5
MAX_MEAN_SEPARATION = 4.0
MAX_FINAL_SEPARATION = 3.0
MIN_MIRRORING = 0.2

_COVERAGE_POSITIONS = [*DEFENDERS, *UNGROUPED_BACKS]


def _get_coverage_steps(tracking: DataFrame) -> DataFrame:
    """Return each player's per-frame displacement (``move``) and ``weight`` from snap to release.

    A missing snap or release event falls back to the play's first or last frame, respectively.
    """
    snap = first_frame_with(SNAP_EVENT)
    release = first_frame_with(THROW_EVENT, SACK_EVENT)
    spans = tracking.groupBy(*PLAY_KEY).agg(
        coalesce(snap, F.min("frame_id")).alias("first_frame"),
        coalesce(release, F.max("frame_id")).alias("last_frame"),
    )
    frames = filter_within_spans(
        without_ball(tracking).filter(has_coordinates()), spans
    )
    weighted_df = frames.withColumn(
        "weight", col("frame_id").cast("double") - col("first_frame")
    )
    move = struct(
        *((col("end")[axis] - col("start")[axis]).alias(axis) for axis in "xy")
    )
    steps = get_track_steps(weighted_df, ["side", "position", "route", "weight"])
    return steps.filter(col("start").isNotNull()).withColumn("move", move)


def _find_matchups(steps: DataFrame) -> DataFrame:
    """Return matchup metrics for the receiver nearest each defender for the most weighted time."""
    is_defender = has_position(*_COVERAGE_POSITIONS).eqNullSafe(True)
    is_route_runner = col("route").isNotNull() & ~is_defender
    weight = col("player.weight")
    move = col("player.move")
    opponent_move = col("opponent.move")

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * weight) / F.sum(weight)

    total_distance = hypot(move["x"], move["y"]) + hypot(
        opponent_move["x"], opponent_move["y"]
    )
    mirroring = zeroifnull(
        1 - try_divide(distance(move, opponent_move), total_distance)
    )
    metrics = struct("receiver_id", "mean_separation", "final_separation", "mirroring")
    return (
        find_nearest_opponents(steps, is_defender, is_route_runner, "move", "weight")
        .groupBy(
            *PLAY_KEY, "player.nfl_id", col("opponent.nfl_id").alias("receiver_id")
        )
        .agg(
            F.sum(weight).alias("time"),
            weighted_mean(col("distance")).alias("mean_separation"),
            max_by("distance", "frame_id").alias("final_separation"),
            weighted_mean(mirroring).alias("mirroring"),
        )
        .groupBy(*TRACK_KEY)
        .agg(
            max_by(metrics, struct("time", "receiver_id")).alias("closest"),
            (F.max("time") / F.sum("time")).alias("share"),
        )
        .select(*TRACK_KEY, "closest.*", "share")
    )


def detect_coverage_scheme(spark: SparkSession, source: Source) -> DataFrame:
    """Label each defender on each play as ``man`` or ``zone``, with the supporting metrics.

    ``receiver_id`` was the nearest route runner for ``share`` of the coverage. Over those frames,
    ``mirroring`` is 1 if both moved identically, and 0 if one stood still or they ran opposite ways.
    The scheme is ``unknown`` if a defender has under two valid frames or faced no route runner.
    """
    season = read_season(spark, source)
    matchups = _find_matchups(_get_coverage_steps(season.tracking))
    is_man = (
        (col("share") >= MIN_MATCHUP_SHARE)
        & (col("mean_separation") <= MAX_MEAN_SEPARATION)
        & (col("final_separation") <= MAX_FINAL_SEPARATION)
        & (col("mirroring") >= MIN_MIRRORING)
    )
    scheme = when(is_man, "man").when(~is_man, "zone").otherwise("unknown")
    return (
        get_tracks_at_position(season.tracking, *_COVERAGE_POSITIONS)
        .join(season.plays, PLAY_KEY, "left_semi")
        .join(matchups, TRACK_KEY, "left")
        .select(*TRACK_KEY, scheme.alias("scheme"), *matchups.drop(*TRACK_KEY).columns)
    )
