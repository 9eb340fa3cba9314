"""Nearest-opponent metrics: receiver separation, coverage assignments and defender results.

Players are only compared within a single frame of a play, which has 22 players. Each frame is
aggregated into one row and deduplicated before the shuffle, so no player pairs are generated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    exists,
    explode,
    lit,
    min_by,
    size,
    struct,
    when,
)

from gridlake.football import (
    ARRIVAL_EVENT,
    ATTEMPTS,
    AWAY,
    COMPLETE,
    DEFENDERS,
    HOME,
    INSTANT_KEY,
    INTERCEPTED,
    PLAY_KEY,
    SNAP_EVENT,
    THROW_EVENT,
    TRACK_KEY,
)
from gridlake.functions.geometry import distance, has_coordinates, nearest_player
from gridlake.functions.plays import (
    count_results,
    has_position,
    has_result,
    yards_or_zero,
)
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import without_ball
from gridlake.tables.moments import filter_at_event, filter_between_events

PLAYER_FIELDS = ["side", "position", "route", "x", "y"]


def find_nearest_opponents(
    frames: DataFrame, player_filter: Column, opponent_filter: Column, *extra_cols: str
) -> DataFrame:
    """Find the nearest opponent in each frame for every player matching ``player_filter``.

    Only opponents matching ``opponent_filter`` are considered, and players with none are dropped.
    ``player`` and ``opponent`` are structs that include ``nfl_id`` and ``extra_cols``, and
    ``distance`` is the distance between them in yards.
    """
    player_struct = struct("nfl_id", "side", "x", "y", *extra_cols)
    player = col("player")

    def is_opponent(other: Column) -> Column:
        return other["side"] != player["side"]

    opponents = F.filter("sought", is_opponent)
    return (
        without_ball(frames)
        .filter(
            has_coordinates()
            & col("side").isin(HOME, AWAY)
            & (player_filter | opponent_filter)
        )
        .groupBy(*INSTANT_KEY)
        .agg(
            collect_set(when(player_filter, player_struct)).alias("seekers"),
            collect_set(when(opponent_filter, player_struct)).alias("sought"),
        )
        .withColumn("player", explode("seekers"))
        .filter(exists("sought", is_opponent))
        .select(
            *INSTANT_KEY, player, nearest_player(player, opponents).alias("opponent")
        )
        .withColumn("distance", distance(player, col("opponent")))
    )


def receiver_separation(spark: SparkSession, source: Source) -> DataFrame:
    """Return each route runner's nearest opponent and separation at the time of the throw."""
    throws = filter_at_event(
        read_season(spark, source).tracking, THROW_EVENT, PLAYER_FIELDS
    )
    has_route = col("route").isNotNull()
    match_all = lit(True)
    return find_nearest_opponents(
        throws, has_route, match_all, "route", "position"
    ).select(
        *PLAY_KEY,
        "player.nfl_id",
        "player.route",
        col("opponent.nfl_id").alias("defender_id"),
        col("opponent.position").alias("defender_position"),
        col("distance").alias("separation"),
    )


def coverage_assignments(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each defender the receiver who was most often nearest between snap and throw."""
    tracking = read_season(spark, source).tracking
    frames = filter_between_events(tracking, SNAP_EVENT, THROW_EVENT, PLAYER_FIELDS)
    matchups = find_nearest_opponents(
        frames, has_position(*DEFENDERS), col("route").isNotNull()
    )
    assignment = struct("receiver_id", "frames_on_receiver", "mean_distance")
    sort_key = struct(-col("frames_on_receiver"), "receiver_id")
    return (
        matchups.groupBy(
            *PLAY_KEY, "player.nfl_id", col("opponent.nfl_id").alias("receiver_id")
        )
        .agg(
            count("*").alias("frames_on_receiver"),
            avg("distance").alias("mean_distance"),
        )
        .groupBy(*TRACK_KEY)
        .agg(
            F.sum("frames_on_receiver").alias("frames"),
            min_by(assignment, sort_key).alias("assignment"),
        )
        .select(*TRACK_KEY, "frames", "assignment.*")
    )


def nearest_defender_results(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate pass results by the defender nearest the ball when it arrives."""
    season = read_season(spark, source)
    is_ball = col("nfl_id").isNull()
    location = struct("nfl_id", "x", "y")
    ball = col("ball")
    defenders = col("defenders")
    completed_yards = when(has_result(COMPLETE), yards_or_zero()).otherwise(0)
    return (
        filter_at_event(season.tracking, ARRIVAL_EVENT, ["position", "x", "y"])
        .filter(has_coordinates() & (is_ball | has_position(*DEFENDERS)))
        .groupBy(*PLAY_KEY)
        .agg(
            F.min(when(is_ball, location)).alias("ball"),
            collect_set(when(~is_ball, location)).alias("defenders"),
        )
        .filter(ball.isNotNull() & (size(defenders) > 0))
        .select(*PLAY_KEY, ball, nearest_player(ball, defenders).alias("defender"))
        .join(season.plays.filter(has_result(*ATTEMPTS)), PLAY_KEY)
        .groupBy("defender.nfl_id")
        .agg(
            count("*").alias("targets"),
            count_results(COMPLETE).alias("completions"),
            count_results(INTERCEPTED).alias("interceptions"),
            F.sum(completed_yards).alias("yards_allowed"),
            avg(distance(ball, col("defender"))).alias("mean_distance"),
        )
    )
