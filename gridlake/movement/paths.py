"""Per-player movement metrics, frame interpolation, heatmaps and route similarity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    row_number,
    sequence,
    struct,
    when,
)

from gridlake.football import FRAME_KEY, PLAY_KEY, TRACK_KEY
from gridlake.functions.geometry import (
    depth_from_scrimmage,
    frame_gap,
    direction_sign,
    is_speed_outlier,
    has_coordinates,
    step_length,
    distance_from_right_sideline,
)
from gridlake.functions.times import seconds_between
from gridlake.operators.neighbors import nearest_neighbors
from gridlake.operators.shares import estimate_task_count
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import get_track_steps, without_ball

MAX_FILLED_GAP = 4
CELL_YARDS = 5
SHAPE_POINTS = 7
NUM_SIMILAR_RUNS = 5
POSITIONS_PER_TASK = 600_000


def player_play_movement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute frame count, duration, top speed and distance per player and play.

    Steps with an implausible speed are treated as sensor errors and excluded from the distance.
    """
    players = without_ball(read_season(spark, source).tracking)
    return (
        get_track_steps(players, ["frame_time", "speed"], bridge=True)
        .groupBy(*TRACK_KEY)
        .agg(
            count("*").alias("frames"),
            seconds_between(F.min("frame_time"), F.max("frame_time")).alias("seconds"),
            F.max("speed").alias("top_speed"),
            F.sum(when(~is_speed_outlier(), step_length()).otherwise(0.0)).alias(
                "distance"
            ),
        )
    )


def fill_missing_frames(
    spark: SparkSession, source: Source, max_gap: int = MAX_FILLED_GAP
) -> DataFrame:
    """Linearly interpolate player coordinates across short sensor dropouts.

    Only interpolated rows are returned. ``was_absent`` is true if the whole row was missing and
    false if only its coordinates were.
    """
    players = without_ball(read_season(spark, source).tracking)
    start = col("start")
    end = col("end")
    frame = col("frame_id")
    fraction = (frame - start["frame_id"]) / frame_gap()
    lookback_window = (
        Window.partitionBy(*TRACK_KEY).orderBy(frame).rowsBetween(-max_gap, 0)
    )
    return (
        get_track_steps(players, bridge=True)
        .withColumn("recorded", collect_list(frame).over(lookback_window))
        .filter(has_coordinates() & frame_gap().between(2, max_gap + 1))
        .withColumn(
            "frame_id", explode(sequence(start["frame_id"] + 1, end["frame_id"] - 1))
        )
        .select(
            *FRAME_KEY,
            *(
                (start[axis] + (end[axis] - start[axis]) * fraction).alias(axis)
                for axis in "xy"
            ),
            (~array_contains("recorded", frame)).alias("was_absent"),
        )
    )


def field_heatmap(
    spark: SparkSession, source: Source, cell_yards: int = CELL_YARDS
) -> DataFrame:
    """Compute frame count and mean speed per player position and field grid cell.

    Cells are relative to the line of scrimmage, with all plays normalized to the same direction.
    """

    def to_cell_index(yards: Column) -> Column:
        return floor(F.round(yards, 2) / cell_yards)

    season = read_season(spark, source)
    return (
        season.tracking.dropna(subset=["nfl_id", "position"])
        .filter(has_coordinates() & col("play_direction").isin("left", "right"))
        .select(*FRAME_KEY, "position", "play_direction", "x", "y", "speed")
        .distinct()
        .join(season.plays.filter(col("absolute_yardline").isNotNull()), PLAY_KEY)
        .groupBy(
            "position",
            to_cell_index(depth_from_scrimmage(col("x"))).alias("depth_cell"),
            to_cell_index(distance_from_right_sideline(col("y"))).alias("width_cell"),
        )
        .agg(count("*").alias("frames"), avg("speed").alias("mean_speed"))
    )


def build_route_vectors(tracking: DataFrame) -> DataFrame:
    """Return each route's ``id`` and a ``vector`` of seven evenly spaced offsets from its start.

    Leftward plays are rotated so that a route has the same vector in either direction.
    Deduplication, frame numbering and point sampling share a single shuffle on the track key.
    """
    track_window = Window.partitionBy(*TRACK_KEY)
    index = col("index")
    last_index = col("last_index")

    def sample_at(point_index: int, value: Column) -> Column:
        return F.max(
            when(index == floor(last_index * point_index / SHAPE_POINTS), value)
        )

    sign = sample_at(0, direction_sign(col("play_direction")))
    offsets = (
        (sample_at(point_index, col(axis)) - sample_at(0, col(axis))) * sign
        for point_index in range(1, SHAPE_POINTS + 1)
        for axis in "xy"
    )
    has_route = col("route").isNotNull().alias("has_route")
    return (
        without_ball(tracking)
        .filter(has_coordinates())
        .select(*FRAME_KEY, "x", "y", "play_direction", has_route)
        .repartition(estimate_task_count(tracking, POSITIONS_PER_TASK), *TRACK_KEY)
        .distinct()
        .withColumn("index", row_number().over(track_window.orderBy("frame_id")) - 1)
        .withColumn("last_index", F.max(index).over(track_window))
        .filter(last_index > 0)
        .groupBy(*TRACK_KEY)
        .agg(
            array(*offsets).alias("vector"),
            sample_at(0, col("has_route")).alias("is_run"),
        )
        .filter("is_run")
        .select(struct(*TRACK_KEY).alias("id"), "vector")
    )


def similar_routes(
    spark: SparkSession, source: Source, k: int = NUM_SIMILAR_RUNS
) -> DataFrame:
    """Find each route's ``k`` approximate nearest neighbors by shape across the season."""
    route_vectors = build_route_vectors(read_season(spark, source).tracking)
    return nearest_neighbors(route_vectors, k).select(
        "id.*",
        "neighbor_rank",
        *(col("neighbor")[name].alias(f"other_{name}") for name in TRACK_KEY),
        "distance",
    )
