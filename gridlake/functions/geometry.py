"""Field geometry expressions, in yards. A point is any struct with ``x`` and ``y`` fields."""

from pyspark.sql import Column
from pyspark.sql.functions import array_min, col, rint, sqrt, struct, transform, when

from gridlake.football import FIELD_WIDTH_YARDS

# Round distances to a millionth of a yard so that floating-point error does not break ties.
DISTANCE_STEPS_PER_YARD = 1e6
MAX_YARDS_PER_FRAME = 10


def has_coordinates() -> Column:
    """Check that both coordinates are non-null."""
    return col("x").isNotNull() & col("y").isNotNull()


def distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    return sqrt(dx * dx + dy * dy)


def nearest_player(point: Column, players: Column) -> Column:
    """Return the element of ``players`` nearest ``point``, breaking ties by lowest ``nfl_id``."""

    def with_sort_key(player: Column) -> Column:
        rounded_dist = rint(distance(point, player) * DISTANCE_STEPS_PER_YARD)
        return struct(
            rounded_dist.alias("gap"),
            player["nfl_id"].alias("id"),
            player.alias("player"),
        )

    return array_min(transform(players, with_sort_key))["player"]


def frame_gap() -> Column:
    """Return the frames elapsed from a step's ``start`` to its ``end`` (1 if none are missing)."""
    return col("end.frame_id").cast("bigint") - col("start.frame_id")


def step_length() -> Column:
    """Return the distance from a step's ``start`` to its ``end``."""
    return distance(col("start"), col("end"))


def is_speed_outlier() -> Column:
    """Check whether a step exceeds any plausible running speed, indicating a sensor error."""
    return step_length() > frame_gap() * MAX_YARDS_PER_FRAME


def direction_sign(play_direction: Column) -> Column:
    """Return the sign that normalizes movement so the offense advances towards increasing x."""
    return when(play_direction == "left", -1.0).otherwise(1.0)


def depth_from_scrimmage(x: Column) -> Column:
    """Return the signed distance from the line of scrimmage to ``x``, positive downfield."""
    return (x - col("absolute_yardline")) * direction_sign(col("play_direction"))


def distance_from_right_sideline(y: Column) -> Column:
    """Return the distance from ``y`` to the sideline on the offense's right."""
    return when(col("play_direction") == "left", FIELD_WIDTH_YARDS - y).otherwise(y)
