"""Aggregate frame-level tracking, by far the largest table, to one row per player and play."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, last, struct, when

from gridlake.football import FRAME_KEY, PLAY_KEY, TRACK_KEY
from gridlake.functions.geometry import has_coordinates
from gridlake.functions.plays import has_position
from gridlake.operators.reduce import first_per_key
from gridlake.sources.season import Season
from gridlake.storage import materialize

# Track-level attributes. They should be constant within a play, but this is not guaranteed.
LABELS = [
    "side",
    "display_name",
    "jersey_number",
    "position",
    "play_direction",
    "route",
]


def without_ball(tracking: DataFrame) -> DataFrame:
    """Filter out ball rows, which have a null ``nfl_id``."""
    return tracking.filter(col("nfl_id").isNotNull())


def condense_tracks(tracking: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the minimum ``frame_id`` for each track and combination of ``labels``.

    The result has about one row per track, but preserves first frames and every label a player
    had. It is a plain hash aggregate, so raw frames and their duplicates are combined map-side
    and are never sorted or shuffled.
    """
    return tracking.groupBy(*TRACK_KEY, *labels).agg(
        F.min("frame_id").alias("frame_id")
    )


def condense_season(season: Season, *labels: str) -> Season:
    """Return the season with condensed, materialized tracking to avoid repeated frame scans.

    Applies :func:`condense_tracks` to the player rows, using ``side`` and ``labels``.
    """
    condensed = condense_tracks(
        without_ball(season.tracking), list(dict.fromkeys(["side", *labels]))
    )
    return season.replacing(tracking=materialize(condensed, "condensed-tracking"))


def get_first_frames(
    tracking: DataFrame,
    labels: Sequence[str],
    keep_ball: bool = False,
    by_play: bool = False,
) -> DataFrame:
    """Return the minimum ``frame_id`` and that frame's ``labels`` for each player and play.

    With ``by_play`` the result is partitioned by play rather than by track, so that joining or
    grouping it by play needs no further shuffle.
    """
    candidates = condense_tracks(
        tracking if keep_ball else without_ball(tracking), labels
    )
    partitioned = candidates.repartition(*PLAY_KEY) if by_play else candidates
    return first_per_key(partitioned, TRACK_KEY, ["frame_id"])


def get_tracks_at_position(tracking: DataFrame, *positions: str) -> DataFrame:
    """Return the keys of tracks whose first frame has one of ``positions``.

    Much cheaper than :func:`get_first_frames` when no labels are needed, because it only compares
    two frame IDs per track.
    """
    frame_id = col("frame_id")
    starts_at_position = F.min(frame_id) == F.min(
        when(has_position(*positions), frame_id)
    )
    return (
        without_ball(tracking)
        .groupBy(*TRACK_KEY)
        .agg(starts_at_position.alias("starts_there"))
        .filter("starts_there")
        .select(*TRACK_KEY)
    )


def get_track_steps(
    tracking: DataFrame, columns: Sequence[str] = (), bridge: bool = False
) -> DataFrame:
    """Deduplicate frames and pair each with the previous frame in its track.

    Each row keeps ``columns`` and its occurrence count in ``copies``. ``end`` holds the current
    ``frame_id``, ``x`` and ``y``, and ``start`` holds those of the previous frame. With ``bridge``,
    ``start`` skips frames with missing coordinates. Tracks are never collected into arrays, so
    they can be any length.
    """
    end = struct("frame_id", "x", "y")
    preceding = (
        Window.partitionBy(*TRACK_KEY)
        .orderBy("frame_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start = last(
        when(has_coordinates(), end) if bridge else end, ignorenulls=True
    ).over(preceding)
    frames = tracking.groupBy(*FRAME_KEY, "x", "y", *columns).agg(
        count("*").alias("copies")
    )
    return frames.withColumns({"start": start, "end": end})
