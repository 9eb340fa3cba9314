"""Shared model helpers: feature engineering on tracks and the train/test split by week."""

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    struct,
    to_json,
    unix_millis,
    when,
)
from pyspark.sql.types import StructType

from gridlake.football import SNAP_EVENT, TRACK_KEY
from gridlake.functions.geometry import has_coordinates
from gridlake.operators.joins import skew_join_aggregate
from gridlake.storage import materialize
from gridlake.tables.frames import without_ball

LAST_TRAINING_WEEK = 12
SEED = 7


def get_track_snap_times(tracking: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return each track's first ``label_cols`` values, with ``snap`` and ``finish`` in epoch ms.

    A track with no snap event uses the time of its first frame instead.
    """
    time_ms = unix_millis("frame_time")
    snap_ms = coalesce(F.min(when(col("event") == SNAP_EVENT, time_ms)), F.min(time_ms))
    return (
        without_ball(tracking)
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(struct("frame_id", *label_cols)).alias("first"),
            snap_ms.alias("snap"),
            F.max(time_ms).alias("finish"),
        )
        .select(*TRACK_KEY, *(f"first.{name}" for name in label_cols), "snap", "finish")
    )


def with_sampled_points(
    tracks: DataFrame, tracking: DataFrame, **sample_times: Sequence[Column]
) -> DataFrame:
    """Add one array column per ``sample_times`` entry with the last known position at each time.

    Times before a track's first known position use that position. Tracks with no coordinates yield
    nulls. Sampling uses aggregates, so a long track is never collected or handled by a single task.
    """
    point = when(has_coordinates(), struct("frame_id", "x", "y")).alias("point")
    frames = tracking.select(*TRACK_KEY, unix_millis("frame_time").alias("time"), point)

    def point_at(time: Column) -> Column:
        return coalesce(F.max(when(col("time") <= time, col("point"))), F.min("point"))

    paths = (
        array(*map(point_at, times)).alias(name) for name, times in sample_times.items()
    )
    return (
        skew_join_aggregate(frames, tracks, TRACK_KEY)
        .groupBy(*tracks.columns)
        .agg(*paths)
    )


def clip_to_bounds(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]`` so outliers cannot distort a fit. Nulls are preserved."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def build_feature_vector(values: Iterable[Column]) -> Column:
    """Assemble ``values`` into a dense ``features`` vector, replacing nulls with 0."""
    filled = (coalesce(value.cast("double"), lit(0.0)) for value in values)
    return array_to_vector(array(*filled)).alias("features")


def build_sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ``features`` vector from ascending ``indices`` and their ``values``.

    Spark has no function to construct a sparse vector, so this round-trips through JSON.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    parsed = from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))
    return parsed["vector"].alias("features")


def split_by_week(
    examples: DataFrame, last_training_week: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``examples`` once and split into train and test after ``last_training_week``."""
    materialized_df = materialize(examples, "examples")
    is_training = col("week") <= last_training_week
    return materialized_df.filter(is_training), materialized_df.filter(~is_training)
