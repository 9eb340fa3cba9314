"""Classify routes and position groups from a player's alignment and path."""

from itertools import pairwise

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from gridlake.football import (
    CORNERBACKS,
    DEFENDERS,
    FIELD_WIDTH_YARDS,
    LINEBACKERS,
    PLAY_KEY,
    SAFETIES,
    TRACK_KEY,
    UNDEFINED_ROUTE,
    UNGROUPED_BACKS,
)
from gridlake.functions.geometry import depth_from_scrimmage, direction_sign
from gridlake.functions.plays import has_position
from gridlake.models.features import (
    LAST_TRAINING_WEEK,
    SEED,
    build_feature_vector,
    get_track_snap_times,
    split_by_week,
    with_sampled_points,
)
from gridlake.sources.season import Source, read_season
from gridlake.tables.participation import get_scheduled_plays

# Each path is sampled twice: in full, at equal fractions of its duration, and at fixed intervals
# just after the snap, where plays of any length are comparable.
FULL_PATH_SEGMENTS = 8
OPENING_SEGMENTS = 6
OPENING_SEGMENT_MILLISECONDS = 500


def _with_paths(tracks: DataFrame, tracking: DataFrame) -> DataFrame:
    def get_sample_times(num_segments: int, duration: Column | int) -> list[Column]:
        return [
            col("snap") + i * duration / num_segments for i in range(num_segments + 1)
        ]

    return with_sampled_points(
        tracks,
        tracking,
        whole=get_sample_times(FULL_PATH_SEGMENTS, col("finish") - col("snap")),
        opening=get_sample_times(
            OPENING_SEGMENTS, OPENING_SEGMENTS * OPENING_SEGMENT_MILLISECONDS
        ),
    )


def _path_features() -> list[Column]:
    """Return the alignment width and both paths' per-segment and total displacements.

    Displacements are in yards downfield and outwards, so are invariant to play direction and side.
    """
    lateral_offset = col("whole")[0]["y"] - FIELD_WIDTH_YARDS / 2
    axis_signs = {
        "x": direction_sign(col("play_direction")),
        "y": signum(lateral_offset),
    }
    return [
        F.abs(lateral_offset),
        *(
            (col(path)[end][axis] - col(path)[start][axis]) * sign
            for path, num_segments in (
                ("whole", FULL_PATH_SEGMENTS),
                ("opening", OPENING_SEGMENTS),
            )
            for start, end in (*pairwise(range(num_segments + 1)), (0, num_segments))
            for axis, sign in axis_signs.items()
        ),
    ]


def _classify(
    train_df: DataFrame, inference_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Fit a random forest on string labels and score ``inference_df``; empty if no training data."""
    if train_df.isEmpty():
        return inference_df.limit(0).select(
            *TRACK_KEY, label_col, col(label_col).alias(prediction_col)
        )
    indexer = StringIndexer(inputCol=label_col, outputCol="label").fit(train_df)
    forest = RandomForestClassifier(
        numTrees=20, maxDepth=9, minInstancesPerNode=2, seed=SEED
    )
    scored_df = forest.fit(indexer.transform(train_df)).transform(inference_df)
    decoder = IndexToString(
        inputCol="prediction", outputCol=prediction_col, labels=indexer.labels
    )
    return decoder.transform(scored_df).select(*TRACK_KEY, label_col, prediction_col)


def classify_routes(
    spark: SparkSession, source: Source, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Classify each held-out route from its path, including routes charted as undefined."""
    season = read_season(spark, source)
    route_runs = get_track_snap_times(
        season.tracking, ["route", "play_direction"]
    ).dropna(subset=["route"])
    examples = (
        _with_paths(route_runs, season.tracking)
        .join(season.games, "game_id")
        .select(*TRACK_KEY, "week", "route", build_feature_vector(_path_features()))
    )
    train_df, test_df = split_by_week(examples, last_training_week)
    labelled_df = train_df.filter(col("route") != UNDEFINED_ROUTE)
    return _classify(labelled_df, test_df, "route", "predicted_route")


def infer_position_group(
    spark: SparkSession, source: Source, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Predict the position group of backs listed only as DB or S from their alignment and path.

    Held-out defenders with a ``listed_group`` are also scored, so accuracy can be evaluated.
    """
    season = read_season(spark, source)
    listed_group = (
        when(has_position(*LINEBACKERS), "linebacker")
        .when(has_position(*SAFETIES), "safety")
        .when(has_position(*CORNERBACKS), "cornerback")
    )
    features = [depth_from_scrimmage(col("whole")[0]["x"]), *_path_features()]
    players = get_track_snap_times(season.tracking, ["position", "play_direction"])
    examples = (
        _with_paths(
            players.filter(has_position(*DEFENDERS, *UNGROUPED_BACKS)), season.tracking
        )
        .join(get_scheduled_plays(season), PLAY_KEY)
        .select(
            *TRACK_KEY,
            "week",
            listed_group.alias("listed_group"),
            build_feature_vector(features)
        )
    )
    train_df, test_df = split_by_week(examples, last_training_week)
    has_label = col("listed_group").isNotNull()
    inference_df = test_df.unionByName(train_df.filter(~has_label))
    return _classify(
        train_df.filter(has_label), inference_df, "listed_group", "predicted_group"
    )
