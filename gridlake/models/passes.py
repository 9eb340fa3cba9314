"""Predict pass outcomes from the play situation and player positions when the ball arrives.

The models train on the early weeks and score the later ones. To avoid target leakage, no feature
describes the outcome or anything that happens after the ball arrives.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, struct, when

from gridlake.football import ARRIVAL_EVENT, ATTEMPTS, COMPLETE, PLAY_KEY
from gridlake.functions.geometry import (
    depth_from_scrimmage,
    distance,
    has_coordinates,
    nearest_player,
)
from gridlake.functions.plays import has_result
from gridlake.models.features import (
    LAST_TRAINING_WEEK,
    clip_to_bounds,
    build_feature_vector,
    split_by_week,
)
from gridlake.sources.season import Season, Source, read_season
from gridlake.tables.moments import filter_at_event
from gridlake.tables.participation import get_scheduled_plays

# Regularization strength as a pseudo-count of plays, which stabilizes the fit on a small season.
_PRIOR_PLAYS = 5


def _get_pass_arrivals(tracking: DataFrame) -> DataFrame:
    """Return the ``ball`` position and nearest ``target`` and ``defender`` at each pass arrival."""
    point = struct("nfl_id", "x", "y")
    is_ball = col("nfl_id").isNull()
    is_route_runner = col("route").isNotNull()
    ball = col("ball")
    return (
        filter_at_event(tracking, ARRIVAL_EVENT, ["play_direction", "route", "x", "y"])
        .filter(has_coordinates())
        .groupBy(*PLAY_KEY)
        .agg(
            F.max("play_direction").alias("play_direction"),
            F.min(when(is_ball, point)).alias("ball"),
            collect_set(when(~is_ball & is_route_runner, point)).alias("runners"),
            collect_set(when(~is_ball & ~is_route_runner, point)).alias("others"),
        )
        .select(
            *PLAY_KEY,
            "play_direction",
            ball,
            nearest_player(ball, col("runners")).alias("target"),
            nearest_player(ball, col("others")).alias("defender"),
        )
    )


def _clip_and_center(value: Column, low: float, center: float, high: float) -> Column:
    """Clip a feature and subtract its typical value, so zero-filling nulls imputes ``center``."""
    return clip_to_bounds(value, low, high) - center


def _yardage_features() -> list[Column]:
    """Return features for air yards and the ball's distance to the nearest defender."""
    ball = col("ball")
    return [
        _clip_and_center(depth_from_scrimmage(ball["x"]), -15, 7, 60),
        _clip_and_center(distance(ball, col("defender")), 0, 4, 15),
    ]


def _completion_features() -> list[Column]:
    """Return the yardage features plus target separation, throw accuracy and pass rusher count."""
    ball = col("ball")
    target = col("target")
    defender = col("defender")
    return [
        *_yardage_features(),
        _clip_and_center(distance(target, defender), 0, 3, 6),
        _clip_and_center(distance(ball, target), 0, 1, 6),
        _clip_and_center(col("number_of_pass_rushers"), 0, 4, 11),
    ]


def _build_pass_examples(
    season: Season, condition: Column, label: Column, features: list[Column]
) -> DataFrame:
    """Build labelled examples for scheduled plays matching ``condition``, even untracked ones."""
    return (
        get_scheduled_plays(season)
        .filter(condition)
        .join(_get_pass_arrivals(season.tracking), PLAY_KEY, "left")
        .select(
            *PLAY_KEY,
            "week",
            label.cast("double").alias("label"),
            build_feature_vector(features),
        )
    )


def predict_completion(
    spark: SparkSession, source: Source, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Predict each held-out pass's completion probability, a baseline for quarterback accuracy."""
    season = read_season(spark, source)
    examples = _build_pass_examples(
        season, has_result(*ATTEMPTS), has_result(COMPLETE), _completion_features()
    )
    train_df, test_df = split_by_week(examples, last_training_week)
    if num_plays := train_df.count():
        model = LogisticRegression(
            family="binomial", regParam=_PRIOR_PLAYS / num_plays
        ).fit(train_df)
        scored_df = model.transform(test_df).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    else:
        scored_df = test_df.limit(0).withColumn("probability", lit(0.0))
    return scored_df.select(
        *PLAY_KEY, (col("label") == 1).alias("completed"), "probability"
    )


def predict_completion_yards(
    spark: SparkSession, source: Source, last_training_week: int = LAST_TRAINING_WEEK
) -> DataFrame:
    """Predict the yards gained on each held-out completion, a baseline for yards over expected."""
    season = read_season(spark, source)
    yards = col("offense_play_result")
    examples = _build_pass_examples(
        season, has_result(COMPLETE) & yards.isNotNull(), yards, _yardage_features()
    )
    train_df, test_df = split_by_week(examples, last_training_week)
    if num_plays := train_df.count():
        model = LinearRegression(
            solver="normal", regParam=_PRIOR_PLAYS / num_plays
        ).fit(train_df)
        scored_df = model.transform(test_df)
    else:
        scored_df = test_df.limit(0).withColumn("prediction", lit(0.0))
    return scored_df.select(
        *PLAY_KEY,
        col("label").cast("int").alias("yards"),
        col("prediction").alias("expected_yards"),
    )
