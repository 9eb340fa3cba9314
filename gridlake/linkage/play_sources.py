"""Reconcile the plays table against play-by-play data from a second source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, min_by, struct, when

from gridlake.football import PLAY_KEY, QUARTERBACK
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import get_tracks_at_position

# The play-by-play source uses this play_type for both passes and sacks.
OTHER_PASS_TYPE = "pass"


def reconcile_play_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether each passing play exists in both sources and whether the yardage matches."""
    season = read_season(spark, source)
    plays = season.plays.select(
        *PLAY_KEY,
        col("offense_play_result").alias("plays_yards"),
        lit(True).alias("listed")
    )
    min_yards = F.min("yards_gained")
    max_yards = F.max("yards_gained")
    play_by_play = season.play_by_play.groupBy(*PLAY_KEY).agg(
        count("*").alias("other_rows"),
        when(min_yards == max_yards, min_yards).alias("other_yards"),
        (min_yards != max_yards).alias("conflicting"),
        bool_or(col("play_type") == OTHER_PASS_TYPE).alias("is_pass"),
    )
    status = (
        when(col("listed").isNull(), "only_play_by_play")
        .when(col("other_rows") == 0, "only_plays")
        .when(col("conflicting"), "conflicting")
        .when(col("plays_yards") == col("other_yards"), "match")
        .when(col("plays_yards") != col("other_yards"), "yards_differ")
        .otherwise("yards_unknown")
    )
    return (
        plays.join(play_by_play, PLAY_KEY, "full")
        .filter(col("listed") | col("is_pass"))
        .fillna({"other_rows": 0})
        .select(
            *PLAY_KEY,
            "plays_yards",
            "other_rows",
            "other_yards",
            status.alias("status")
        )
    )


def passer_id_crosswalk(spark: SparkSession, source: Source) -> DataFrame:
    """Map each play-by-play passer ID to the quarterback ``nfl_id`` it co-occurs with most."""
    season = read_season(spark, source)
    passes = (
        season.play_by_play.select(*PLAY_KEY, "passer_player_id").dropna().distinct()
    )
    return (
        get_tracks_at_position(season.tracking, QUARTERBACK)
        .join(passes, PLAY_KEY)
        .groupBy("passer_player_id", "nfl_id")
        .count()
        .groupBy("passer_player_id")
        .agg(
            min_by("nfl_id", struct(-col("count"), "nfl_id")).alias("nfl_id"),
            F.max("count").alias("votes"),
            F.sum("count").alias("total_votes"),
            count("*").alias("candidates"),
        )
    )
