"""Player usage metrics: snap shares, personnel matchups and physical profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    explode,
    median,
    when,
)

from gridlake.football import COMPLETE, SACK
from gridlake.functions.plays import count_results, personnel_count
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize
from gridlake.tables.participation import get_player_plays
from gridlake.tables.roster import get_rostered_players


def snap_shares(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each player's share of their unit's passing snaps, per game."""
    unit_key = ["game_id", "team", "unit"]
    unit = when(col("team") == col("possession_team"), "offense").otherwise("defense")
    lineups = materialize(
        get_player_plays(read_season(spark, source), "side")
        .filter(col("possession_team").isNotNull())
        .withColumn("unit", unit)
        .groupBy(*unit_key, "play_id")
        .agg(collect_list("nfl_id").alias("lineup")),
        "lineups",
    )
    unit_totals = lineups.groupBy(*unit_key).agg(count("*").alias("unit_snaps"))
    return (
        lineups.withColumn("nfl_id", explode("lineup"))
        .groupBy(*unit_key, "nfl_id")
        .agg(count("*").alias("snaps"))
        .join(unit_totals, unit_key)
        .withColumn("snap_share", col("snaps") / col("unit_snaps"))
    )


def personnel_matchups(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate play outcomes by offensive personnel grouping and number of defensive backs."""
    offense = col("personnel_o")
    defense = col("personnel_d")
    return (
        read_season(spark, source)
        .plays.filter(offense.isNotNull() & defense.isNotNull())
        .groupBy(
            personnel_count(offense, "RB").alias("backs"),
            personnel_count(offense, "TE").alias("tight_ends"),
            personnel_count(offense, "WR").alias("wide_receivers"),
            personnel_count(defense, "DB").alias("defensive_backs"),
        )
        .agg(
            count("*").alias("plays"),
            count_results(COMPLETE).alias("completions"),
            count_results(SACK).alias("sacks"),
            avg("offense_play_result").alias("mean_yards"),
        )
    )


def roster_physical_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the roster's median height, mean weight and median opening-day age by position.

    The medians are exact. Spark keeps one counter per distinct height or age, not per player.
    """
    season = read_season(spark, source)
    opening_day = season.games.select(F.min("game_date")).scalar()
    return (
        get_rostered_players(season, "position")
        .fillna({"position": "unknown"})
        .withColumn("age_days", datediff(opening_day, "birth_date"))
        .groupBy("position")
        .agg(
            count("*").alias("players"),
            median("height_inches").alias("median_height_inches"),
            avg("weight").alias("mean_weight"),
            median("age_days").alias("median_age_days"),
        )
    )
