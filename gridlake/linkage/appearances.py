"""Link player appearances across games, home/away sides, weeks and teams.

Tracking frames are always aggregated before appearances are paired, to avoid quadratic row growth.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    inline,
    row_number,
    struct,
    when,
)

from gridlake.football import AWAY, HOME, INSTANT_KEY
from gridlake.functions.plays import team_of_side
from gridlake.operators.reduce import first_per_key
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import condense_tracks, without_ball
from gridlake.tables.roster import ROSTER_LABELS, key_bios_by_nfl_id


def _filter_by_sides(tracking: DataFrame, *sides: str) -> DataFrame:
    return without_ball(tracking).filter(col("side").isin(*sides))


def get_player_games(tracking: DataFrame) -> DataFrame:
    """Return one row per player and game, with attributes from the player's first frame in it."""
    frames = condense_tracks(without_ball(tracking), ROSTER_LABELS)
    return first_per_key(frames, ["nfl_id", "game_id"], ["play_id", "frame_id"])


def player_game_bios(spark: SparkSession, source: Source) -> DataFrame:
    """Add birthplace and high school to each player's games, with one row per matching bio."""
    season = read_season(spark, source)
    return (
        get_player_games(season.tracking)
        .select(
            "nfl_id", "game_id", "play_id", "display_name", "jersey_number", "position"
        )
        .join(key_bios_by_nfl_id(season.bios), "nfl_id")
    )


def home_and_away_players(spark: SparkSession, source: Source) -> DataFrame:
    """Return players who played both home and away, with game counts per team on each side."""
    season = read_season(spark, source)

    def collect_team_counts(side: str) -> Column:
        team = struct(
            col("team").alias(f"{side}_team"), col("count").alias(f"{side}_games")
        )
        return collect_list(when(col("side") == side, team)).alias(side)

    return (
        _filter_by_sides(season.tracking, HOME, AWAY)
        .select("nfl_id", "game_id", "side")
        .distinct()
        .join(season.games, "game_id")
        .groupBy("nfl_id", "side", team_of_side().alias("team"))
        .count()
        .groupBy("nfl_id")
        .agg(collect_team_counts(HOME), collect_team_counts(AWAY))
        .select("*", inline(HOME))
        .select("*", inline(AWAY))
        .select("nfl_id", "home_team", "away_team", "home_games", "away_games")
    )


def home_players_across_weeks(
    spark: SparkSession, source: Source, weeks_apart: int = 1
) -> DataFrame:
    """Return players with home games ``weeks_apart`` weeks apart.

    Columns from the second week have the suffix ``_2``.
    """
    season = read_season(spark, source)
    home_appearances = (
        condense_tracks(
            _filter_by_sides(season.tracking, HOME), ["display_name", "position"]
        )
        .join(season.games.withColumnRenamed("home_team_abbr", "team"), "game_id")
        .select("nfl_id", "week", "team", *INSTANT_KEY, "display_name", "position")
    )
    player_weeks = first_per_key(
        home_appearances, ["nfl_id", "week", "team"], INSTANT_KEY
    )
    later_weeks = player_weeks.select(
        "nfl_id",
        (col("week") - weeks_apart).alias("week"),
        *(
            col(name).alias(f"{name}_2")
            for name in ("week", "team", "game_id", "position")
        ),
    )
    return player_weeks.join(later_weeks, ["nfl_id", "week"]).drop(
        "play_id", "frame_id"
    )


def player_team_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's teams in order of first appearance, preserving trade history."""
    season = read_season(spark, source)
    player_window = Window.partitionBy("nfl_id").orderBy("first_date", "team")
    return (
        condense_tracks(
            _filter_by_sides(season.tracking, HOME, AWAY),
            ["side", "position", "jersey_number"],
        )
        .join(season.games, "game_id")
        .groupBy("nfl_id", team_of_side().alias("team"))
        .agg(
            F.min(struct(*INSTANT_KEY, "position", "jersey_number")).alias("debut"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            count_distinct("game_id").alias("games"),
        )
        .select(
            "nfl_id",
            "team",
            "debut.position",
            "debut.jersey_number",
            "first_date",
            "last_date",
            "games",
            row_number().over(player_window).alias("team_number"),
        )
    )
