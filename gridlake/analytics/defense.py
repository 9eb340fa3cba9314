"""Defensive performance metrics for teams, linebackers, safeties and cornerbacks."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    explode,
    row_number,
    sort_array,
    try_divide,
    when,
)

from gridlake.analytics.leaderboard import build_leaderboard
from gridlake.football import (
    COMPLETE,
    DEFENDERS,
    DROPBACKS,
    INTERCEPTED,
    PLAY_KEY,
    SACK,
    STOPS,
)
from gridlake.functions.plays import (
    count_results,
    defending_team,
    has_position,
    has_result,
    yards_or_zero,
)
from gridlake.operators.numbering import with_rank
from gridlake.operators.reduce import union_all
from gridlake.sources.season import Season, Source, read_season
from gridlake.storage import materialize
from gridlake.tables.frames import condense_season
from gridlake.tables.participation import (
    get_player_plays,
    get_plays_at_position,
    get_scheduled_plays,
)
from gridlake.tables.roster import get_rostered_players

MIN_BLITZ_RUSHERS = 5
LINEUPS_PER_TEAM = 5


def _get_defensive_lineups(season: Season) -> DataFrame:
    """Return one row per play and team with defenders, including the result and sorted lineup."""
    return (
        get_player_plays(season, "side", "position")
        .filter(has_position(*DEFENDERS))
        .groupBy(*PLAY_KEY, "team", "pass_result", "offense_play_result")
        .agg(sort_array(collect_list("nfl_id")).alias("lineup"))
    )


def get_dropbacks(season: Season) -> DataFrame:
    """Return passes and sacks from scheduled games, adding a ``defense`` column.

    Plays whose defending team cannot be derived from the possession team are dropped.
    """
    return (
        get_scheduled_plays(season)
        .withColumn("defense", defending_team())
        .filter(has_result(*DROPBACKS) & col("defense").isNotNull())
    )


def rank_sack_presence(
    defense_tables: Iterable[DataFrame], roster_rows: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank the defenders in the given lake tables by the sacks they were on the field for."""
    totals = (
        union_all(defense_tables)
        .filter(has_result(SACK))
        .groupBy("nfl_id")
        .agg(count("*").alias("sack_plays"))
    )
    return build_leaderboard(totals, roster_rows, "sack_plays", top)


def sack_leaders(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all defenders by the sacks they were on the field for, regardless of sack credit."""
    season = condense_season(read_season(spark, source), "position", "display_name")
    defender_plays = get_plays_at_position(season, *DEFENDERS)
    return rank_sack_presence(
        [defender_plays], get_rostered_players(season, "display_name")
    )


def pass_rush_efficiency(
    spark: SparkSession, source: Source, top: int | None = None
) -> DataFrame:
    """Rank teams by sacks per passing play defended."""
    totals = (
        _get_defensive_lineups(read_season(spark, source))
        .groupBy("team")
        .agg(count("*").alias("plays_defended"), count_results(SACK).alias("sacks"))
        .withColumn("sack_rate", col("sacks") / col("plays_defended"))
    )
    return with_rank(totals, "sack_rate", "team", top)


def blitz_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate play outcomes by defense and rush type: blitz (5+ rushers), standard or unknown."""
    num_rushers = col("number_of_pass_rushers")
    rush_type = (
        when(num_rushers.isNull(), "unknown")
        .when(num_rushers >= MIN_BLITZ_RUSHERS, "blitz")
        .otherwise("standard")
    )
    play_count = count("*")
    return (
        get_dropbacks(read_season(spark, source))
        .withColumns({"team": col("defense"), "rush": rush_type})
        .groupBy("team", "rush")
        .agg(
            play_count.alias("plays"),
            (play_count / F.sum(play_count).over(Window.partitionBy("team"))).alias(
                "play_share"
            ),
            count_results(SACK).alias("sacks"),
            count_results(COMPLETE).alias("completions"),
            count_results(INTERCEPTED).alias("interceptions"),
            avg("offense_play_result").alias("mean_yards"),
        )
    )


def defensive_lineups(
    spark: SparkSession, source: Source, top: int = LINEUPS_PER_TEAM
) -> DataFrame:
    """Return each team's most used defensive lineups, with their stops and yards allowed."""
    usage_window = Window.partitionBy("team").orderBy(desc("plays"), "lineup")
    return (
        _get_defensive_lineups(read_season(spark, source))
        .groupBy("team", "lineup")
        .agg(
            count("*").alias("plays"),
            count_results(*STOPS).alias("stops"),
            F.sum(yards_or_zero()).alias("yards_allowed"),
        )
        .withColumn("lineup_rank", row_number().over(usage_window))
        .filter(col("lineup_rank") <= top)
        .select("team", "lineup_rank", "lineup", "plays", "stops", "yards_allowed")
    )


def defender_on_off(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean yards a team allows with each defender on and off the field.

    Off-field totals are the team's totals minus the player's, which avoids enumerating those plays.
    """
    lineups = materialize(
        _get_defensive_lineups(read_season(spark, source))
        .filter(col("offense_play_result").isNotNull())
        .select("team", "lineup", col("offense_play_result").alias("yards")),
        "lineups",
    )
    team_totals = lineups.groupBy("team").agg(
        count("*").alias("team_plays"), F.sum("yards").alias("team_yards")
    )
    plays_off = col("team_plays") - col("plays_on")
    return (
        lineups.withColumn("nfl_id", explode("lineup"))
        .groupBy("nfl_id", "team")
        .agg(count("*").alias("plays_on"), F.sum("yards").alias("yards"))
        .join(team_totals, "team")
        .select(
            "nfl_id",
            "team",
            "plays_on",
            plays_off.alias("plays_off"),
            (col("yards") / col("plays_on")).alias("yards_on"),
            try_divide(col("team_yards") - col("yards"), plays_off).alias("yards_off"),
        )
    )
