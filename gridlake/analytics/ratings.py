"""Ratings adjusted for teammates and opponents using ridge regression.

The regularization penalties shrink teams and players with few observations towards the mean. A
penalty of N is equivalent to giving each of them N additional plays with zero effect.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    substr,
    when,
)

from gridlake.analytics.defense import get_dropbacks
from gridlake.football import PLAY_KEY, SACK
from gridlake.functions.plays import has_result
from gridlake.operators.ridge import fit_ridge_effects
from gridlake.sources.season import Source, read_season
from gridlake.tables.participation import get_player_plays

TEAM_PENALTY = 50.0
PLAYER_PENALTY = 100.0

# Each team has a defense term and an offense term, distinguished by a one-character prefix.
_DEFENSE, _OFFENSE = "D", "O"


def adjusted_pass_rush_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each team's rates of sacks made and allowed against an average opponent."""
    plays = get_dropbacks(read_season(spark, source)).select(
        array(
            concat(lit(_DEFENSE), "defense"), concat(lit(_OFFENSE), "possession_team")
        ).alias("terms"),
        has_result(SACK).cast("int").alias("outcome"),
    )
    is_defense = col("term").startswith(_DEFENSE)
    play_count = col("observations")
    rate = col("adjusted")
    return (
        fit_ridge_effects(plays, TEAM_PENALTY)
        .groupBy(substr("term", lit(2)).alias("team"))
        .agg(
            F.sum(when(is_defense, play_count).otherwise(0)).alias("plays_defended"),
            F.sum(when(~is_defense, play_count).otherwise(0)).alias("plays_on_offense"),
            coalesce(F.max(when(is_defense, rate)), F.max("mean")).alias(
                "adjusted_sack_rate"
            ),
            coalesce(F.max(when(~is_defense, rate)), F.max("mean")).alias(
                "adjusted_sacked_rate"
            ),
        )
    )


def adjusted_player_yards(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate yards per play for each player, assuming average teammates and opponents.

    Lower is better for defenders.
    """
    plays = (
        get_player_plays(read_season(spark, source))
        .filter(col("offense_play_result").isNotNull())
        .groupBy(*PLAY_KEY, col("offense_play_result").alias("outcome"))
        .agg(sort_array(collect_list("nfl_id")).alias("terms"))
    )
    return fit_ridge_effects(plays, PLAYER_PENALTY).select(
        col("term").alias("nfl_id"),
        col("observations").alias("plays"),
        col("adjusted").alias("adjusted_yards"),
    )
