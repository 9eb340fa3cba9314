"""Receiver usage metrics. The ``rank_`` functions also accept stored lake tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    row_number,
    when,
)

from gridlake.analytics.leaderboard import build_leaderboard
from gridlake.football import COMPLETE, PLAY_KEY, QUARTERBACK, RECEIVERS
from gridlake.functions.plays import count_results, has_position, yards_or_zero
from gridlake.operators.numbering import with_rank
from gridlake.sources.season import Season, Source, read_season
from gridlake.tables.frames import condense_season
from gridlake.tables.participation import get_player_plays, get_plays_at_position
from gridlake.tables.positions import TE_STATS, WR_STATS
from gridlake.tables.roster import deduplicate_players, get_rostered_players


def _get_tight_end_plays_and_roster(season: Season) -> tuple[DataFrame, DataFrame]:
    condensed = condense_season(season, "position", "route", "display_name")
    plays = get_player_plays(condensed, "position", "route").filter(TE_STATS.takes())
    return plays, get_rostered_players(condensed, "display_name")


def rank_blockers(
    te_stats: DataFrame, roster_rows: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank tight ends by blocking plays. A play with a null route is assumed to be a block."""
    block_count = count_if(col("route").isNull())
    totals = (
        te_stats.groupBy("nfl_id")
        .agg(
            block_count.alias("blocking_plays"),
            (block_count / count("*")).alias("blocking_share"),
        )
        .filter(col("blocking_plays") > 0)
    )
    return build_leaderboard(totals, roster_rows, "blocking_plays", top)


def rank_route_runners(
    te_stats: DataFrame, roster_rows: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank tight ends by the number of routes run, including unclassified routes."""
    totals = (
        te_stats.filter(col("route").isNotNull())
        .groupBy("nfl_id")
        .agg(
            count("*").alias("route_plays"),
            count_distinct("route").alias("distinct_routes"),
        )
    )
    return build_leaderboard(totals, roster_rows, "route_plays", top)


def rank_colleges(
    wr_stats: DataFrame, roster_rows: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank colleges by yards gained with their receivers on the field.

    A play's yards are counted once per receiver.
    """
    receiver_totals = wr_stats.groupBy("nfl_id").agg(
        count("*").alias("plays"), F.sum("offense_play_result").alias("yards")
    )
    college_totals = (
        receiver_totals.join(
            deduplicate_players(roster_rows, "college_name").dropna(), "nfl_id"
        )
        .groupBy("college_name")
        .agg(
            count("*").alias("receivers"),
            F.sum("plays").alias("player_plays"),
            F.sum("yards").alias("total_yards"),
        )
    )
    return with_rank(college_totals, "total_yards", "college_name", top)


def blocking_tight_ends(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all tight ends by the completed passes on which they stayed in to block."""
    return rank_blockers(*_get_tight_end_plays_and_roster(read_season(spark, source)))


def route_running_tight_ends(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all tight ends by the completed passes on which they ran a route."""
    return rank_route_runners(
        *_get_tight_end_plays_and_roster(read_season(spark, source))
    )


def best_receiver_colleges(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all colleges by yards from completed passes with their wide receivers on the field."""
    season = condense_season(read_season(spark, source), "position")
    completed_plays = get_plays_at_position(season, *WR_STATS.positions).filter(
        WR_STATS.takes_play()
    )
    return rank_colleges(completed_plays, get_rostered_players(season))


def receiver_route_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Compute usage and completed plays by route for each wide receiver and tight end."""
    player_window = Window.partitionBy("nfl_id")
    return (
        get_player_plays(read_season(spark, source), "position", "route")
        .filter(has_position(*RECEIVERS) & col("route").isNotNull())
        .groupBy("nfl_id", "route")
        .agg(count("*").alias("runs"), count_results(COMPLETE).alias("completed_plays"))
        .select(
            "nfl_id",
            "route",
            "runs",
            (col("runs") / F.sum("runs").over(player_window)).alias("route_share"),
            "completed_plays",
            row_number()
            .over(player_window.orderBy(desc("runs"), "route"))
            .alias("route_rank"),
        )
    )


def qb_receiver_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate offensive results for each quarterback-receiver pair on the field together.

    Pairs are generated per team and play, so the fan-out is small.
    """
    is_passer = has_position(QUARTERBACK)
    player_id = col("nfl_id")
    yards_window = Window.partitionBy("qb_id").orderBy(desc("yards"), "receiver_id")
    return (
        get_player_plays(read_season(spark, source), "side", "position")
        .filter(has_position(QUARTERBACK, *RECEIVERS))
        .groupBy(*PLAY_KEY, "team", "pass_result", "offense_play_result")
        .agg(
            collect_list(when(is_passer, player_id)).alias("passers"),
            collect_list(when(~is_passer, player_id)).alias("receivers"),
        )
        .withColumn("qb_id", explode("passers"))
        .withColumn("receiver_id", explode("receivers"))
        .groupBy("qb_id", "receiver_id")
        .agg(
            count("*").alias("plays"),
            count_results(COMPLETE).alias("completions"),
            F.sum(yards_or_zero()).alias("yards"),
        )
        .withColumn("partner_rank", row_number().over(yards_window).cast("bigint"))
    )
