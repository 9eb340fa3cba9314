"""Quarterback performance metrics. The ``rank_`` functions also accept stored lake tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gridlake.analytics.leaderboard import build_leaderboard
from gridlake.football import (
    ATTEMPTS,
    COMPLETE,
    DROPBACKS,
    INTERCEPTED,
    PLAY_KEY,
    QUARTERBACK,
    SACK,
)
from gridlake.functions.plays import count_results, has_result, yards_or_zero
from gridlake.operators.numbering import with_row_number
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize
from gridlake.tables.frames import condense_season
from gridlake.tables.participation import get_plays_at_position
from gridlake.tables.roster import get_rostered_players

SHORT_YARDS_TO_GO = 3
MEDIUM_YARDS_TO_GO = 7
RECENT_WEEKS = 4


def rank_first_down_yards(
    qb_stats: DataFrame, roster_rows: DataFrame, top: int | None = None
) -> DataFrame:
    """Rank quarterbacks by total yards from completions on first down."""
    totals = (
        qb_stats.filter((col("down") == 1) & has_result(COMPLETE))
        .groupBy("nfl_id")
        .agg(
            count("*").alias("completions"),
            F.sum("offense_play_result").alias("total_yards"),
            F.max("offense_play_result").alias("longest"),
        )
    )
    return build_leaderboard(totals, roster_rows, "total_yards", top)


def rank_first_down_accuracy(
    qb_stats: DataFrame,
    roster_rows: DataFrame,
    top: int | None = None,
    min_attempts: int = 1,
) -> DataFrame:
    """Rank quarterbacks by completion rate on first down. Sacks do not count as attempts."""
    totals = (
        qb_stats.filter((col("down") == 1) & has_result(*ATTEMPTS))
        .groupBy("nfl_id")
        .agg(count("*").alias("attempts"), count_results(COMPLETE).alias("completions"))
        .filter(col("attempts") >= min_attempts)
        .withColumn("completion_rate", col("completions") / col("attempts"))
    )
    return build_leaderboard(totals, roster_rows, "completion_rate", top)


def best_first_down_qbs(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all quarterbacks by the yards they gained with completed passes on first down."""
    season = condense_season(read_season(spark, source), "position", "display_name")
    qb_plays = get_plays_at_position(season, QUARTERBACK)
    return rank_first_down_yards(qb_plays, get_rostered_players(season, "display_name"))


def first_down_qb_accuracy(spark: SparkSession, source: Source) -> DataFrame:
    """Rank all quarterbacks by their completion rate on first down."""
    season = condense_season(read_season(spark, source), "position", "display_name")
    qb_plays = get_plays_at_position(season, QUARTERBACK)
    return rank_first_down_accuracy(
        qb_plays, get_rostered_players(season, "display_name")
    )


def qb_situation_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate dropbacks by quarterback, down and distance, with subtotals labelled ``all``."""
    yards_to_go = col("yards_to_go")
    distance_bucket = (
        when(yards_to_go.isNull(), "unknown")
        .when(yards_to_go <= SHORT_YARDS_TO_GO, "short")
        .when(yards_to_go <= MEDIUM_YARDS_TO_GO, "medium")
        .otherwise("long")
    )
    down_label = coalesce(col("down").cast("string"), lit("unknown"))
    group_cols = ["nfl_id", "down_label", "distance"]
    return (
        get_plays_at_position(read_season(spark, source), QUARTERBACK)
        .filter(has_result(*DROPBACKS))
        .withColumns({"down_label": down_label, "distance": distance_bucket})
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            count("*").alias("dropbacks"),
            count_results(COMPLETE).alias("completions"),
            count_results(INTERCEPTED).alias("interceptions"),
            count_results(SACK).alias("sacks"),
            F.sum(yards_or_zero()).alias("yards"),
        )
        .fillna("all", subset=["down_label", "distance"])
    )


def qb_weekly_form(spark: SparkSession, source: Source) -> DataFrame:
    """Return weekly quarterback stats with cumulative yards, rolling completion rate and rank.

    The weekly rank is computed from a histogram of each week's yardage totals. Ranking the player
    rows directly would put all of a week's players into a single window partition.
    """
    weekly_stats = materialize(
        get_plays_at_position(read_season(spark, source), QUARTERBACK)
        .filter(has_result(*ATTEMPTS))
        .groupBy("nfl_id", "week")
        .agg(
            count("*").alias("attempts"),
            count_results(COMPLETE).alias("completions"),
            F.sum(yards_or_zero()).alias("yards"),
        ),
        "weekly-passing",
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("week").orderBy(desc("yards"))
    )
    week_ranks = (
        weekly_stats.groupBy("week", "yards")
        .count()
        .select(
            "week", "yards", (cumulative_count - col("count") + 1).alias("week_rank")
        )
    )
    cumulative_window = Window.partitionBy("nfl_id").orderBy("week")
    rolling_window = cumulative_window.rangeBetween(1 - RECENT_WEEKS, Window.currentRow)
    recent_rate = F.sum("completions").over(rolling_window) / F.sum("attempts").over(
        rolling_window
    )
    return weekly_stats.join(week_ranks, ["week", "yards"]).select(
        *weekly_stats.columns,
        F.sum("yards").over(cumulative_window).alias("season_yards"),
        recent_rate.alias("recent_completion_rate"),
        "week_rank",
    )


def qb_completion_streaks(spark: SparkSession, source: Source) -> DataFrame:
    """Find each quarterback's longest completion streak, which may span games and teams.

    Uses gaps and islands: the difference between the attempt and completion row numbers is constant
    within a streak. This avoids loading all of a player's attempts into a single task.
    """
    order_cols = ["nfl_id", "game_date", *PLAY_KEY]
    attempts = (
        get_plays_at_position(read_season(spark, source), QUARTERBACK)
        .filter(has_result(*ATTEMPTS))
        .select(*order_cols, "pass_result")
    )
    completions = with_row_number(attempts, order_cols, "attempt").filter(
        has_result(COMPLETE)
    )
    streaks = (
        with_row_number(completions, ["attempt"], "completion")
        .groupBy("nfl_id", col("attempt") - col("completion"))
        .agg(
            F.min("attempt").alias("first_attempt"),
            struct(
                count("*").alias("longest"),
                *(min_by(name, "attempt").alias(f"start_{name}") for name in PLAY_KEY),
                *(max_by(name, "attempt").alias(f"end_{name}") for name in PLAY_KEY),
            ).alias("streak"),
        )
    )
    longest_then_earliest = struct("streak.longest", -col("first_attempt"))
    return (
        streaks.groupBy("nfl_id")
        .agg(
            count("*").alias("streaks"),
            max_by("streak", longest_then_earliest).alias("best"),
        )
        .select("nfl_id", "streaks", "best.*")
    )
