"""Reports on which source rows are dropped during the lake build, and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from gridlake.football import PLAY_KEY, TRACK_KEY
from gridlake.functions.plays import has_position
from gridlake.operators.reduce import union_all
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize
from gridlake.tables.frames import get_first_frames
from gridlake.tables.positions import POSITION_TABLES
from gridlake.tables.roster import key_bios_by_nfl_id


def cleaning_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows at each stage from raw tracking to distinct player-games, by week and overall.

    The ball counts as an ID until the last stage. Unscheduled games count only under ``all``.
    """
    season = read_season(spark, source)
    player_games = materialize(
        season.tracking.groupBy("game_id", "nfl_id").count(), "player-games"
    )

    def build_funnel(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            coalesce(F.sum("count"), lit(0)).alias("raw_rows"),
            count_distinct(struct("nfl_id")).alias("distinct_ids"),
            count("*").alias("player_games"),
            count("nfl_id").alias("player_games_without_ball"),
        )

    weeks = season.games.select("game_id", concat(lit("week "), "week").alias("scope"))
    overall = build_funnel(player_games).withColumn("scope", lit("all"))
    return build_funnel(player_games.join(weeks, "game_id"), "scope").unionByName(
        overall
    )


def position_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each position in the tracking data with its target table, or null if unmapped."""
    table_name = coalesce(
        *(when(has_position(*table.positions), table.name) for table in POSITION_TABLES)
    )
    return (
        get_first_frames(read_season(spark, source).tracking, ["position"])
        .groupBy("position")
        .agg(
            table_name.alias("table_name"),
            count("*").alias("player_plays"),
            count_distinct("nfl_id").alias("players"),
        )
    )


def _summarize_orphan_keys(
    relationship: str,
    source_df: DataFrame,
    target_df: DataFrame,
    join_keys: Sequence[str],
) -> DataFrame:
    """Summarize source keys missing from the target in one row. Rows are weighted by ``count``."""
    target_keys = target_df.select(*join_keys).distinct().withColumn("known", lit(True))
    is_orphan = col("known").isNull()
    return (
        source_df.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.sum("count").alias("rows"))
        .join(target_keys, list(join_keys), "left")
        .agg(
            lit(relationship).alias("link"),
            count("*").alias("checked_keys"),
            count_if(is_orphan).alias("orphan_keys"),
            coalesce(F.sum(when(is_orphan, col("rows"))), lit(0)).alias("orphan_rows"),
        )
    )


def orphan_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count the keys and rows dropped by the build's inner joins, for each table relationship."""
    season = read_season(spark, source)
    tracking = materialize(season.tracking.groupBy(*TRACK_KEY).count(), "track-sizes")
    games, plays, players = (
        df.withColumn("count", lit(1))
        for df in (season.games, season.plays, season.players)
    )
    return union_all(
        [
            _summarize_orphan_keys("tracking_to_games", tracking, games, ["game_id"]),
            _summarize_orphan_keys("plays_to_games", plays, games, ["game_id"]),
            _summarize_orphan_keys("games_to_tracking", games, tracking, ["game_id"]),
            _summarize_orphan_keys("tracking_to_plays", tracking, plays, PLAY_KEY),
            _summarize_orphan_keys("plays_to_tracking", plays, tracking, PLAY_KEY),
            _summarize_orphan_keys(
                "tracking_to_players", tracking, players, ["nfl_id"]
            ),
            _summarize_orphan_keys(
                "players_to_bios", players, key_bios_by_nfl_id(season.bios), ["nfl_id"]
            ),
        ]
    )
