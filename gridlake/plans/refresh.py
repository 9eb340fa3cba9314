"""Daily incremental refresh: update a lake by rewriting only the games that changed."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from gridlake.plans.staging import (
    filter_to_games,
    stage_lake,
    stage_position_tables,
    stage_roster,
)
from gridlake.plans.summaries import SIZE_COLUMNS, partition_sizes
from gridlake.sinks.lake import (
    POSITION_TABLE_NAMES,
    TEAM_AND_GAME,
    Lake,
    create_scratch_lake,
)
from gridlake.sources.season import Season, Source, read_season
from gridlake.storage import materialize

LOOKBACK_PERIOD = timedelta(hours=720)


def rewrite_games(season: Season, lake: Lake, games: DataFrame) -> None:
    """Rebuild the position table partitions for ``games``, using only those games' frames."""
    tables = stage_position_tables(filter_to_games(season, games))
    lake.replace_partitions(tables, dict.fromkeys(tables, games))


def refresh(
    season: Season,
    lake: Lake,
    *,
    cutoff: datetime | None = None,
    game_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Rebuild ``game_ids``, or games with rows delivered after ``cutoff``, and return their IDs.

    The roster is fully rebuilt because a late-arriving row in any game can be a player's first.
    The refresh is idempotent and its result matches a full build. If it is interrupted, each
    table is either unchanged, fully updated or unreadable until the refresh is rerun.
    """
    if (cutoff is None) == (game_ids is None):
        raise ValueError("give either a cutoff or game ids")
    if game_ids is None:
        changes = season.tracking.filter(col("delivered_at") > cutoff)
    else:
        changes = lake.spark.createDataFrame(list(zip(game_ids)), "game_id bigint")
    changed_games = materialize(changes.select("game_id").distinct(), "changed-games")
    rewrite_games(season, lake, changed_games)
    lake.write_all(stage_roster(season))
    return changed_games


def get_lookback_cutoff(
    season: Season, lookback: timedelta = LOOKBACK_PERIOD
) -> datetime:
    """Return the latest delivery time minus ``lookback``."""
    latest_micros = season.tracking.agg(F.max(unix_micros("delivered_at"))).first()[0]
    return (
        datetime.fromtimestamp(0, UTC)
        + timedelta(microseconds=latest_micros or 0)
        - lookback
    )


def get_season_as_of(season: Season, cutoff: datetime) -> Season:
    """Return the season with only the tracking rows delivered at or before ``cutoff``."""
    return season.replacing(
        tracking=season.tracking.filter(col("delivered_at") <= cutoff)
    )


def refresh_lake(
    spark: SparkSession, source: Source, lookback: timedelta = LOOKBACK_PERIOD
) -> DataFrame:
    """Build the lake as of ``lookback`` before the latest delivery, then refresh it incrementally.

    Returns the final size of each partition and whether its game was ``refreshed``.
    """
    season = read_season(spark, source)
    lake = create_scratch_lake(spark)
    cutoff = get_lookback_cutoff(season, lookback)
    lake.write_all(stage_lake(get_season_as_of(season, cutoff)))

    refreshed_games = refresh(season, lake, cutoff=cutoff)
    return (
        partition_sizes(lake.scan_all(POSITION_TABLE_NAMES, SIZE_COLUMNS))
        .join(refreshed_games.withColumn("refreshed", lit(True)), "game_id", "left")
        .fillna({"refreshed": False})
        .select("table_name", *TEAM_AND_GAME, "row_count", "players", "refreshed")
    )
