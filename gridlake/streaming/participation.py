"""Incrementally update participation and the lake's position tables as frames arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, size, struct

from gridlake.football import FRAME_KEY, TRACK_KEY
from gridlake.functions.plays import team_of_side
from gridlake.operators.joins import build_range_filter
from gridlake.operators.reduce import first_per_key, union_all
from gridlake.plans.staging import filter_to_games, stage_position_tables
from gridlake.plans.summaries import stacked
from gridlake.sinks.lake import (
    POSITION_TABLE_NAMES,
    TEAM_AND_GAME,
    Lake,
    create_scratch_lake,
)
from gridlake.sinks.versions import create_empty_df
from gridlake.sources.season import Season, Source, read_season
from gridlake.storage import materialize, short_lived_scratch
from gridlake.streaming.live_table import LiveTable
from gridlake.streaming.replay import replay_tracking
from gridlake.tables.frames import without_ball
from gridlake.tables.positions import (
    POSITION_LABELS,
    POSITION_TABLES,
    build_position_rows,
)

FRAME_COLUMNS = [*FRAME_KEY, *POSITION_LABELS]


def live_participation(frames: DataFrame, path: str, games: DataFrame) -> LiveTable:
    """Maintain the earliest frame and the distinct frame count for each player and play.

    The schedule is joined at read time because a streaming join cannot split a skewed game.
    """

    def with_teams(df: DataFrame) -> DataFrame:
        return df.join(games, "game_id").select(
            *TRACK_KEY,
            team_of_side().alias("team"),
            "position",
            "route",
            col("frame_id").alias("first_frame_id"),
            "frames",
        )

    track_stats = (
        without_ball(frames)
        .groupBy(*TRACK_KEY)
        .agg(
            F.min(struct("frame_id", *POSITION_LABELS)).alias("first"),
            size(collect_set("frame_id")).cast("bigint").alias("frames"),
        )
        .select(*TRACK_KEY, "first.*", "frames")
    )
    return LiveTable(track_stats, TRACK_KEY, path, finish=with_teams)


class LivePositionTables(LiveTable):
    """Maintains each track's earliest frame and overwrites affected partitions after each batch.

    Both the old and new partitions of a row are rewritten, so a late frame that changes a player's
    team or position leaves no stale rows. The stream must be the lake's only writer.
    """

    def __init__(self, frames: DataFrame, path: str, season: Season, lake: Lake):
        first_frames = first_per_key(
            without_ball(frames).select(FRAME_COLUMNS), TRACK_KEY, ["frame_id"]
        )
        super().__init__(first_frames, TRACK_KEY, path)
        self._season = season
        self._lake = lake

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the earliest frames, then update the lake. Both steps are idempotent."""
        super().store_batch(batch_df, batch_id)
        with short_lived_scratch(self._lake.spark):
            self._update_lake(batch_id)

    def read(self) -> DataFrame:
        """Return the union of the six tables, with ``table_name``; empty before the first batch."""
        if any(map(self._lake.completion, POSITION_TABLE_NAMES)):
            return stacked(self._lake.scan_all(POSITION_TABLE_NAMES))
        spark = self._lake.spark
        return stacked(
            {
                table.name: create_empty_df(spark, table.schema)
                for table in POSITION_TABLES
            }
        )

    def _update_lake(self, batch_id: int) -> None:
        snapshot = self._season.replacing(tracking=self._table.read())
        if not all(map(self._lake.completion, POSITION_TABLE_NAMES)):
            self._lake.write_all(stage_position_tables(snapshot))
            return
        affected_partitions = self._touched_partitions(batch_id)
        tables = stage_position_tables(filter_to_games(snapshot, affected_partitions))
        partitions_by_table = {
            name: affected_partitions.filter(col("table_name") == name).select(
                TEAM_AND_GAME
            )
            for name in tables
        }
        self._lake.replace_partitions(tables, partitions_by_table)

    def _touched_partitions(self, batch_id: int) -> DataFrame:
        """Return the current and previous partitions of the tracks changed by the batch."""
        new_df = self._table.changed_by(batch_id)
        in_range = build_range_filter(new_df, "game_id")
        old_df = (
            self._table.read(as_of=batch_id - 1)
            .filter(in_range)
            .join(new_df, TRACK_KEY, "left_semi")
        )
        season = self._season.replacing(plays=self._season.plays.filter(in_range))
        rows = union_all(
            build_position_rows(season.replacing(tracking=df))
            for df in (new_df, old_df)
        )
        return materialize(
            rows.select("table_name", *TEAM_AND_GAME).distinct(), "touched"
        )


def stream_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all tracking data through :func:`live_participation`."""
    season = read_season(spark, source)
    return replay_tracking(
        season,
        FRAME_COLUMNS,
        lambda frames, path: live_participation(frames, path, season.games),
    )


def stream_position_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all tracking data through :class:`LivePositionTables` and return the final rows."""
    season = read_season(spark, source)
    lake = create_scratch_lake(spark)
    result = replay_tracking(
        season,
        FRAME_COLUMNS,
        lambda frames, path: LivePositionTables(frames, path, season, lake),
    )
    return result.select("table_name", *TRACK_KEY, "team", "position", "pass_result")
