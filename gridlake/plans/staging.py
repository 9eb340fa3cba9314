"""Stage the lake's tables so they can be validated and written without recomputation."""

from collections.abc import Sequence
from functools import partial
from operator import call

from pyspark.sql import DataFrame

from gridlake.football import TRACK_KEY
from gridlake.operators.joins import build_range_filter
from gridlake.session import run_concurrently
from gridlake.sinks.lake import Tables
from gridlake.sources.season import Season
from gridlake.storage import materialize
from gridlake.tables.frames import condense_season
from gridlake.tables.positions import (
    POSITION_LABELS,
    POSITION_TABLES,
    PositionTable,
    build_position_rows,
)
from gridlake.tables.roster import (
    ROSTER,
    ROSTER_LABELS,
    ROSTER_SCHEMA,
    build_roster_rows,
)


def filter_to_games(season: Season, games: DataFrame) -> Season:
    """Return the season with tracking filtered to the ``game_id`` values in ``games``."""
    range_filter = build_range_filter(games, "game_id")
    tracking = season.tracking.filter(range_filter).join(games, "game_id", "left_semi")
    return season.replacing(tracking=tracking, plays=season.plays.filter(range_filter))


def stage_roster(season: Season) -> dict[str, DataFrame]:
    """Materialize the roster and return it keyed by table name."""
    return {ROSTER: materialize(build_roster_rows(season), ROSTER)}


def stage_position_tables(
    season: Season, tables: Sequence[PositionTable] = POSITION_TABLES
) -> dict[str, DataFrame]:
    """Materialize the position tables from one join, partitioned so each can be read separately."""
    position_rows = materialize(
        build_position_rows(season, tables), "position-rows", ["table_name"]
    )
    return {table.name: table.select(position_rows) for table in tables}


def stage_lake(
    season: Season, tables: Sequence[PositionTable] = POSITION_TABLES
) -> dict[str, DataFrame]:
    """Materialize the roster and position tables and return them keyed by table name."""
    condensed = condense_season(season, *POSITION_LABELS, *ROSTER_LABELS)
    stages = [
        partial(stage_roster, condensed),
        partial(stage_position_tables, condensed, tables),
    ]
    roster_table, position_tables = run_concurrently(
        condensed.tracking.sparkSession, call, stages
    )
    return roster_table | position_tables


def limit_rows(tables: Tables, row_limit: int | None) -> Tables:
    """Return each table's first ``row_limit`` rows in key order, or all rows if it is ``None``."""
    if row_limit is None:
        return tables
    return {
        name: df.orderBy(*(ROSTER_SCHEMA if name == ROSTER else TRACK_KEY)).limit(
            row_limit
        )
        for name, df in tables.items()
    }
