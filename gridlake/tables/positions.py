"""The six position tables. Rows record who was on the field, not who made the play."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from gridlake.football import (
    CORNERBACKS,
    LINEBACKERS,
    QUARTERBACK,
    SAFETIES,
    STOPS,
    TIGHT_END,
    WIDE_RECEIVER,
)
from gridlake.functions.plays import has_position, has_result, is_completed_pass
from gridlake.sources.schemas import Schema, omit_columns
from gridlake.sources.season import Season
from gridlake.tables.participation import get_player_plays

POSITION_LABELS = ["side", "position", "route"]

# The quarterback schema has every column; the other schemas are subsets of it.
QUARTERBACK_SCHEMA = {
    "nfl_id": "bigint",
    "team": "string",
    "position": "string",
    "route": "string",
    "play_id": "bigint",
    "game_id": "bigint",
    "play_description": "string",
    "down": "int",
    "yds_to_go": "int",
    "play_type": "string",
    "offense_formation": "string",
    "personnel_o": "string",
    "defenders_in_the_box": "int",
    "number_of_pass_rushers": "int",
    "personnel_d": "string",
    "type_dropback": "string",
    "pass_result": "string",
    "offense_play_result": "int",
}
RECEIVER_SCHEMA = omit_columns(QUARTERBACK_SCHEMA, ["number_of_pass_rushers"])
DEFENDER_SCHEMA = omit_columns(
    QUARTERBACK_SCHEMA,
    ["route", "down", "yds_to_go", "play_type", "type_dropback", "offense_play_result"],
)


@dataclass(frozen=True)
class PositionTable:
    """Definition of a position table: its positions, play filter and output schema."""

    name: str
    positions: Sequence[str]
    takes_play: Callable[[], Column]
    schema: Schema

    def takes(self) -> Column:
        """Return a predicate matching the player-plays that belong in this table."""
        return has_position(*self.positions) & self.takes_play()

    def select(self, df: DataFrame) -> DataFrame:
        """Select this table's rows and columns from the output of :func:`build_position_rows`."""
        return df.filter(col("table_name") == self.name).select(*self.schema)


def _is_stop() -> Column:
    return has_result(*STOPS)


def _is_any_play() -> Column:
    return lit(True)


LB_STATS = PositionTable("lb_stats", LINEBACKERS, _is_stop, DEFENDER_SCHEMA)
SAFETIES_STATS = PositionTable("safeties_stats", SAFETIES, _is_stop, DEFENDER_SCHEMA)
CB_STATS = PositionTable("cb_stats", CORNERBACKS, _is_stop, DEFENDER_SCHEMA)
QB_STATS = PositionTable("qb_stats", [QUARTERBACK], _is_any_play, QUARTERBACK_SCHEMA)
TE_STATS = PositionTable("te_stats", [TIGHT_END], is_completed_pass, RECEIVER_SCHEMA)
WR_STATS = PositionTable(
    "wr_stats", [WIDE_RECEIVER], is_completed_pass, RECEIVER_SCHEMA
)

DEFENSE_TABLES = (LB_STATS, SAFETIES_STATS, CB_STATS)
RECEIVER_TABLES = (TE_STATS, WR_STATS)
POSITION_TABLES = (*DEFENSE_TABLES, QB_STATS, *RECEIVER_TABLES)


def build_position_rows(
    season: Season, tables: Iterable[PositionTable] = POSITION_TABLES
) -> DataFrame:
    """Build the rows of all ``tables`` in a single tracking scan, tagged with ``table_name``.

    To include more positions, pass a table with an extended position list, such as
    ``dataclasses.replace(SAFETIES_STATS, positions=["SS", "FS", "S"])``.
    """
    conditions = [(table.takes(), table.name) for table in tables]
    table_name = coalesce(*(when(predicate, name) for predicate, name in conditions))
    # Unlike a filter on table_name, this lets Spark push play and player filters below the join.
    matches_any_table = reduce(or_, (predicate for predicate, _ in conditions))
    return (
        get_player_plays(season, *POSITION_LABELS)
        .filter(matches_any_table)
        .withColumnRenamed("yards_to_go", "yds_to_go")
        .select(table_name.alias("table_name"), *QUARTERBACK_SCHEMA)
    )
