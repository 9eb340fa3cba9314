"""Ingest raw source files into typed DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from gridlake.football import FRAME_KEY, INSTANT_KEY, PLAY_KEY
from gridlake.functions.identity import id_text, name_slug
from gridlake.operators.reduce import last_per_key, union_all
from gridlake.sources.csv_files import (
    BIOS_FEED,
    GAMES_FEED,
    PLAY_BY_PLAY_FEED,
    PLAYERS_FEED,
    PLAYS_FEED,
    SEASON_ROSTER_FEED,
    TEAMS_FEED,
    TRACKING_FEED,
    CsvFeed,
)
from gridlake.sources.json_files import BIO_DOCUMENTS_PATTERN, read_bio_documents
from gridlake.sources.landing import Landing, LandingTable
from gridlake.sources.season import Season, Source, read_season

_FEEDS = {
    "tracking": TRACKING_FEED,
    "games": GAMES_FEED,
    "plays": PLAYS_FEED,
    "players": PLAYERS_FEED,
    "bios": BIOS_FEED,
    "season_roster": SEASON_ROSTER_FEED,
    "play_by_play": PLAY_BY_PLAY_FEED,
    "teams": TEAMS_FEED,
}
# Records with the same values in these columns are duplicates.
PRIMARY_KEYS = {
    "tracking": FRAME_KEY,
    "games": ["game_id"],
    "plays": PLAY_KEY,
    "players": ["nfl_id"],
    "teams": ["team_abbr"],
}
# Columns that must be non-null for a record to be used in the build.
BUILD_REQUIRED_COLUMNS = {
    "tracking": INSTANT_KEY,
    "games": ["game_id", "home_team_abbr", "visitor_team_abbr"],
    "plays": PLAY_KEY,
    "players": ["nfl_id"],
    "bios": [],
    "season_roster": ["gsis_id"],
    "play_by_play": PLAY_KEY,
    "teams": ["team_abbr", "team_name"],
}


@dataclass(frozen=True)
class Dialect:
    """Options for matching CSV headers case-insensitively and reading CSV as well as JSON bios."""

    ignore_case: bool = False
    csv_bios: bool = False

    def patterns(self, table_name: str) -> list[str]:
        """Return the file name patterns for a source table."""
        json_patterns = [BIO_DOCUMENTS_PATTERN] if table_name == "bios" else []
        return json_patterns + [feed.pattern for feed in self._feeds(table_name)]

    def read(self, landing: Landing, table_name: str) -> DataFrame:
        """Read all records from a source table's files, including their ``file_path``."""
        json_dfs = [read_bio_documents(landing)] if table_name == "bios" else []
        return union_all(
            json_dfs + [feed.read(landing) for feed in self._feeds(table_name)]
        )

    def _feeds(self, table_name: str) -> list[CsvFeed]:
        is_csv = table_name != "bios" or self.csv_bios
        return (
            [replace(_FEEDS[table_name], ignore_case=self.ignore_case)]
            if is_csv
            else []
        )


def read_landing_table(spark: SparkSession, source: Source) -> LandingTable:
    """Read the raw files stored in the ``landing_files`` table of ``source``."""
    return LandingTable(read_season(spark, source).table("landing_files"))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, map(isnotnull, columns), lit(True))


def season_from_files(landing: Landing, dialect: Dialect = Dialect()) -> Season:
    """Read the source tables from raw files and clean them for the lake build.

    Records missing a required ID or team are dropped. Games, plays, players and teams are
    deduplicated by primary key, preferring non-null values. Duplicate tracking frames are kept
    because the build deduplicates them itself.
    """

    def load_table(table_name: str) -> DataFrame:
        valid_df = (
            dialect.read(landing, table_name)
            .drop("file_path")
            .filter(all_not_null(BUILD_REQUIRED_COLUMNS[table_name]))
        )
        return (
            last_per_key(valid_df, PRIMARY_KEYS[table_name])
            if table_name in PRIMARY_KEYS and table_name != "tracking"
            else valid_df
        )

    return Season(load_table)


def ingest_game_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read all schedule files into a typed DataFrame, keeping duplicates."""
    return GAMES_FEED.read(read_landing_table(spark, source))


def ingest_player_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read all player files into a typed DataFrame, leaving height and birth date unparsed."""
    return PLAYERS_FEED.read(read_landing_table(spark, source))


def ingest_tracking_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read all weekly tracking files into a typed DataFrame, keeping duplicates."""
    return TRACKING_FEED.read(read_landing_table(spark, source))


def ingest_play_files(spark: SparkSession, source: Source) -> DataFrame:
    """Read all play files into a typed DataFrame with the columns used by the position tables."""
    plays_df = PLAYS_FEED.read(read_landing_table(spark, source))
    return plays_df.drop("quarter", "possession_team", "absolute_yardline")


def ingest_bio_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Read biographies from valid JSON documents, splitting ``player_id`` into name slug and ID."""
    player_id = col("player_id")
    return read_bio_documents(read_landing_table(spark, source)).select(
        "file_path",
        "player_id",
        name_slug(player_id).alias("name_slug"),
        id_text(player_id).alias("id_text"),
        "position",
        "high_school",
        "high_school_location",
        "birth_place",
    )
