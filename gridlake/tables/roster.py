"""The roster table: each player's team, jersey number, biography and cleaned attributes."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct

from gridlake.football import HOME, INSTANT_KEY
from gridlake.functions.attributes import height_inches, listed_height, parse_date
from gridlake.functions.identity import linked_id
from gridlake.functions.plays import team_of_side
from gridlake.sources.season import Season, Source, read_season
from gridlake.tables.frames import condense_tracks, without_ball

Sides = Literal["home", "both"]

ROSTER = "roster"
ROSTER_LABELS = ("display_name", "position", "jersey_number")
ROSTER_SCHEMA = {
    "nfl_id": "bigint",
    "display_name": "string",
    "position": "string",
    "team": "string",
    "jersey_number": "int",
    "high_school": "string",
    "high_school_location": "string",
    "birth_place": "string",
    "height": "double",
    "weight": "int",
    "birth_date": "date",
    "college_name": "string",
    "height_inches": "int",
}


def get_first_appearances(
    season: Season, sides: Sides = "home", labels: Sequence[str] = ROSTER_LABELS
) -> DataFrame:
    """Return each player's ``game_id``, ``team`` and ``labels`` at first appearance on ``sides``.

    Only scheduled games are included. A traded player keeps their first team and jersey number.
    """
    is_home = col("side").eqNullSafe(HOME)
    player_frames = without_ball(
        season.tracking if sides == "both" else season.tracking.filter(is_home)
    )
    appearance = struct(*INSTANT_KEY, team_of_side().alias("team"), *labels)
    return (
        condense_tracks(player_frames, ["side", *labels])
        .join(season.games, "game_id")
        .groupBy("nfl_id")
        .agg(F.min(appearance).alias("first"), bool_or(is_home).alias("seen_at_home"))
        .select("nfl_id", "first.*", "seen_at_home")
        .drop("play_id", "frame_id")
    )


def clean_players(players: DataFrame) -> DataFrame:
    """Return player attributes with height and birth date parsed.

    ``height_lost`` and ``birth_date_lost`` flag non-null values that failed to parse.
    """
    raw_height = col("height")
    raw_birth_date = col("birth_date")
    height = listed_height(raw_height)
    birth_date = parse_date(raw_birth_date)
    return players.select(
        "nfl_id",
        "weight",
        "college_name",
        height.alias("height"),
        height_inches(raw_height).alias("height_inches"),
        birth_date.alias("birth_date"),
        (raw_height.isNotNull() & height.isNull()).alias("height_lost"),
        (raw_birth_date.isNotNull() & birth_date.isNull()).alias("birth_date_lost"),
    )


def key_bios_by_nfl_id(bios: DataFrame) -> DataFrame:
    """Select biography columns and extract the ``nfl_id`` join key from ``player_id``."""
    return bios.select(
        linked_id(col("player_id")).alias("nfl_id"),
        "player_id",
        "birth_place",
        "high_school",
        "high_school_location",
    )


def build_roster_rows(
    season: Season, sides: Sides = "home", how: Literal["inner", "left"] = "inner"
) -> DataFrame:
    """Build one row per player and biography, with the roster columns and both ``_lost`` flags.

    By default, a player needs a home appearance, a ``players`` row and a biography.
    ``sides="both"`` adds away-only players, and ``how="left"`` keeps those missing either record.
    """
    return (
        get_first_appearances(season, sides)
        .join(clean_players(season.players), "nfl_id", how)
        .join(key_bios_by_nfl_id(season.bios), "nfl_id", how)
        .select(*ROSTER_SCHEMA, "height_lost", "birth_date_lost")
    )


def get_rostered_players(season: Season, *labels: str) -> DataFrame:
    """Return one row per player in the default :func:`build_roster_rows` output.

    Reads only ``labels`` from tracking. Includes cleaned attributes but no biography columns.
    """
    return (
        get_first_appearances(season, labels=labels)
        .join(clean_players(season.players), "nfl_id")
        .join(key_bios_by_nfl_id(season.bios), "nfl_id", "left_semi")
    )


def deduplicate_players(roster_rows: DataFrame, *columns: str) -> DataFrame:
    """Select ``nfl_id`` and ``columns``, dropping duplicates caused by multiple biographies."""
    return roster_rows.select("nfl_id", *columns).distinct()


def build_roster_base(spark: SparkSession, source: Source) -> DataFrame:
    """Return each player's name, position, team and number from their first home appearance."""
    return get_first_appearances(read_season(spark, source)).select(
        "nfl_id", "display_name", "position", "team", "jersey_number", "game_id"
    )


def clean_player_attributes(spark: SparkSession, source: Source) -> DataFrame:
    """Normalize each player's height and birth date, flagging values that fail to parse."""
    return clean_players(read_season(spark, source).players).drop(
        "weight", "college_name"
    )


def full_roster(spark: SparkSession, source: Source) -> DataFrame:
    """Return every player who played a snap, with the three roster inclusion criteria."""
    season = read_season(spark, source)
    players = season.players.select(
        "nfl_id", "college_name", lit(True).alias("in_players")
    )
    bio_counts = (
        key_bios_by_nfl_id(season.bios)
        .groupBy("nfl_id")
        .agg(count("*").alias("bio_rows"))
    )
    on_roster = col("seen_at_home") & col("in_players") & (col("bio_rows") > 0)
    return (
        get_first_appearances(season, sides="both")
        .join(players, "nfl_id", "left")
        .join(bio_counts, "nfl_id", "left")
        .fillna({"in_players": False, "bio_rows": 0})
        .select(
            "nfl_id",
            "display_name",
            "position",
            "team",
            "jersey_number",
            "college_name",
            "seen_at_home",
            "in_players",
            "bio_rows",
            on_roster.alias("on_roster"),
        )
    )
