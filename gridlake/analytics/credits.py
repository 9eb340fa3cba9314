"""Attribute sacks and receptions from play descriptions, since no column identifies the player."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    regexp_extract,
    size,
    split,
)

from gridlake.football import COMPLETE, PLAY_KEY, SACK, TRACK_KEY
from gridlake.functions.identity import short_name
from gridlake.functions.plays import has_result
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import get_first_frames

# Captures the names in parentheses, e.g. in "A.Passer sacked for -7 yards (C.One; D.Two)."
_SACKER_LIST_PATTERN = r" sacked [^(]*+\(([^)]*+)\)"
_NAME_SEPARATOR = "; "


def _players_by_short_name(tracking: DataFrame) -> DataFrame:
    return get_first_frames(tracking, ["display_name"], by_play=True).select(
        *TRACK_KEY, short_name(col("display_name")).alias("name")
    )


def sack_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return sack totals per player, splitting shared sacks evenly among all named players.

    Names that match no player on the field, or more than one, are not credited.
    """
    season = read_season(spark, source)
    unambiguous_players = (
        _players_by_short_name(season.tracking)
        .groupBy(*PLAY_KEY, "name")
        .agg(F.min("nfl_id").alias("nfl_id"), count("*").alias("bearers"))
        .filter(col("bearers") == 1)
    )
    names = split(
        regexp_extract("play_description", _SACKER_LIST_PATTERN, 1), _NAME_SEPARATOR
    )
    return (
        season.plays.filter(has_result(SACK))
        .select(*PLAY_KEY, size(names).alias("sharers"), explode(names).alias("name"))
        .join(unambiguous_players, [*PLAY_KEY, "name"])
        .groupBy("nfl_id")
        .agg(
            count_distinct(*PLAY_KEY).alias("sack_plays"),
            count_if(col("sharers") == 1).alias("solo_sacks"),
            F.sum(1 / col("sharers")).alias("sacks"),
        )
    )


def reception_credits(spark: SparkSession, source: Source) -> DataFrame:
    """Return receptions and receiving yards per player, excluding ambiguous name matches."""
    season = read_season(spark, source)
    receiver_phrase = concat(lit(" to "), "name", lit(" for "))
    return (
        _players_by_short_name(season.tracking)
        .join(season.plays.filter(has_result(COMPLETE)), PLAY_KEY)
        .filter(col("play_description").contains(receiver_phrase))
        .groupBy(*PLAY_KEY, "offense_play_result")
        .agg(F.min("nfl_id").alias("nfl_id"), count("*").alias("bearers"))
        .filter(col("bearers") == 1)
        .groupBy("nfl_id")
        .agg(
            count("*").alias("receptions"),
            F.sum("offense_play_result").alias("yards"),
            F.max("offense_play_result").alias("longest"),
        )
    )
