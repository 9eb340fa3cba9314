"""Player participation: the players on the field for each play."""

from pyspark.sql import DataFrame, SparkSession

from gridlake.football import PLAY_KEY, TRACK_KEY
from gridlake.functions.plays import team_of_side
from gridlake.sources.season import Season, Source, read_season
from gridlake.tables.frames import LABELS, get_first_frames, get_tracks_at_position


def participation(
    tracking: DataFrame, games: DataFrame, keep_ball: bool = False
) -> DataFrame:
    """Return one row per player and scheduled play, with labels from the player's first frame.

    If ``keep_ball`` is set, the ball also gets a row and is assigned to the visiting team.
    """
    return (
        get_first_frames(tracking, LABELS, keep_ball)
        .join(games, "game_id")
        .select(
            *TRACK_KEY,
            "week",
            "side",
            team_of_side().alias("team"),
            *(label for label in LABELS if label != "side"),
        )
    )


def get_scheduled_plays(season: Season) -> DataFrame:
    """Inner join plays to scheduled games, keeping the columns of both."""
    return season.plays.join(season.games, "game_id")


def get_player_plays(season: Season, *labels: str) -> DataFrame:
    """Return one row per player and scheduled play, with all play and game columns.

    Only the given ``labels`` are read from tracking; requesting ``side`` also adds ``team``.
    Games are joined to plays rather than to players to avoid shuffling the large side by game.
    """
    players = get_first_frames(season.tracking, labels, by_play=True)
    joined = players.join(get_scheduled_plays(season), PLAY_KEY)
    return joined.withColumn("team", team_of_side()) if "side" in labels else joined


def get_plays_at_position(season: Season, *positions: str) -> DataFrame:
    """Return the :func:`get_player_plays` rows for the given ``positions``, without labels."""
    return get_tracks_at_position(season.tracking, *positions).join(
        get_scheduled_plays(season), PLAY_KEY
    )


def build_participation(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate tracking frames to one row per player and play."""
    season = read_season(spark, source)
    return participation(season.tracking, season.games)
