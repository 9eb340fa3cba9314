"""Row lookups and table previews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from gridlake.football import FRAME_KEY, PLAY_KEY, SACK, TRACK_KEY
from gridlake.functions.plays import has_result
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize
from gridlake.tables.participation import get_scheduled_plays

PREVIEW_ROWS = 5


def lookup(
    df: DataFrame,
    game_id: int | None = None,
    play_id: int | None = None,
    nfl_id: int | None = None,
) -> DataFrame:
    """Return the rows matching all given IDs. The filters are pushed down to the file scan."""
    for name, value in zip(TRACK_KEY, (game_id, play_id, nfl_id), strict=True):
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def lookup_all(df: DataFrame, lookup_keys: DataFrame) -> DataFrame:
    """Batch :func:`lookup`: join on the ID columns in ``lookup_keys``, keeping its other columns.

    The keys are materialized first so Spark knows their size and can broadcast them if small.
    """
    join_keys = [name for name in TRACK_KEY if name in lookup_keys.columns]
    if not join_keys:
        raise ValueError(f"the wanted rows need one of the columns {TRACK_KEY}")
    return df.join(materialize(lookup_keys, "wanted-ids"), join_keys)


def preview(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    condition: Column | str = "true",
    rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return up to ``rows`` rows matching ``condition``, sorted by ``columns`` for determinism."""
    selected_columns = list(columns or df.columns)
    return (
        df.filter(condition)
        .select(selected_columns)
        .orderBy(selected_columns)
        .limit(rows)
    )


def lookup_play_frames(spark: SparkSession, source: Source) -> DataFrame:
    """Return all raw tracking rows for the play with the largest gain in each week."""
    season = read_season(spark, source)
    gain = col("offense_play_result").cast("bigint")
    top_plays = (
        get_scheduled_plays(season)
        .filter(gain.isNotNull())
        .groupBy("week")
        .agg(min_by(struct(*PLAY_KEY), struct(-gain, *PLAY_KEY)).alias("play"))
        .select("week", "play.*")
    )
    return lookup_all(season.table("tracking"), top_plays).select(
        "week", *FRAME_KEY, "display_name", "position", "team", "x", "y", "event"
    )


def preview_sack_plays(spark: SparkSession, source: Source) -> DataFrame:
    """Return the description and result of the season's first five sacks."""
    columns = [
        *PLAY_KEY,
        "play_description",
        "play_type",
        "pass_result",
        "offense_play_result",
    ]
    return preview(read_season(spark, source).plays, columns, has_result(SACK))
