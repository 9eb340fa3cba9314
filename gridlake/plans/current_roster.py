"""Current roster table with each player's latest team and jersey number, maintained by upserts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, trunc, unix_micros

from gridlake.football import INSTANT_KEY, TRACK_KEY
from gridlake.functions.plays import team_of_side
from gridlake.functions.times import utc_date
from gridlake.operators.reduce import last_per_key
from gridlake.sinks.versions import VersionedTable
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize, make_scratch_path
from gridlake.tables.frames import without_ball
from gridlake.tables.roster import ROSTER_LABELS

CURRENT_ROSTER_SCHEMA = {
    "nfl_id": "bigint",
    "display_name": "string",
    "position": "string",
    "team": "string",
    "jersey_number": "int",
    "game_id": "bigint",
    "play_id": "bigint",
    "frame_id": "int",
    "last_seen": "timestamp",
    "inserted_month": "date",
    "updated_month": "date",
}


def current_roster_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the roster table. Merges add versions, so the last one stays readable on failure."""
    return VersionedTable(spark, path, CURRENT_ROSTER_SCHEMA)


def _get_track_ends(frames: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the max ``frame_time`` per key and the max ``frame_id`` at that time.

    Both values are packed into one number, with nulls ordered first. This allows a hash aggregate
    that reduces frames as they are read, whereas the max of a struct would require a full sort.
    """

    def encode_time(timestamp: Column) -> Column:
        return (
            coalesce(unix_micros(timestamp), lit(-(2**63))).cast("decimal(19)") * 2**33
        )

    null_sentinel = -(2**31) - 1
    packed = encode_time(col("frame_time")) + coalesce("frame_id", lit(null_sentinel))
    frame_id = (F.max(packed) - encode_time(F.max("frame_time"))).try_cast("int")
    return frames.groupBy(*key_columns).agg(
        F.max("frame_time").alias("frame_time"), frame_id.alias("frame_id")
    )


def _get_last_frames(tracking: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the last frame per player and game. Earlier frames cannot affect a merge."""
    frames = _get_track_ends(
        without_ball(tracking), [*extra_keys, *TRACK_KEY, "side", *ROSTER_LABELS]
    )
    return last_per_key(
        frames,
        ["nfl_id", "game_id", *extra_keys],
        ["frame_time", "play_id", "frame_id"],
    )


def merge_delivery(
    table: VersionedTable, delivery: DataFrame, games: DataFrame, month: date
) -> None:
    """Upsert one batch of tracking rows, delivered in ``month``, into the roster table.

    A player's row is only replaced by a frame with a later event time, so late-arriving rows
    cannot undo a trade and the merge is idempotent.
    """
    updates = (
        _get_last_frames(delivery)
        .join(games, "game_id")
        .withColumns(
            {
                "team": team_of_side(),
                "last_seen": col("frame_time"),
                "inserted_month": lit(None).cast("date"),
                "updated_month": lit(month),
            }
        )
        .select(*CURRENT_ROSTER_SCHEMA)
    )
    is_existing = col("inserted_month").isNotNull()
    player_record = struct(
        "last_seen",
        *INSTANT_KEY,
        is_existing.alias("wins_ties"),
        "display_name",
        "position",
        "team",
        "jersey_number",
        "updated_month",
    )
    table.commit_next(
        table.latest()
        .unionByName(updates)
        .groupBy("nfl_id")
        .agg(
            F.max(player_record).alias("latest"),
            coalesce(F.min("inserted_month"), lit(month)).alias("inserted_month"),
        )
        .select("nfl_id", "inserted_month", "latest.*")
    )


def upsert_current_roster(
    spark: SparkSession, source: Source, path: str | None = None
) -> DataFrame:
    """Upsert all tracking data into the roster at ``path``, one delivery month at a time."""
    season = read_season(spark, source)
    table = current_roster_table(
        spark, path or make_scratch_path(spark, "current-roster")
    )
    tracking = season.tracking.withColumn(
        "month", trunc(utc_date(col("delivered_at")), "month")
    )
    deliveries = materialize(
        _get_last_frames(tracking, "month"), "deliveries", ["month"]
    )
    for (month,) in sorted(deliveries.select("month").distinct().collect()):
        merge_delivery(
            table, deliveries.filter(col("month") == month), season.games, month
        )
    return table.latest().drop("play_id", "frame_id")
