"""Archival of the full frame-level tracking data alongside the lake's summary tables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, rank, row_number

from gridlake.football import FRAME_KEY
from gridlake.functions.plays import team_of_side
from gridlake.operators.shares import estimate_task_count
from gridlake.sinks.lake import Lake, create_scratch_lake
from gridlake.sources.season import Season, Source, read_season

ARCHIVE_TABLE = "tracking_frames"
FRAMES_PER_TASK = 600_000


def archive_frames(season: Season, lake: Lake) -> DataFrame:
    """Overwrite the archive with the deduplicated frames of scheduled games, and read it back.

    The archive is partitioned by week and clustered by game, so a game lookup skips most files.
    A single range-partitioning shuffle splits any game too large for one task, and the same sort
    is used to order the files and to deduplicate rows.
    """
    frames = season.tracking.join(season.games, "game_id").select(
        *season.tracking.columns, team_of_side().alias("team"), "week"
    )
    sort_cols = ["week", *FRAME_KEY]
    value_cols = [name for name in frames.columns if name not in sort_cols]
    frame_window = Window.partitionBy(*sort_cols).orderBy(*value_cols)
    path = f"{lake.root}/{ARCHIVE_TABLE}/{ARCHIVE_TABLE}.parquet"
    (
        frames.repartitionByRange(
            estimate_task_count(season.tracking, FRAMES_PER_TASK), *sort_cols
        )
        .withColumn(
            "is_copy", row_number().over(frame_window) > rank().over(frame_window)
        )
        .filter(~col("is_copy"))
        .drop("is_copy")
        .sortWithinPartitions(*sort_cols)
        .write.option("partitionOverwriteMode", "static")
        .parquet(path, mode="overwrite", partitionBy="week")
    )
    return lake.spark.read.schema(frames.schema).parquet(path)


def archive_tracking_frames(
    spark: SparkSession, source: Source, lake: Lake | None = None
) -> DataFrame:
    """Archive the tracking frames and return summary statistics per game and team."""
    archive = archive_frames(
        read_season(spark, source), lake or create_scratch_lake(spark)
    )
    return archive.groupBy("game_id", "team", "week").agg(
        count("*").alias("frame_rows"),
        count_if(col("nfl_id").isNull()).alias("ball_rows"),
        count_distinct("play_id").alias("plays"),
        F.min("frame_time").alias("first_time"),
        F.max("frame_time").alias("last_time"),
    )
