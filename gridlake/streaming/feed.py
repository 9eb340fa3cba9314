"""Streaming ingestion and health monitoring for the tracking feed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from gridlake.football import FRAME_KEY, INSTANT_KEY, PLAY_KEY
from gridlake.functions.geometry import has_coordinates
from gridlake.functions.times import SECONDS_PER_DAY, seconds_between, utc_date
from gridlake.sinks.appends import AppendOnlyTable
from gridlake.sources.csv_files import TRACKING_FEED
from gridlake.sources.ingest import read_landing_table
from gridlake.sources.landing import attach_headers, scan_lines
from gridlake.sources.season import Source, read_season
from gridlake.storage import make_folder, make_scratch_path, short_lived_scratch
from gridlake.streaming.live_table import LiveTable
from gridlake.streaming.replay import REPLAY_BATCHES, replay_batches, replay_tracking

LATE_AFTER_SECONDS = SECONDS_PER_DAY


@dataclass(frozen=True)
class FrameLoader:
    """Appends frames from weekly CSV files to a table at ``path`` as they land in ``folder``.

    Each micro-batch is deduplicated against the target table. This requires no streaming state
    and makes the write idempotent when a batch is retried after a crash.
    """

    spark: SparkSession
    folder: str
    path: str
    pattern: str = TRACKING_FEED.pattern

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start ingesting files with the given trigger, such as ``processingTime="1 minute"``."""

        def process_batch(raw_lines: DataFrame, _batch_id: int) -> None:
            with short_lived_scratch(self.spark):
                self.append_new(raw_lines)

        return (
            scan_lines(self.spark.readStream, self.folder, self.pattern)
            .writeStream.option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )

    def append_new(self, raw_lines: DataFrame) -> None:
        """Parse the lines and append new frames, scanning only the batch's games for duplicates."""
        records = TRACKING_FEED.parse(
            attach_headers(raw_lines, TRACKING_FEED.locate_columns)
        )
        self._frames.append_new(records.dropna(subset=INSTANT_KEY))

    def read(self) -> DataFrame:
        """Return the ingested frames."""
        return self._frames.read()

    @property
    def _frames(self) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark, f"{self.path}/frames", TRACKING_FEED.schema, FRAME_KEY
        )


def live_delivery_monitor(frames: DataFrame, path: str, games: DataFrame) -> LiveTable:
    """Count rows per delivery date: total, late, missing coordinates and from unknown games.

    The stream aggregates by date and game, and the schedule is joined at read time. This avoids
    shuffling frames, and a game added to the schedule later is no longer reported as unknown.
    """

    def aggregate_by_day(counts: DataFrame) -> DataFrame:
        is_unknown = col("week").isNull()
        return (
            counts.join(games.select("game_id", "week"), "game_id", "left")
            .groupBy("delivery_date")
            .agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("row_count", "late_rows", "unlocated_rows")
                ),
                F.sum(col("row_count") * is_unknown.cast("int")).alias(
                    "unknown_game_rows"
                ),
                F.min("oldest_frame_time").alias("oldest_frame_time"),
            )
        )

    delay = seconds_between(col("frame_time"), col("delivered_at"))
    group_key = ["delivery_date", "game_id"]
    counts = (
        frames.withColumn("delivery_date", utc_date(col("delivered_at")))
        .groupBy(*group_key)
        .agg(
            count("*").alias("row_count"),
            count_if(delay > LATE_AFTER_SECONDS).alias("late_rows"),
            count_if(~has_coordinates()).alias("unlocated_rows"),
            F.min("frame_time").alias("oldest_frame_time"),
        )
    )
    return LiveTable(counts, group_key, path, finish=aggregate_by_day)


def stream_tracking_files(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the weekly landing files through a :class:`FrameLoader` and summarize each play.

    Each file is written intact to exactly one batch, under a Spark-generated file name.
    """
    files = read_landing_table(spark, source).documents(TRACKING_FEED.pattern)
    batch_writers = (
        files.filter(pmod(xxhash64("file_path"), REPLAY_BATCHES) == batch_id)
        .select("content")
        .write.format("text")
        .option("maxRecordsPerFile", 1)
        for batch_id in range(REPLAY_BATCHES)
    )
    folder = make_folder(spark, make_scratch_path(spark, "landing"))
    loader = FrameLoader(
        spark, folder, make_scratch_path(spark, "live"), pattern="*.txt"
    )
    return (
        replay_batches(batch_writers, folder, loader)
        .groupBy(*PLAY_KEY)
        .agg(
            count("*").alias("frame_rows"),
            count_distinct("nfl_id").alias("players"),
            F.max("frame_id").alias("last_frame_id"),
        )
    )


def stream_delivery_monitor(spark: SparkSession, source: Source) -> DataFrame:
    """Replay all tracking data through :func:`live_delivery_monitor`."""
    season = read_season(spark, source)
    return replay_tracking(
        season,
        ["game_id", "frame_time", "x", "y", "delivered_at"],
        lambda frames, path: live_delivery_monitor(frames, path, season.games),
    )
