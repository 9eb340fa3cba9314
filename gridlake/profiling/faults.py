"""Play-level data quality reports for the tracking feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    struct,
    zeroifnull,
)

from gridlake.football import PLAY_KEY, TRACK_KEY
from gridlake.functions.geometry import frame_gap, is_speed_outlier, has_coordinates
from gridlake.sources.season import Source, read_season
from gridlake.tables.frames import condense_tracks, get_track_steps, without_ball

CHECKED_LABELS = ["team", "position", "route", "jersey_number", "display_name"]


def frame_label_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Report labels that vary within a player-play, with the lake's value and the first change."""
    variants = condense_tracks(
        without_ball(read_season(spark, source).table("tracking")), CHECKED_LABELS
    )
    initial_label = col("history")[0]
    first_change = col("history")[1]
    return (
        variants.withColumn(
            "combinations", count("*").over(Window.partitionBy(*TRACK_KEY))
        )
        .filter(col("combinations") > 1)
        .withColumn("jersey_number", col("jersey_number").cast("string"))
        .unpivot([*TRACK_KEY, "frame_id"], CHECKED_LABELS, "label", "value")
        .groupBy(*TRACK_KEY, "label", "value")
        .agg(F.min("frame_id").alias("frame_id"))
        .groupBy(*TRACK_KEY, "label")
        .agg(
            count("*").alias("variants"),
            sort_array(collect_list(struct("frame_id", "value"))).alias("history"),
        )
        .filter(col("variants") > 1)
        .select(
            *TRACK_KEY,
            "label",
            "variants",
            initial_label["value"].alias("kept_value"),
            first_change["frame_id"].alias("change_frame_id"),
            first_change["value"].alias("changed_value"),
        )
    )


def tracking_gap_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicate rows, missing frames, missing coordinates and speed outliers per play."""
    gap = zeroifnull(frame_gap() - 1)
    return (
        get_track_steps(read_season(spark, source).tracking)
        .groupBy(*PLAY_KEY)
        .agg(
            count_if(col("start").isNull()).alias("tracks"),
            F.sum(col("copies") - 1).alias("repeated_rows"),
            F.sum(gap).alias("missing_frames"),
            F.max(gap).alias("longest_gap"),
            count_if(~has_coordinates()).alias("unlocated_rows"),
            count_if((gap == 0) & is_speed_outlier() & col("nfl_id").isNotNull()).alias(
                "jumps"
            ),
        )
    )
