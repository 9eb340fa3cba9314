"""Filter tracking data to the frames at or between play events.

An event may be tagged on only some rows of a frame, so the matching frames are identified per play
and then joined back to all rows. They are materialized so that Spark has the size statistics to
decide on a broadcast join. Duplicate rows are preserved; callers deduplicate when aggregating.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gridlake.football import FRAME_KEY, INSTANT_KEY, PLAY_KEY
from gridlake.storage import materialize


def first_frame_with(*events: str) -> Column:
    """Return an aggregate expression for the minimum ``frame_id`` with any of ``events``."""
    return F.min(when(col("event").isin(*events), col("frame_id")))


def filter_within_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep rows between their play's ``first_frame`` and ``last_frame``, adding both columns."""
    in_span = col("frame_id").between(col("first_frame"), col("last_frame"))
    return df.join(materialize(spans, "spans"), PLAY_KEY).filter(in_span)


def filter_between_events(
    tracking: DataFrame, start_event: str, end_event: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of rows between the two events' first frames, inclusive."""
    spans = (
        tracking.filter(col("event").isin(start_event, end_event))
        .groupBy(*PLAY_KEY)
        .agg(
            first_frame_with(start_event).alias("first_frame"),
            first_frame_with(end_event).alias("last_frame"),
        )
    )
    return filter_within_spans(tracking, spans).select(*FRAME_KEY, *columns)


def filter_at_event(
    tracking: DataFrame, event: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys and ``columns`` of all rows in each play's first frame with ``event``."""
    event_rows = tracking.filter(col("event") == event)
    event_frames = event_rows.groupBy(*PLAY_KEY).agg(
        F.min("frame_id").alias("frame_id")
    )
    filtered = tracking.join(
        materialize(event_frames, "instants"), INSTANT_KEY, "left_semi"
    )
    return filtered.select(*FRAME_KEY, *columns)
